"""Joining rows with what is known of their keys, when few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys sent to every task, at most.
MOST = 1 << 16


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], count: str, most: int = MOST) -> DataFrame:
    """The ``rows`` whose keys are in ``table``, with its other columns.

    ``table`` has one row for each key and in ``count`` how many rows hold it at least. No
    more than ``most`` keys can hold one of ``most`` equal shares of all rows or more: these
    are sent to every task, so their rows stay where they are. The others meet by a shuffle,
    in which no key is large. Both arguments are read twice and should be cheap to read.
    """
    share = (table.agg(F.sum(count)).first()[0] or 0) / most
    large = F.broadcast(table.where(F.col(count) >= share))
    others = rows.join(large.select(keys), keys, "left_anti").join(table.where(F.col(count) < share), keys)
    return rows.join(large, keys).unionByName(others)
