"""Tumbling event-time windows over ticks, without a cutoff.

Grouping is on ``(symbol, start)``; Spark aggregates partially before the
shuffle, so a hot symbol costs one partial row per window per task. Because the
key includes the window, a symbol holding a large share of all ticks is still
spread over as many reducers as it has windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.functions.time import shift, window_start


def window_totals(
    ticks: DataFrame,
    seconds: int = 1,
    symbol: str = "symbol",
    timestamp: str = "timestamp",
    price: str = "price",
) -> DataFrame:
    """Per-symbol ``sum(price)`` and ``count(*)`` in ``seconds``-wide windows.

    Rows with a null timestamp belong to no window. A null price is counted but
    not summed, so ``sum`` is null when every price in the window is null. The
    symbol is compared exactly: case and trailing blanks make distinct keys and
    null is a key of its own.
    """
    return (
        ticks.where(F.col(timestamp).isNotNull())
        .select(
            F.col(symbol).alias("symbol"),
            window_start(timestamp, seconds).alias("start"),
            F.col(price).alias("price"),
        )
        .groupBy("symbol", "start")
        .agg(F.sum("price").alias("sum"), F.count(F.lit(1)).alias("count"))
        .select("symbol", "start", shift("start", seconds).alias("end"), "sum", "count")
    )


def multi_duration_totals(ticks: DataFrame, durations=(1, 60, 3600)) -> DataFrame:
    """Tick bars at several resolutions in one pass over the input.

    Each tick is expanded to one row per duration before a single aggregation,
    so the input is scanned once and shuffled once whatever the number of
    durations.
    """
    durations = [int(d) for d in durations]
    expanded = ticks.where(F.col("timestamp").isNotNull()).select(
        "symbol",
        "price",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).cast("bigint").alias("duration_s"), window_start("timestamp", d).alias("start"))
                    for d in durations
                ]
            )
        ).alias("w"),
    )
    totals = expanded.groupBy(F.col("w.duration_s").alias("duration_s"), "symbol", F.col("w.start").alias("start")).agg(
        F.sum("price").alias("sum"), F.count(F.lit(1)).alias("count")
    )
    end = reduce(
        lambda acc, d: acc.when(F.col("duration_s") == d, shift("start", d)),
        durations[1:],
        F.when(F.col("duration_s") == durations[0], shift("start", durations[0])),
    )
    return totals.select("duration_s", "symbol", "start", end.alias("end"), "sum", "count")
