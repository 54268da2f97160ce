"""Table functions that decode messages from SQL text.

After :func:`register`, the payloads of any table can be read with ``LATERAL``::

    SELECT t.symbol, t.price FROM log, LATERAL read_ticks(log.value) t WHERE t.reason IS NULL
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickwork.functions import wire
from tickwork.session import prepare


class ReadTicks:
    """One row per tick of a message; for an invalid message one row with the ``reason``, for a null
    one none."""

    def eval(self, payload: bytes):
        if payload is None:
            return
        ticks, reason = wire.ticks_of(bytes(payload))
        if reason is not None:
            yield None, None, None, reason
        for symbol, timestamp, price in ticks:
            yield symbol, timestamp, price, None


def register(spark: SparkSession) -> SparkSession:
    """Make ``read_ticks(payload)`` known to the session's SQL."""
    spark.udtf.register("read_ticks", F.udtf(ReadTicks, returnType="symbol string, timestamp timestamp, price double, reason string"))
    return prepare(spark)
