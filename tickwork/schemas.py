"""Record schemas: ticks, raw messages, aggregates and latency records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T

# A tick as the aggregator sees it after decoding.
TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Landed ticks: the lake table of raw ticks with the commit that read them.
LANDED_TICK = T.StructType(TICK.fields + [T.StructField("batch_id", T.LongType())])

# One record of a message topic or log, as Kafka's source presents it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("appended_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Window totals as published on the aggregate topic (count travels as a double).
AGGREGATE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
    ]
)

# The wire schema of one aggregate message: exactly these fields, in this order.
AGGREGATE_WIRE = pa.schema(
    [
        pa.field("symbol", pa.string()),
        pa.field("start", pa.timestamp("us", tz="UTC")),
        pa.field("end", pa.timestamp("us", tz="UTC")),
        pa.field("sum", pa.float64()),
        pa.field("count", pa.float64()),
    ]
)

# The wire schema the tick publisher writes.
TICK_WIRE = pa.schema(
    [
        pa.field("symbol", pa.string()),
        pa.field("timestamp", pa.timestamp("us", tz="UTC")),
        pa.field("price", pa.float64()),
    ]
)

# One parsed line of the NDJSON latency log.
LATENCY_RECORD = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("delay", T.DoubleType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
    ]
)

# The changelog of window totals: one row per addition (+1) or retraction (-1).
CHANGELOG = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("diff", T.IntegerType()),
    ]
)
