"""Message jobs: decode tick and aggregate messages, encode aggregates, pack ticks.

Decoding runs as ``mapInArrow`` over the message table, after Spark has pruned
it to the columns the job needs and dropped null payloads, so the Parquet scan
reads only those columns and Python sees whole Arrow batches. Each decoded
message contributes its rows to one output batch; invalid messages become a
single row with a ``reason`` (the quarantine), so one pass gives both outputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickwork.functions import wire
from tickwork.schemas import TICK_WIRE

TICK_OUT = [
    T.StructField("tick_index", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("reason", T.StringType()),
]
AGGREGATE_OUT = [
    T.StructField("row_index", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("reason", T.StringType()),
]


def _decode(messages: DataFrame, keep: list[str], payload: str, make, out_fields) -> DataFrame:
    src = messages.where(F.col(payload).isNotNull()).select(*keep, payload)
    keep_schema = T.StructType([src.schema[k] for k in keep])
    keep_arrow = list(to_arrow_schema(keep_schema))
    out = T.StructType(list(keep_schema.fields) + out_fields)
    return src.mapInArrow(make(keep, keep_arrow, payload), out)


def decode_ticks(messages: DataFrame, keep: list[str], payload: str = "value") -> DataFrame:
    """Ticks and rejects of tick messages: ``keep`` columns, ``tick_index``,
    ``symbol``, ``timestamp``, ``price`` and ``reason`` (null for ticks)."""
    return _decode(messages, keep, payload, wire.tick_decoder, TICK_OUT)


def decode_aggregates(messages: DataFrame, keep: list[str], payload: str = "value") -> DataFrame:
    """Rows and rejects of aggregate messages: ``keep`` columns, ``row_index``,
    ``symbol``, ``start``, ``end``, ``sum``, ``count`` and ``reason``."""
    return _decode(messages, keep, payload, wire.aggregate_decoder, AGGREGATE_OUT)


def valid_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame, cols: list[str]) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*cols, "reason")


def deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    """One row per ``(partition, offset, row_index)`` of decoded aggregate deliveries.

    Redeliveries repeat the same bytes at the same position; the row keeps its
    values, the first and last receipt times and the number of deliveries.
    """
    return rows.groupBy("partition", "offset", "row_index").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.first("symbol").alias("symbol"),
        F.first("start").alias("start"),
        F.first("end").alias("end"),
        F.first("sum").alias("sum"),
        F.first("count").alias("count"),
    )


def newest_per_window(deduped: DataFrame) -> DataFrame:
    """Per ``(symbol, start)``, the update with the largest count, then the latest
    receipt, then the larger sum; with the number of distinct updates."""
    rank = F.struct(F.col("count"), F.col("first_received_at"), F.col("sum"))
    best = F.max_by(F.struct("end", "sum", "count"), rank)
    return deduped.groupBy("symbol", "start").agg(
        best.alias("b"),
        F.count(F.lit(1)).alias("updates"),
        F.max("last_received_at").alias("last_received_at"),
    ).select("symbol", "start", "b.end", "b.sum", "b.count", "updates", "last_received_at")


def encode_aggregates(windows: DataFrame) -> DataFrame:
    """Add ``payload``: each row's aggregate as a one-row Arrow IPC stream.

    ``windows`` has ``symbol, start, end, sum, count``; the wire schema is fixed
    (``count`` travels as a double).
    """
    cols = ["symbol", "start", "end", "sum", "count"]
    extra = [c for c in windows.columns if c not in cols]
    src = windows.select(*extra, *cols).withColumn("count", F.col("count").cast("double"))
    out = T.StructType(list(src.schema.fields) + [T.StructField("payload", T.BinaryType())])

    def run(batches):
        for batch in batches:
            payload = wire.encode_one_row_streams(batch.select(cols))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in extra + cols] + [payload], names=extra + cols + ["payload"]
            )

    return src.mapInArrow(run, out)


def pack_ticks(
    ticks: DataFrame, per_message: int = 10, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Pack ticks into Arrow messages of at most ``per_message`` ticks per commit.

    A commit of ``n`` rows gives exactly ``ceil(n / per_message)`` messages.
    Rows get a position within their commit without sorting a whole commit in
    one task: each commit is split by a row hash into ``ceil(n / rows_per_task)``
    slices, rows are numbered within their slice, and each slice is offset by
    the sizes of the slices before it (a table of one row per slice). Messages
    are then formed by grouping on ``(batch_id, position div per_message)``.
    """
    cols = ["symbol", "timestamp", "price"]
    sizes = ticks.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    slices = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("bigint")
    sliced = ticks.join(sizes, "batch_id").withColumn(
        "_s", F.pmod(F.xxhash64(*cols), slices)
    )
    in_slice = Window.partitionBy("batch_id", "_s")
    numbered = sliced.select(
        "batch_id",
        "_s",
        *cols,
        (F.row_number().over(in_slice.orderBy(*cols)) - 1).alias("_r"),
        F.count(F.lit(1)).over(in_slice).alias("_k"),
    )
    per_slice = numbered.groupBy("batch_id", "_s").agg(F.first("_k").alias("_k"))
    before = Window.partitionBy("batch_id").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("batch_id", "_s", F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_o"))
    positioned = numbered.join(offsets, ["batch_id", "_s"]).select(
        "batch_id", *cols, F.floor((F.col("_o") + F.col("_r")) / F.lit(per_message)).alias("message")
    )
    out = T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("message", T.LongType()),
            T.StructField("n_ticks", T.IntegerType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    # All rows of a message land in one partition, contiguous after the sort, so
    # one Python call packs every message of an Arrow batch.
    grouped = positioned.repartition("batch_id", "message").sortWithinPartitions("batch_id", "message")
    return grouped.mapInArrow(_packer(cols), out)


def _packer(cols: list[str]):
    def flush(rows: pa.Table):
        b = rows.column("batch_id").to_numpy()
        m = rows.column("message").to_numpy()
        change = np.flatnonzero((b[1:] != b[:-1]) | (m[1:] != m[:-1])) + 1
        cuts = [0, *change.tolist(), len(b)]
        out_b, out_m, out_n, out_v = [], [], [], []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            part = rows.slice(lo, hi - lo)
            out_b.append(int(b[lo]))
            out_m.append(int(m[lo]))
            out_n.append(hi - lo)
            out_v.append(wire.pack_stream(part.select(cols), TICK_WIRE))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(out_b, pa.int64()),
                pa.array(out_m, pa.int64()),
                pa.array(out_n, pa.int32()),
                pa.array(out_v, pa.binary()),
            ],
            names=["batch_id", "message", "n_ticks", "value"],
        )

    def run(batches):
        pending = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if pending is not None:
                table = pa.concat_tables([pending, table])
            if table.num_rows == 0:
                continue
            b = table.column("batch_id").to_numpy()
            m = table.column("message").to_numpy()
            last = len(b) - 1
            first_of_last = last
            while first_of_last > 0 and b[first_of_last - 1] == b[last] and m[first_of_last - 1] == m[last]:
                first_of_last -= 1
            pending = table.slice(first_of_last)
            if first_of_last > 0:
                yield flush(table.slice(0, first_of_last))
        if pending is not None and pending.num_rows:
            yield flush(pending)

    return run
