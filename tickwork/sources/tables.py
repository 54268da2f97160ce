"""Batch and streaming readers for the project's tables.

A *folder* holds one table per name. Parquet tables are ``<folder>/<name>.parquet``
(a file or a directory of files); a Delta table is ``<folder>/<name>`` and is
read through the Delta connector, never as plain Parquet (which would include
files the log has removed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwork.schemas import LANDED_TICK

# Raw schemas of the message tables, fixed so reads never infer.
def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


TICK_MESSAGES = _schema(
    ("msg_id", T.LongType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("appended_at", T.TimestampType()),
    ("batch_id", T.LongType()),
    ("value", T.BinaryType()),
)
PUBSUB_FRAMES = _schema(
    ("frame_id", T.LongType()),
    ("channel", T.StringType()),
    ("kind", T.StringType()),
    ("received_at", T.TimestampType()),
    ("data", T.BinaryType()),
)
AGGREGATE_MESSAGES = _schema(
    ("msg_id", T.LongType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("received_at", T.TimestampType()),
    ("value", T.BinaryType()),
)
LATENCY_LINES = _schema(("line_id", T.LongType()), ("broker", T.StringType()), ("line", T.StringType()))

SCHEMAS = {
    "ticks": LANDED_TICK,
    "tick_messages": TICK_MESSAGES,
    "pubsub_frames": PUBSUB_FRAMES,
    "aggregate_messages": AGGREGATE_MESSAGES,
    "latency_lines": LATENCY_LINES,
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet" if fmt == "parquet" else f"{folder}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole table, at its latest version for versioned formats."""
    reader = spark.read.format(fmt)
    if fmt == "parquet" and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(table_path(folder, name, fmt))


def stream_path(folder: str, name: str) -> str:
    """Path to open a Parquet table of ``folder`` as a file stream.

    A file stream source lists a directory or a glob; the one-character class
    makes the glob match exactly ``<name>.parquet``, whether that is a single
    file or a directory of files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a folder of files of table ``name`` as a stream with its fixed schema."""
    reader = spark.readStream.format(fmt).schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
