"""Message topics as DataFrames: Kafka when its connector is present, or a landed
log of records in Parquet (the same columns), read as a table or a stream.

A landed log carries the commit (``batch_id``) in which the aggregator read each
record. A live Kafka stream has no such column; there the commit is the
micro-batch, and the streaming jobs number commits by epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.sources.tables import read_table_stream, stream_path


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "tick",
    starting_offsets: str = "earliest",
    min_partitions: int = 4,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The topic's records from ``starting_offsets`` with a fixed raw schema.

    Needs Spark's Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", str(min_partitions))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("appended_at"),
        "value",
    )


def landed_log_stream(
    spark: SparkSession, folder: str, name: str = "tick_messages", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed message log of ``folder`` opened as a file stream."""
    return read_table_stream(spark, stream_path(folder, name), name, max_files_per_trigger=max_files_per_trigger)
