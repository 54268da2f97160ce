"""Read an NDJSON latency log from files, with the same explicit-schema parse as the table form.

Lines are read as text (one row per line, split by Spark across files and
blocks) and parsed by :func:`tickwork.operators.latency.parse_lines`, so a torn
or mistyped line becomes a reject instead of silently coerced values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import latency as lt


def read_latency_log_files(spark: SparkSession, path: str, broker: str | None = None) -> DataFrame:
    """Lines of the NDJSON files under ``path`` as ``file, line, broker`` rows.

    ``broker`` names the run that wrote the log (the consumer writes one log
    per broker run).
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.col("value").alias("line")
    )
    return lines.withColumn("broker", F.lit(broker).cast("string"))


def latency_records_from_files(spark: SparkSession, path: str, broker: str | None = None) -> DataFrame:
    """Typed latency records of the NDJSON files under ``path``."""
    return lt.records(read_latency_log_files(spark, path, broker))


def latency_rejects_from_files(spark: SparkSession, path: str, broker: str | None = None) -> DataFrame:
    """Lines of the files under ``path`` that are neither blank nor a valid record."""
    return lt.rejects(read_latency_log_files(spark, path, broker))
