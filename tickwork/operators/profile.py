"""Describe a table: per column counts, nulls, mean, spread, extremes and quartiles.

Simple statistics come from one global aggregation (partial aggregates per task,
one small merge), quartiles from the exact rank selector in
:mod:`tickwork.operators.ranks`, which never sorts a whole column in one task.

Column kinds:

- ``number``: statistics on the value; NaN ranks above every number.
- ``time``: statistics on seconds since the epoch.
- ``text``: only counts, plus ``min_text`` and ``max_text`` by code point
  (Spark compares strings by their UTF-8 bytes, which orders by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.functions.time import seconds_since_epoch
from tickwork.operators.ranks import nearest_rank_quantiles

PROFILE_COLUMNS = [
    "column",
    "count",
    "null_count",
    "mean",
    "std",
    "min",
    "q25",
    "q50",
    "q75",
    "max",
    "min_text",
    "max_text",
]


def column_kinds(df: DataFrame) -> list[tuple[str, str]]:
    """Kind of every column of ``df`` from its type."""
    kinds = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kinds.append((field.name, "time"))
        elif isinstance(field.dataType, T.NumericType):
            kinds.append((field.name, "number"))
        else:
            kinds.append((field.name, "text"))
    return kinds


def _numeric(df: DataFrame, name: str, kind: str):
    c = F.col(name)
    if kind == "time":
        return seconds_since_epoch(c.cast("timestamp"))
    return c.cast("double")


def describe(df: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per column with the statistics in ``PROFILE_COLUMNS``."""
    columns = columns or column_kinds(df)
    numeric = [(n, k) for n, k in columns if k != "text"]
    spark = df.sparkSession

    aggs = []
    for i, (name, kind) in enumerate(columns):
        c = F.col(name)
        aggs += [F.count(c).alias(f"c{i}"), F.count_if(c.isNull()).alias(f"z{i}")]
        if kind == "text":
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        else:
            v = _numeric(df, name, kind)
            aggs += [
                F.avg(v).alias(f"m{i}"),
                F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"),
                F.max(v).alias(f"hi{i}"),
            ]
    stats = df.agg(*aggs)

    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, (name, kind) in enumerate(columns):
        text = kind == "text"
        rows.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"c{i}").cast("bigint").alias("count"),
                F.col(f"z{i}").cast("bigint").alias("null_count"),
                (null_d if text else F.col(f"m{i}")).alias("mean"),
                (null_d if text else F.col(f"s{i}")).alias("std"),
                (null_d if text else F.col(f"lo{i}")).alias("min"),
                (null_d if text else F.col(f"hi{i}")).alias("max"),
                (F.col(f"lo{i}").cast("string") if text else null_s).alias("min_text"),
                (F.col(f"hi{i}").cast("string") if text else null_s).alias("max_text"),
            )
        )
    long_stats = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    if numeric:
        values = df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(n).alias("column"), _numeric(df, n, k).alias("v")) for n, k in numeric]
                )
            ).alias("e")
        ).select("e.column", "e.v")
        quart = nearest_rank_quantiles(values, ["column"], "v")
    else:
        quart = spark.createDataFrame([], "column string, q25 double, q50 double, q75 double")
    return long_stats.join(quart, "column", "left").select(*PROFILE_COLUMNS)
