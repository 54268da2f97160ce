"""Equal-width histograms as bin tables.

Binning is a per-row expression and counting a grouped aggregate, so the data is
shuffled only as one partial count per bin per task. The few scalars that fix
the bins (count, extremes, quartiles) are computed first as one small row.
Empty bins are generated with ``spark.range`` and joined, so a wide range of
bins is produced in parallel rather than in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators.ranks import values_at_ranks
from tickwork.session import materialize

AUTO_SCHEMA = "bin int, lo double, hi double, count bigint"
FIXED_SCHEMA = "bin_start double, bin_end double, count bigint"


def finite(values: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is a finite number (no null, NaN or infinity)."""
    v = F.col(value)
    return values.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))).select(
        v.cast("double").alias("v")
    )


def _linear_quartiles(values: DataFrame, n: int) -> tuple[float, float]:
    """Quartiles 1 and 3 interpolated linearly at ``(n - 1) q`` (NumPy's default)."""
    places = [(n - 1) * q for q in (0.25, 0.75)]
    ranks = [F.lit(r) for p in places for r in (math.floor(p), min(math.floor(p) + 1, n - 1))]
    found = values_at_ranks(values.withColumn("g", F.lit(0)), ["g"], "v", (0.25, 0.75), lambda _: ranks)
    at = {r["place"]: r["v"] for r in found.collect()}
    return tuple(at[2 * i] + (at[2 * i + 1] - at[2 * i]) * (p - math.floor(p)) for i, p in enumerate(places))


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count of NumPy's ``auto`` rule.

    Width ``min(max(2 IQR n^(-1/3), r / (2 sqrt n)), r / (log2 n + 1))``, then
    ``ceil(r / width)`` bins, ``r`` being the range.
    """
    r = hi - lo
    if r == 0:
        return 1
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(max(fd, r / math.sqrt(n) / 2.0), r / (math.log2(n) + 1.0))
    return int(math.ceil(r / width))


def auto_histogram(values: DataFrame, value: str) -> DataFrame:
    """Equal-width bins over the finite values with an automatically chosen count.

    Bins are ``[lo, hi)`` except the last, ``[lo, max]``; edges are
    ``min + i * (range / k)``. Empty bins are listed; no values give no rows.
    """
    spark: SparkSession = values.sparkSession
    vals = materialize(finite(values, value))
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = s["n"], s["lo"], s["hi"]
    if n == 0:
        return spark.createDataFrame([], AUTO_SCHEMA)
    if hi == lo:
        return spark.createDataFrame([(0, float(lo), float(hi), int(n))], AUTO_SCHEMA)
    q1, q3 = _linear_quartiles(vals, n)
    k = auto_bin_count(n, lo, hi, q1, q3)
    step = (hi - lo) / k

    def edge(i):
        return F.when(i >= F.lit(k), F.lit(hi)).otherwise(i * F.lit(step) + F.lit(lo))

    v = F.col("v")
    idx = ((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(k)).cast("int")
    idx = F.when(idx >= F.lit(k), F.lit(k - 1)).otherwise(idx)
    binned = vals.select("v", idx.alias("i"))
    binned = binned.withColumn("i", F.when(v < edge(F.col("i")), F.col("i") - 1).otherwise(F.col("i")))
    binned = binned.withColumn(
        "i",
        F.when((v >= edge(F.col("i") + 1)) & (F.col("i") != F.lit(k - 1)), F.col("i") + 1).otherwise(F.col("i")),
    )
    counts = binned.groupBy(F.col("i").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def fixed_width_histogram(values: DataFrame, value: str, width: float = 100.0) -> DataFrame:
    """Bins ``[i * width, (i + 1) * width)`` from the lowest occupied to the highest."""
    spark: SparkSession = values.sparkSession
    vals = finite(values, value)
    counts = materialize(
        vals.groupBy(F.floor(F.col("v") / F.lit(width)).alias("i")).agg(F.count(F.lit(1)).alias("count"))
    )
    s = counts.agg(F.min("i").alias("a"), F.max("i").alias("b")).first()
    if s["a"] is None:
        return spark.createDataFrame([], FIXED_SCHEMA)
    bins = spark.range(int(s["a"]), int(s["b"]) + 1).select(F.col("id").alias("i"))
    return bins.join(counts, "i", "left").select(
        (F.col("i") * F.lit(width)).cast("double").alias("bin_start"),
        ((F.col("i") + 1) * F.lit(width)).cast("double").alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
