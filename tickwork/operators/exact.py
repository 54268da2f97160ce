"""Sums of doubles that do not depend on the order of their rows.

A double is a whole number of up to 53 bits times a power of two. The numbers of each power
are added up exactly, which any tasks may do in any order, and a group's few totals are put
together and rounded once at the end.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exponents of the smallest and largest normal doubles.
LEAST, MOST = -1022, 1023


def parts(x: Column) -> tuple[Column, Column]:
    """``power`` and ``whole`` with ``x = whole * 2**power``, for finite ``x``."""
    size = F.abs(x)
    power = lambda e: F.pow(F.lit(2.0), e)
    near = F.least(F.greatest(F.floor(F.log2(F.when(size > 0, size).otherwise(1.0))), F.lit(LEAST)), F.lit(MOST))
    # A logarithm may be rounded across a power of two.
    exponent = F.greatest(near - (power(near) > size).cast("int"), F.lit(LEAST))
    scale = exponent - 52
    # Divided in two steps, as the power itself may be too small to turn over.
    return scale.cast("int"), (x / power(F.floor(scale / 2)) / power(scale - F.floor(scale / 2))).cast("long")


def exact_sums(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``groups``, ``sum`` and ``count`` of the non-null values of each group: their exact sum rounded to the nearest
    double. NaN and infinities add up as usual."""
    x = F.col(value)
    finite = F.abs(x) < float("inf")
    power, whole = parts(F.when(finite, x))
    totals = (
        rows.where(x.isNotNull()).select(*groups, F.when(finite, power).alias("_power"), whole.cast("decimal(20,0)").alias("_whole"), F.when(~finite, x).alias("_odd"))
        .groupBy(*groups, "_power").agg(F.sum("_whole").alias("_whole"), F.sum("_odd").alias("_odd"), F.count("*").alias("_n"))
        .groupBy(*groups).agg(
            F.collect_list(F.when(F.col("_power").isNotNull(), F.struct("_power", F.col("_whole").cast("string").alias("_whole")))).alias("_parts"),
            F.sum("_odd").alias("_odd"), F.sum("_n").alias("count"),
        )
    )

    @F.arrow_udf("double")
    def rounded(lists: pa.Array) -> pa.Array:
        return pa.array([_rounded([(p["_power"], int(p["_whole"])) for p in found]) for found in lists.to_pylist()], pa.float64())

    return totals.select(*groups, F.coalesce("_odd", rounded("_parts")).alias("sum"), "count")


def _rounded(found: list[tuple[int, int]]) -> float:
    lowest = min((power for power, _ in found), default=0)
    total = Fraction(sum(whole << (power - lowest) for power, whole in found)) * Fraction(2) ** lowest
    try:
        return float(total)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")
