"""Exact order statistics of large groups, sorting only few of their values.

A sketch of each group (``percentile_approx``, whose error is bounded) gives for every wanted
quantile two values between which it must lie. A second pass counts the values: one by one
between such bounds, and all together elsewhere. So each group is reduced to a small share of
its distinct values and a few totals, and the wanted ranks are read off these in order. A
value repeated many times is one row. NaN sorts above every number, as in Spark's ordering.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A sketch is off by at most one in so many ranks; groups up to this size need none.
ACCURACY = 10_000
#: How far from a quantile its bounds are asked for: three times the error, and three ranks.
MARGIN = 6 / ACCURACY
#: Groups whose bounds are sent to every task; those of more groups are joined by Spark's choice.
MOST_GROUPS = 1 << 14


def values_at_ranks(values: DataFrame, groups: list[str], value: str, qs: tuple[float, ...], ranks: Callable[[Column], list[Column]]) -> DataFrame:
    """The values at some 0-based ranks of each group's sorted non-null values.

    ``ranks`` gives the ranks for a group of ``n`` values, each at most two away from ``(n - 1) q`` for one
    of ``qs``. Returns ``groups``, ``place`` (the position in ``ranks``) and ``value``, a double.
    """
    present = values.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias(value))
    v = F.nanvl(value, F.lit(float("inf")))
    ends = [min(max(q + side * MARGIN, 0.0), 1.0) for q in qs for side in (-1, 1)]
    bounds = present.groupBy(*groups).agg(F.count("*").alias("_n"), F.percentile_approx(v, ends, ACCURACY).alias("_ends"))
    few = bounds.limit(MOST_GROUPS + 1).collect()
    if len(few) <= MOST_GROUPS:
        bounds = F.broadcast(values.sparkSession.createDataFrame(few, bounds.schema))

    pairs = [(F.get("_ends", F.lit(i)), F.get("_ends", F.lit(i + 1))) for i in range(0, len(ends), 2)]
    inside = F.col("_n") <= ACCURACY
    for low, high in pairs:
        inside = inside | ((v >= low) & (v <= high))
    # Values outside all bounds are told apart only by the bounds below them.
    below = sum(((v > F.get("_ends", F.lit(i))).cast("int") for i in range(len(ends))), F.lit(0))
    counted = present.join(bounds, groups).groupBy(*groups, "_n", below.alias("_below"), F.when(inside, F.col(value)).alias(value)).agg(F.count("*").alias("_w"))
    upto = Window.partitionBy(*groups).orderBy("_below", F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("_end", F.sum("_w").over(upto)).select(
        *groups, value, "_w", "_end", F.posexplode(F.array(*(r.cast("bigint") for r in ranks(F.col("_n"))))).alias("place", "_rank")
    )
    return placed.where((F.col("_rank") < F.col("_end")) & (F.col("_rank") >= F.col("_end") - F.col("_w"))).select(*groups, "place", value)


def nearest_rank_quantiles(values: DataFrame, groups: list[str], value: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per group, the sorted non-null value at 0-based index ``floor((n - 1) * q + 0.5)``.

    Returns ``groups`` and one column ``q<percent>`` per quantile (``q25``, ...).
    So ``[1, 2, 3, 4]`` gives 2, 3, 3 for the quartiles.
    """
    found = values_at_ranks(values, groups, value, qs, lambda n: [F.floor((n - 1) * F.lit(q) + F.lit(0.5)) for q in qs])
    return found.groupBy(*groups).agg(*(F.max(F.when(F.col("place") == i, F.col(value))).alias(_label(q)) for i, q in enumerate(qs)))


def _label(q: float) -> str:
    text = f"{q * 100:g}".replace(".", "_")
    return f"q{text}"
