"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each round links every neighbour of a node to the smallest one among them: first the
    larger neighbours, then the smaller ones. Both steps keep the components, and the links
    soon form stars around the smallest nodes. A node with very many links is only ever
    reduced to its minimum, so no task holds them all. The links of each round are written
    to the shared folder.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_m"))
        larger = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        centre = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(centre, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).union(centre)
        following = materialize(smaller.where("a != b").distinct())
        mark = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
        if following.select(mark).first() == stars.select(mark).first():
            break
        stars = following
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
