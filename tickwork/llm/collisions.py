"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on the same random directions. Similar vectors lie close together on
nearly all of them, others only on some. In each of several tables, vectors of one label are
sorted by one direction, and a vector meets those within a window around itself. For each
pair that meets, the directions on which the two are that close are counted, and only pairs
with enough of them are compared in full. Window, count and number of tables follow from
the similarity asked for, so that a pair just as similar is missed less than once in 500 times.

Labels with very many vectors are first divided by the sides of further directions on which
a vector lies, which takes more tables for the same recall. What falls together nevertheless
is cut into blocks, so that no task sees a whole group, and blocks are compared pair by pair.
Only small codes are shuffled at first; vectors follow for those with a likely partner.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.components import smallest_reachable
from tickwork.llm.frequent import look_up
from tickwork.llm.neighbours import comparable
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

#: Directions that vectors are projected on.
DIRECTIONS = 32
#: Half a window in steps of a code, and as a multiple of what similar vectors are apart on average.
STEPS, WIDTH = 8, 2.0
#: Share of pairs missed by all tables, and by the count.
MISSED = 0.001
#: Vectors of a label that are not divided, and the most sides that divide one.
UNDIVIDED, MOST_SIDES = 2048, 20
#: Vectors in a block, and how many of them meet others at once.
BLOCK, TOGETHER = 4096, 128


@dataclass(frozen=True)
class Plan:
    """What finding vectors with a cosine of ``least`` takes."""

    least: float

    @property
    def step(self) -> float:
        """Width of a code. Projections of unit vectors are apart by a normal value whose
        deviation is their distance."""
        return WIDTH * math.sqrt(2 - 2 * self.least) / STEPS

    @property
    def enough(self) -> int:
        """Collisions that all but MISSED of the pairs have which are just similar enough."""
        p = 2 * NormalDist().cdf(WIDTH) - 1
        share, n = 0.0, 0
        while True:
            share += math.comb(DIRECTIONS, n) * p**n * (1 - p) ** (DIRECTIONS - n)
            if share > MISSED:
                return n
            n += 1

    def tables(self, sides: int) -> int:
        """Tables needed if vectors must lie on the same of two sides that many times."""
        met = (2 * NormalDist().cdf(WIDTH) - 1) * (1 - math.acos(self.least) / math.pi) ** sides
        return math.ceil(math.log(MISSED) / math.log(1 - met))

    def codes(self, unit: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(unit @ directions(unit.shape[1]) / self.step), -60, 60).astype(np.int8)

    def cells(self, codes: np.ndarray, sides: int) -> np.ndarray:
        """For each table, a number for the sides on which each vector lies."""
        which = dividing(self.tables(sides))[:, :sides]
        return ((codes[:, which] >= 0) << np.arange(sides)).sum(2, dtype=np.int64)


@lru_cache
def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, DIRECTIONS))


@lru_cache
def dividing(tables: int) -> np.ndarray:
    """The directions whose sides divide the vectors, in order, for each table."""
    random = np.random.default_rng(11)
    return np.array([random.permutation(DIRECTIONS)[:MOST_SIDES] for _ in range(tables)])


def matrix(lists: pa.Array) -> np.ndarray:
    """Vectors of one length with length 1, in double precision."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def partners(plan: Plan, rows: pa.Table, table: int, sides: int, low: int, high: int) -> pa.Table:
    """Who meets whom in the blocks ``low`` and ``high`` of a cell: ``row``, ``partners`` (copies of all partners) and
    ``first``, the smallest row that partners lead to. With vectors, partners are those
    similar enough that met in no earlier table; without, those with enough collisions."""
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int8).reshape(-1, DIRECTIONS)
    place = codes[:, table % DIRECTIONS]
    order = np.argsort(place, kind="stable")
    codes, place = codes[order], place[order]
    ids, copies, part = (rows[c].to_numpy()[order] for c in ("row", "copies", "part"))
    unit = matrix(rows["vector"])[order] if "vector" in rows.column_names else None
    cells = plan.cells(codes, sides)
    one, two = (np.flatnonzero(part == p) for p in (low, high))
    found = []
    close = lambda a, b, k: np.abs(codes[a, k][:, None] - codes[b, k]) <= STEPS
    for a in (one[i : i + TOGETHER] for i in range(0, len(one), TOGETHER)):
        begin, end = np.searchsorted(place[two], (place[a[0]] - STEPS, place[a[-1]] + STEPS + 1))
        b = two[begin:end]
        count = np.zeros((len(a), len(b)), np.int8)
        for k in range(DIRECTIONS):
            count += close(a, b, k)
        linked = (count >= plan.enough) & close(a, b, table % DIRECTIONS) & (a[:, None] != b)
        if unit is not None and linked.any():
            linked &= unit[a] @ unit[b].T >= plan.least
            for k in range(table):
                linked &= ~((cells[a, k][:, None] == cells[b, k]) & close(a, b, k % DIRECTIONS))
        rows_of, columns = linked.any(1), linked.any(0)
        if not rows_of.any():
            continue
        a, b, linked = a[rows_of], b[columns], linked[np.ix_(rows_of, columns)]
        first_a, first_b = ids[a], ids[b]
        while True:
            least_a = np.minimum(first_a, np.where(linked, first_b, first_a[:, None]).min(1))
            least_b = np.minimum(first_b, np.where(linked, least_a[:, None], first_b).min(0))
            if (least_a == first_a).all() and (least_b == first_b).all():
                break
            first_a, first_b = least_a, least_b
        found.append((ids[a], np.where(linked, copies[b], 0).sum(1), first_a))
        # Within one block each pair comes up from both sides and counts there.
        found.append((ids[b], np.where(linked & (low != high), copies[a][:, None], 0).sum(0), first_b))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("row", "partners", "first"), columns)))


def meet(plan: Plan, coded: DataFrame) -> DataFrame:
    """:func:`partners` over all tables for rows with ``label``, ``size``, ``sides`` and ``codes``."""

    def celled(batches):
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.int8).reshape(-1, DIRECTIONS)
            sides = batch.column("sides").to_numpy()
            lists = [None] * len(sides)
            for s in np.unique(sides):
                at = np.flatnonzero(sides == s)
                for i, cells in zip(at, plan.cells(codes[at], s).tolist()):
                    lists[i] = cells
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema)
    cell = ["label", "size", "sides", "table", "cell"]
    placed = materialize(coded.mapInArrow(celled, f"{kinds}, cells array<long>"))
    keys = placed.select("label", "size", "sides", F.posexplode("cells").alias("table", "cell"))
    full = materialize(keys.groupBy(*cell).agg(F.count("*").alias("rows")).where("rows > 1"))
    each = placed.select(*coded.columns, F.posexplode("cells").alias("table", "cell"))
    blocks = F.ceil(F.col("rows") / BLOCK)
    cut = look_up(each, full, cell, "rows").withColumn("part", F.pmod(F.xxhash64("row"), blocks))
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    ends = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def compared(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sides, table, _, low, high = (k.as_py() for k in key[2:])
        return partners(plan, rows, table, sides, low, high)

    grouped = paired.select("*", *ends).groupBy(*cell, "low", "high")
    return grouped.applyInArrow(compared, "row long, partners long, first long")


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Vectors of the same label whose cosine is ``least`` or more, linked.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for every row ``vec_id``, ``n_links``
    (rows it is linked with), ``component_id`` (the smallest ``vec_id`` that links lead to) and
    ``kept``, which holds for the row with that ``vec_id``. Cosines are computed in double precision,
    so no link is wrong; about one in 500 links at the limit is missed, and hardly any
    closer one. Equal vectors are compared once. Rows without label, and vectors that are null,
    zero or have null or non-finite components, are linked with nothing, nor are vectors
    of different length with each other. Other columns are ignored.
    """
    plan = Plan(least)
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.col("embedding").alias("vector")))
    good = rows.where(F.col("label").isNotNull() & comparable("vector")).select(
        "row", "label", "vector", F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")
    )
    equal = ["label", "x", "y"]
    copied = materialize(good.groupBy(*equal).agg(F.min("row").alias("like"), F.count("*").alias("copies")).where("copies > 1"))
    copies = materialize(look_up(good.select("row", *equal), copied, equal, "copies").select("row", "like", "copies"))
    each = good.join(copies, "row", "left").where("like is null or like = row").select(
        "row", "label", "vector", F.size("vector").alias("size"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    labels = each.groupBy("label", "size").agg(F.count("*").alias("rows")).where("rows > 1")
    sides = F.least(F.lit(MOST_SIDES), F.greatest(F.lit(0), F.ceil(F.log2(F.col("rows") / UNDIVIDED)))).cast("int")
    each = look_up(each, materialize(labels.withColumn("sides", sides)), ["label", "size"], "rows")

    def code(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            for s in np.unique(size):
                part = batch.filter(pa.array(size == s))
                codes = plan.codes(matrix(part.column("vector")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in codes], pa.binary())], [*part.schema.names, "codes"])

    wanted = each.select("row", "copies", "label", "size", "sides", "vector")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema)
    coded = materialize(wanted.mapInArrow(code, f"{kinds}, codes binary"))
    likely = materialize(meet(plan, coded.drop("vector")).select("row").distinct())
    found = materialize(meet(plan, coded.join(likely, "row")))

    groups = smallest_reachable(found.select(F.col("row").alias("a"), F.col("first").alias("b")))
    partner = found.groupBy("row").agg(F.sum("partners").alias("partners"))
    about = groups.join(partner, F.col("row") == F.col("node"), "left").select(F.col("node").alias("like"), "component", "partners")
    known = materialize(
        rows.select("row", "vec_id").join(copies, "row", "left").withColumn("like", F.coalesce("like", "row")).join(about, "like", "left")
        .select("vec_id", F.coalesce("component", "like").alias("component"), (F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    )
    smallest = known.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count("*").alias("rows"))
    return look_up(known, materialize(smallest), ["component"], "rows").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every row of ``embeddings`` among those with its label."""
    return near_duplicates(read_table(prepare(spark), folder, "embeddings"))
