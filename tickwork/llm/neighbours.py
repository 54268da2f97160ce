"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids are fitted on a bounded sample and divide the vectors into posting lists. A
vector near a border goes to several lists, so a query needs few of them. A query finds
its centroids by walking a graph that links each centroid to its nearest ones, starting
from a few, and searches only the lists whose centroid is not much farther than the
nearest, but always enough lists to find as many neighbours as asked for. How much farther is
measured: a few queries are answered exactly first, and the reach grows until the lists hold
nearly all of their neighbours. Lists are cut into blocks of bounded size, so a list that gets
a large part of all vectors, like one of equal vectors, is spread over many tasks.

Vectors get one more component that makes them all equally long; the largest inner product
is then the smallest distance, and lists can be told apart by distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors per posting list, on average, and lists at most.
LIST_SIZE, MOST_LISTS = 500, 4096
#: A vector goes to every list at most this many times as far as its nearest (squared), up to COPIES.
BORDER, COPIES = 1.15, 4
#: A query searches every list at most this many times as far as its nearest (squared), up to PROBES;
#: both are raised if that misses too many neighbours.
REACH, PROBES = 1.6, 24
#: Queries answered exactly to measure that, and the share of their neighbours that the lists must hold.
TRIALS, RECALL = 100, 0.96
#: Numbers held at once while centroids are compared with vectors.
HELD = 1 << 24
#: Vectors or queries in a block of a list, on average.
BLOCK = 4096
#: Queries compared with a block at once.
TOGETHER = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two arrays."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


@dataclass
class Centroids:
    """Centres of the posting lists, linked to their nearest ones; ``longest`` is the length that
    vectors are extended to."""

    centre: np.ndarray
    near: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, longest: float, rounds: int = 12, links: int = 16, seed: int = 5) -> Centroids:
        """K-means that moves centres without vectors, and those of the smallest lists, into the fullest ones."""
        random = np.random.default_rng(seed)
        points = extended(sample, longest)
        centre = points[random.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(rounds):
            own = distances(points, centre).argmin(1)
            count = np.bincount(own, minlength=len(centre))
            total = np.zeros_like(centre)
            np.add.at(total, own, points)
            centre = total / np.maximum(count, 1)[:, None]
            fullest = np.argsort(-count, kind="stable")
            # A list of over twice the mean size is worth the centre of one below a quarter of it.
            moved = max((count == 0).sum(), min((count > 2 * count.mean()).sum(), (count < count.mean() / 4).sum()))
            empty, full = fullest[::-1][:moved], fullest[:moved]
            centre[empty] = centre[full] + random.normal(0, 1e-3, (len(empty), centre.shape[1]))
        near = np.argsort(distances(centre, centre), axis=1, kind="stable")[:, 1 : links + 1]
        return cls(centre, near, longest)

    def nearest(self, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``n`` centroids near each point, nearest first, with squared distances: a walk
        over the graph that goes on from the best found until none is better. Where the walk would
        pass as many centroids as there are, all are compared."""
        n = min(n, len(self.centre))
        width = min(len(self.centre), max(2 * n, 32))
        passed = width + width // 2 * self.near.shape[1]
        rows = max(1, HELD // (passed * points.shape[1]))
        if len(points) > rows:
            parts = [self.nearest(points[i : i + rows], n) for i in range(0, len(points), rows)]
            return np.concatenate([f for f, _ in parts]), np.concatenate([d for _, d in parts])
        if passed >= len(self.centre):
            far = distances(points, self.centre)
            order = np.argsort(far, axis=1, kind="stable")[:, :n]
            return order, np.take_along_axis(far, order, 1)
        entry = np.linspace(0, len(self.centre) - 1, width).astype(int)
        best = np.tile(entry, (len(points), 1))
        far = distances(points, self.centre[entry])
        while self.near.shape[1]:
            seen = np.concatenate((best, self.near[best[:, : width // 2]].reshape(len(points), -1)), 1)
            seen.sort(axis=1)
            again = np.zeros(seen.shape, bool)
            again[:, 1:] = seen[:, 1:] == seen[:, :-1]
            dot = np.einsum("ijk,ik->ij", self.centre[seen], points)
            away = (points**2).sum(1)[:, None] + (self.centre**2).sum(1)[seen] - 2 * dot
            away[again] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            best, before = np.take_along_axis(seen, order, 1), far
            far = np.take_along_axis(away, order, 1)
            if far.shape == before.shape and np.allclose(far.sum(1), np.sort(before, 1).sum(1)):
                break
        order = np.argsort(far, axis=1, kind="stable")[:, :n]
        return np.take_along_axis(best, order, 1), np.maximum(np.take_along_axis(far, order, 1), 0)


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a last component that makes them ``longest`` long."""
    return np.column_stack((vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))))


def aimed(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries of length ``longest`` with a last component of zero: the nearest :func:`extended`
    vector is the one with the largest inner product."""
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    scaled = queries / np.abs(queries).max(1, keepdims=True)
    return np.column_stack((scaled * (longest / np.sqrt((scaled**2).sum(1, keepdims=True))), np.zeros(len(queries))))


def first_copies(vectors: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` smallest ids of each group of equal vectors."""
    group = np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)
    order = np.lexsort((ids, group))
    # A row that came twice counts once.
    order = order[np.r_[True, (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)]]
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < n]


def comparable(vector: str) -> Column:
    """Whether a vector is not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that are :func:`comparable`."""
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(comparable("vector"))


def best_of(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best rows of each query, nearest first, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    place = np.arange(len(order)) - np.searchsorted(query, query)
    return order[place < k]


def exact_neighbours(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query`` (its position) and ``vec_id`` of the ``k`` best of all ``rows`` for a few queries."""

    def best(frames):
        kept = pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        for frame in frames:
            for part in (frame.iloc[i : i + BLOCK] for i in range(0, len(frame), BLOCK)):
                vec = part["vec_id"].to_numpy()
                query, at = np.nonzero(ids[:, None] != vec)
                score = (queries @ np.stack(part["vector"]).T)[query, at]
                kept = pd.concat((kept, pd.DataFrame({"query": query, "vec_id": vec[at], "score": score})))
                kept = kept.iloc[best_of(kept["query"].to_numpy(), kept["vec_id"].to_numpy(), kept["score"].to_numpy(), k)]
        yield kept

    found = rows.mapInPandas(best, "query long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("_place", place).where(F.col("_place") <= k).select("query", "vec_id")


def reach_for(index: Centroids, goals: np.ndarray, lists_of: dict[tuple[int, int], set[int]]) -> tuple[float, int]:
    """How far to search, as REACH and PROBES, so that the lists hold RECALL of the true neighbours.

    ``lists_of`` has the lists of each neighbour by query (position in ``goals``) and id.
    """
    probes = PROBES
    while lists_of:
        found, far = index.nearest(goals, probes)
        ratio = [dict(zip(f.tolist(), (d / max(d[0], 1e-12)).tolist())) for f, d in zip(found, far)]
        needed = sorted(min(ratio[q].get(x, np.inf) for x in lists) for (q, _), lists in lists_of.items())
        needed = needed[int(np.ceil(RECALL * len(needed))) - 1]
        if needed < np.inf:
            return max(REACH, needed * (1 + 1e-9)), probes
        probes *= 2
    return REACH, probes


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` in double precision on the vectors as given; a row is never its own neighbour.
    All rows are in the index; ties go to the smaller id. Rows that :func:`usable` leaves out
    take no part.
    """
    spark = vectors.sparkSession
    rows = materialize(usable(vectors))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = np.array([r[0] for r in rows.sample(min(1.0, SAMPLE / total), seed=3).select("vector").limit(2 * SAMPLE).collect()] or [rows.first()["vector"]])
    lists = max(1, min(MOST_LISTS, total // LIST_SIZE, len(sample) // 4))
    index = spark.sparkContext.broadcast(Centroids.fit(sample, lists, longest))

    def placed(frames, found_for):
        """Each vector with the lists that ``found_for`` picks for it, nearest first."""
        for frame in frames:
            for part in (frame.iloc[i : i + 512] for i in range(0, len(frame), 512)):
                yield part.assign(lists=found_for(np.stack(part["vector"])))

    def homes(points: np.ndarray) -> list[np.ndarray]:
        found, far = index.value.nearest(extended(points, longest), COPIES)
        return [f[w] for f, w in zip(found, far <= BORDER * far[:, :1] + 1e-12)]

    placing = "vec_id long, vector array<double>, lists array<int>"
    posted = materialize(
        rows.mapInPandas(lambda frames: placed(frames, homes), placing).select("vec_id", "vector", F.posexplode("lists").alias("place", "list"))
    )
    in_list = posted.groupBy("list").agg(F.count("*").alias("rows"), F.count_if(F.col("place") == 0).alias("own")).collect()
    # Every vector is counted in its nearest list only, so sums over lists count none twice.
    own = np.zeros(len(index.value.centre), np.int64)
    own[[r["list"] for r in in_list]] = [r["own"] for r in in_list]

    tried = usable(queries).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).collect()
    lists_of: dict[tuple[int, int], set[int]] = {}
    if tried and len(own) > PROBES:
        trial = np.array([r["vector"] for r in tried])
        true = materialize(exact_neighbours(rows, np.array([r["vec_id"] for r in tried]), trial, k))
        for r in posted.select("vec_id", "list").join(F.broadcast(true), "vec_id").distinct().collect():
            lists_of.setdefault((r["query"], r["vec_id"]), set()).add(r["list"])
    reach, probes = reach_for(index.value, aimed(trial, longest), lists_of) if lists_of else (REACH, PROBES)

    def searched(points: np.ndarray) -> list[np.ndarray]:
        """The lists near each query that hold ``k`` vectors besides its own at least, if there are as many."""
        goals = aimed(points, longest)
        found, far = index.value.nearest(goals, probes)
        before = np.cumsum(own[found], 1) - own[found]
        wanted = (far <= reach * far[:, :1] + 1e-12) | (before <= k)
        lists = [f[w] for f, w in zip(found, wanted)]
        for i in np.flatnonzero(own[found].sum(1) <= k):
            every = np.argsort(distances(goals[i : i + 1], index.value.centre)[0], kind="stable")
            enough = np.searchsorted(np.cumsum(own[every]), k, side="right") + 1
            lists[i] = np.union1d(lists[i], every[:enough])
        return lists

    asked = materialize(
        usable(queries).mapInPandas(lambda frames: placed(frames, searched), placing).select("vec_id", "vector", F.explode("lists").alias("list"))
    )
    blocks_of = lambda frame, name: frame.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    blocks = blocks_of(posted, "blocks").join(blocks_of(asked, "query_blocks"), "list")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    asked = asked.join(blocks, "list").select("list", one("query_blocks").alias("query_block"), every("blocks").alias("block"), "vec_id", "vector")
    stored = posted.join(blocks, "list").select("list", every("query_blocks").alias("query_block"), one("blocks").alias("block"), "vec_id", "vector")

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, stored_ids = np.stack(stored["vector"]), stored["vec_id"].to_numpy()
        # Ties go to the smaller id, so more copies of a vector cannot be among the best.
        first = first_copies(x, stored_ids, k + 1)
        x, stored_ids = x[first], stored_ids[first]
        parts = []
        for part in (asked.iloc[i : i + TOGETHER] for i in range(0, len(asked), TOGETHER)):
            q, ids = np.stack(part["vector"]), part["vec_id"].to_numpy()
            near = q @ x.T
            near[ids[:, None] == stored_ids] = -np.inf
            least = -np.finfo(float).max
            bound = np.maximum(np.partition(near, -k, axis=1)[:, -k], least) if near.shape[1] > k else np.full(len(q), least)
            a, b = np.nonzero(near >= np.maximum(bound - 1e-9 * longest**2, least)[:, None])
            # Summed the same way for every pair, so equal vectors have equal scores.
            score = np.concatenate([(q[a[i : i + 65536]] * x[b[i : i + 65536]]).sum(1) for i in range(0, len(a), 65536)] or [np.zeros(0)])
            kept = best_of(a, stored_ids[b], score, k)
            parts.append(pd.DataFrame({"query_id": ids[a[kept]], "vec_id": stored_ids[b[kept]], "score": score[kept]}))
        return pd.concat(parts)

    block = ("list", "query_block", "block")
    found = asked.groupBy(*block).cogroup(stored.groupBy(*block)).applyInPandas(search, "query_id long, vec_id long, score double")
    # The k best of each query; a vector found in several lists counts once.
    best = found.distinct().groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.s")).alias("score")
    )


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for those whose id is divisible by 20."""
    vectors = read_table(prepare(spark), folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
