"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Documents and n-grams form a sparse 0/1 matrix, and its product with its own transpose
holds the n-grams that each pair of documents shares. Only a small part of that product is
ever computed:

* Documents with equal sets are one row of the matrix.
* N-grams are in one order for all documents, rare ones first. Two similar sets must share
  an n-gram among the first few of each (as many as may be missing from the other, and one),
  so only that block of columns brings pairs together. N-grams found in one document only
  share nothing and are left out; a count-min table tells them apart.
* The sizes of two sets set a bound on their overlap. A pair is dropped if what is left of
  both sets from a common n-gram on is below it; for the rest the whole overlap is counted.
* Groups of near copies would still bring up each pair among them. So each n-gram first
  pairs its documents with one of them only, the one with the fewest n-grams of its own.
  Once components are known from those links, only pairs across components are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.llm import levels, words
from tickwork.llm.components import smallest_reachable
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

#: Words in an n-gram.
GRAM = 5
#: Percent of the union that two sets must share to be linked.
PERCENT = 80


def grams(texts: pa.Array, n: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as text index and hash, in order. A text with fewer
    words has one: all of them."""
    found = words.split(texts, fold=True)
    if not len(found.hash):
        return found.start, found.hash
    text = found.text_of()
    hashes, whole = found.runs(n)
    size = np.diff(found.first)
    for k in range(1, n):
        for_all = found.first[:-1][size == k]
        if len(for_all):
            hashes[for_all] = words.mix(found.runs(k)[0][for_all])
            whole[for_all] = True
    text, hashes = text[whole], hashes[whole]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def incidence(docs: DataFrame, n: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``size`` of its set, ``set_a`` and ``set_b`` (equal for equal sets),
    ``shared``: its n-grams that others may have too, in order, and ``lead``: how many of
    these lie in the block that must hold a common one. Documents that can't be similar to
    any different set have no ``shared``."""
    table = levels.count(docs, lambda texts: grams(texts, n)[1])

    def rows(batches):
        for batch in words.slices(batches):
            text, hashes = grams(batch.column("text"), n)
            level = table.value.of(hashes)
            order = np.lexsort((hashes, level, text))
            text, hashes, level = text[order], hashes[order], level[order]
            size = np.bincount(text, minlength=batch.num_rows).astype(np.int64)
            first = np.concatenate(([0], size.cumsum()))
            digest = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
            for k, total in enumerate(digest):
                sums = np.concatenate((np.zeros(1, np.uint64), words.mix(hashes + np.uint64(k)).cumsum(dtype=np.uint64)))
                total[:] = sums[first[1:]] - sums[first[:-1]]
            block = size - (percent * size + 99) // 100 + 1
            place = np.arange(len(text)) - first[text]
            lead = np.bincount(text[(place < block[text]) & (level > 0)], minlength=batch.num_rows)
            shared = (level > 0) & (lead[text] > 0)
            cuts = np.concatenate(([0], np.bincount(text[shared], minlength=batch.num_rows).cumsum())).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), *(pa.array(d.view(np.int64)) for d in digest), pa.array(lead.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[shared].view(np.int64)))],
                ["doc_id", "size", "set_a", "set_b", "lead", "shared"],
            )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, size long, set_a long, set_b long, lead int, shared array<long>")


def reaches(overlap, size_a, size_b, percent: int):
    """Whether sets of these sizes with this overlap are similar enough."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def confirmed(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ``rows`` that are similar, by the full overlap."""
    side = lambda name: rows.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shared").alias(f"shared_{name}"))
    both = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(reaches(overlap, F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def links(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (``a``, ``b``) between different sets of ``rows`` that span the same components as all
    similar pairs do. ``rows`` is the incidence with one row per set."""
    rows = materialize(rows.where("lead > 0"))
    entries = materialize(
        rows.select("doc_id", "size", F.size("shared").alias("_n"), F.posexplode(F.slice("shared", F.lit(1), F.col("lead"))).alias("_at", "gram"))
        .select("gram", "doc_id", "size", (F.col("_n") - F.col("_at")).alias("left"), (F.col("size") - F.col("_n")).alias("own"))
    )
    side = lambda frame, name, *more: frame.select(
        "gram", F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "left", "own", *more))
    )
    # What two documents share lies behind the first n-gram they share, so the rest of each from
    # there on must be enough. Pairs for which no common n-gram leaves enough are dropped.
    close = reaches(F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b"), percent)

    # First each n-gram's documents with the one of them that has least of its own.
    hubs = entries.groupBy("gram").agg(F.count("*").alias("_n"), F.min(F.struct("own", "doc_id", "size", "left")).alias("h")).where("_n > 1").select("gram", "h.*")
    around = side(entries, "a").join(side(hubs, "b"), "gram").where((F.col("a") != F.col("b")) & close)
    found = materialize(confirmed(around.select("a", "b").distinct(), rows, percent))
    groups = smallest_reachable(found)

    # Then pairs across the components so far: for each n-gram, all documents with those
    # outside its largest component.
    placed = entries.join(groups, F.col("doc_id") == F.col("node"), "left").select(*entries.columns, F.coalesce("component", "doc_id").alias("group"))
    counts = placed.groupBy("gram", "group").agg(F.count("*").alias("_n"))
    main = counts.groupBy("gram").agg(F.count("*").alias("_groups"), F.max(F.struct("_n", "group"))["group"].alias("_main")).where("_groups > 1").drop("_groups")
    open_entries = materialize(placed.join(main, "gram"))
    a = side(open_entries.where(F.col("group") != F.col("_main")), "a", "group")
    b = side(open_entries.withColumn("main", F.col("group") == F.col("_main")), "b", "group", "main")
    across = a.join(b, "gram").where((F.col("group_a") != F.col("group_b")) & close & (F.col("main_b") | (F.col("a") < F.col("b"))))
    pairs = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return found.union(confirmed(pairs, rows, percent))


def near_duplicates(docs: DataFrame, n: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (the size of its set of n-grams) and ``component_id``: the smallest
    ``doc_id`` that links lead to, itself included.

    Two documents are linked if their sets share ``percent`` of their union or more. Sets are
    of lower-cased words; a document with fewer than ``n`` words has its whole text as its
    one n-gram, and one without words is linked with nothing. ``docs`` needs an integer
    ``doc_id`` and ``text``; other columns are ignored.
    """
    rows = materialize(incidence(docs, n, percent))
    same = ["size", "set_a", "set_b"]
    sets = rows.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = rows.where("lead > 0").join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = smallest_reachable(links(firsts, percent))
    named = materialize(sets.join(groups, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id")))
    return rows.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, n: int = GRAM, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their component, with all their columns."""
    gone = near_duplicates(docs, n, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and component of every row of ``documents``."""
    return near_duplicates(read_table(prepare(spark), folder, "documents"))
