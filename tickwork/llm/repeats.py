"""Removal of passages that occur earlier in the corpus.

A window is a run of consecutive words of one document. A first pass over the texts
counts windows in a count-min table (:mod:`tickwork.llm.levels`); a second pass groups
exactly only those that the table holds to be repeated. As the table never counts too
low, no repeat is lost.

Neighbouring windows share most of their words, so the table does not count each window
but its anchor, the run of half its length with the smallest hash inside it. Equal
windows have equal anchors at the same place, so an anchor comes up at least as often as
each window it stands for, and the table has several times fewer entries. The windows that
pass are counted themselves in a second, sparser table before any is sent to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.llm import levels, words
from tickwork.session import prepare
from tickwork.sources.tables import read_table

#: Words in a window.
WINDOW = 20

_LAST = np.uint64(2**64 - 1)


def sliding(best: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each value and the ``n - 1`` after it."""
    out, width = x.copy(), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = best(out[:-step], out[step:])
        width += step
    return out


def anchors(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of the half-length run from it on, the anchor of the window
    from it on, and whether that window lies within one text."""
    half = window // 2
    runs, inside = found.runs(half)
    runs[~inside] = _LAST
    _, whole = found.runs(window)
    return runs, sliding(np.minimum, runs, window - half + 1), whole


def anchor_occurrences(texts: pa.Array, window: int = WINDOW) -> np.ndarray:
    """The hash of every run that is the anchor of some window, once for each place it stands at."""
    found = words.split(texts)
    if not len(found.hash):
        return found.hash
    runs, anchor, whole = anchors(found, window)
    anchor[~whole] = 0
    reach = window - window // 2 + 1
    return runs[sliding(np.maximum, anchor[::-1], reach)[::-1] == runs]


def later_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``start``, with what tells documents apart: the words at which windows begin that also begin earlier, in
    a document before or at an earlier word of the same one. ``docs`` are :func:`told_apart`."""
    key = key_of(docs)
    anchored = levels.count(docs, lambda texts: anchor_occurrences(texts, window))

    def passing(texts):
        """The words of ``texts``, the windows with a repeated anchor, and their hashes."""
        found = words.split(texts)
        if not len(found.hash):
            return found, found.start, found.hash
        _, anchor, whole = anchors(found, window)
        at = np.flatnonzero(whole)
        at = at[anchored.value.of(anchor[at]) > 0]
        return found, at, found.runs(window)[0][at]

    table = levels.count(docs, lambda texts: passing(texts)[2], levels.SLOT_BITS + 1)

    def suspected(batches):
        """Windows that both tables hold to be repeated. Of equal windows in a slice of the
        texts only the first is left to compare; the others are ``known`` to be later and
        get a hash of their own, so a frequent passage doesn't meet in one task."""
        for batch in words.slices(batches):
            found, at, runs = passing(batch.column("text"))
            again = table.value.of(runs) > 0
            at, runs = at[again], runs[again]
            text = found.text_of()[at]
            doc, kind = (batch.column(c).to_numpy()[text] for c in (key[0], key[-1]))
            start = at - found.first[text]
            order = np.lexsort((start, kind, doc, runs))
            runs, doc, kind, start = runs[order], doc[order], kind[order], start[order]
            first = np.searchsorted(runs, runs)
            # A row that comes twice has the same windows, none of them later than the other's.
            known = (doc != doc[first]) | (kind != kind[first]) | (start != start[first])
            runs[known] = words.mix(runs[known] + words.mix((doc[known] + 3 * kind[known]).astype(np.uint64)) + start[known].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), *map(pa.array, (doc, kind)[: len(key)]), pa.array(start.astype(np.int32)), pa.array(known)],
                ["run", *key, "start", "known"],
            )

    rows = docs.select(*key, "text").mapInArrow(suspected, f"run long, {' long, '.join(key)} long, start int, known boolean")
    place = F.rank().over(Window.partitionBy("run").orderBy(*key, "start"))
    return rows.withColumn("_place", place).where(F.col("known") | (F.col("_place") > 1)).select(*key, "start")


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``, by which documents come one after the other (those without id last), and
    if ids are repeated, ``_text``, which tells apart different texts of one id."""
    told = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_doc"))
    single = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return told if single else told.withColumn("_text", F.xxhash64("text"))


def key_of(docs: DataFrame) -> list[str]:
    return [c for c in ("_doc", "_text") if c in docs.columns]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words left of each document, one space apart.

    A word goes if a window over it begins earlier too. Windows are judged on the texts as
    they come in. ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Null, empty and short texts have no windows and keep all words. Documents without id come
    last; several texts of one id come one after the other. Rows that repeat both id and text are
    one document, and what is left of it is the same in each.
    """
    docs = told_apart(docs)
    key = key_of(docs)
    starts = later_windows(docs, window).groupBy(*key).agg(F.collect_set("start").alias("_starts"))
    texts = docs.join(starts.hint("shuffle_hash"), key, "left").select("doc_id", "text", "_starts")

    def keep(batches):
        for batch in words.slices(batches):
            found = words.split(batch.column("text"))
            marks = batch.column("_starts")
            text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False))
            opened = found.first[text] + marks.flatten().to_numpy(zero_copy_only=False)
            depth = np.zeros(len(found.hash) + 1, np.int64)
            np.add.at(depth, opened, 1)
            np.add.at(depth, opened + window, -1)
            kept = depth.cumsum()[:-1] == 0
            total = np.concatenate(([0], kept.cumsum()))[found.first]
            left = np.diff(total)
            # Each kept word and the byte behind it; the last of each text loses that byte again.
            start, size = found.start[kept], (found.end - found.start)[kept] + 1
            offset = np.concatenate(([0], size.cumsum()))
            picked = np.arange(offset[-1]) + np.repeat(start - offset[:-1], size)
            out = np.append(found.data, np.uint8(32))[picked]
            out[offset[1:] - 1] = 32
            ends = offset[total]
            texts = [out[a : max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first)), pa.array(np.diff(found.first) - left), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return texts.mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of ``documents`` without passages of 20 words that occur earlier."""
    left = without_repeats(read_table(prepare(spark), folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
