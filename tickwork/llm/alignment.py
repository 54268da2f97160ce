"""Two tokenizers over the same texts: which tokens of one stand for which of the other.

Tokenizer A is a byte-level BPE (a ``tokenizers`` JSON file), B a SentencePiece BPE model with
byte fallback. Both cut the same bytes. Wherever a token of A and one of B end at the same
byte, a group of tokens ends, and its last two tokens are linked. Most groups hold one token
of each side with the same bytes. Which id of B that is for an id of A is known before any
text is read, so these links are counted in one vector as long as A's vocabulary. Only the
other groups' links are counted by pair, which takes a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import words
from tickwork.llm.frequent import look_up
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level vocabulary's words are split off before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable characters of
    Latin-1 stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """Both tokenizers as they travel to the tasks: ``a`` maps A's tokens (bytes) to ids, ``b`` is
    B's model file."""

    a: dict[bytes, int]
    b: bytes

    @classmethod
    def read(cls, byte_level: str, pieces: str) -> Tokenizers:
        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        letters = byte_of_letter()
        vocabulary = model["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary must follow its merges")
        with open(pieces, "rb") as file:
            return cls({bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}, file.read())

    @cached_property
    def first(self):
        from tiktoken import Encoding

        return Encoding("a", pat_str=SPLIT, mergeable_ranks=self.a, special_tokens={})

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.b)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        found = {i: t for t, i in self.a.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        model = self.second
        return [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1."""
        # Of a byte and a piece with equal bytes the piece counts, which comes later.
        found = {t: i for i, t in enumerate(self.bytes_b) if t}
        return np.array([found.get(t, -1) if t else -1 for t in self.bytes_a])

    @cached_property
    def written(self) -> list[bytes]:
        """Each id and what follows it: in A ``,`` or at a group's end ``|``, in B ``,`` or ``;``."""
        return [b"%d%c" % (i, c) for n, ends in ((len(self.bytes_a), b",|"), (len(self.bytes_b), b",;")) for i in range(n) for c in ends]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids of each text behind a blank; none for null and empty texts and those
        whose bytes a side doesn't give back."""
        a = [self.first.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.second.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            back = (b"".join([table[i] for i in ids]) for table, ids in ((self.bytes_a, a[k]), (self.bytes_b, b[k])))
            if not text or any(x != (" " + text).encode() for x in back):
                a[k], b[k] = [], []
        return a, b

    def cut(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Token and group counts of each text, a digest of its groups, and its links: ``equal``
        (ids of A linked with the id of the same bytes), and ``last_a`` with ``last_b`` for others."""
        a, b = self.encode(texts)
        size_a, size_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64, n.sum()) for side, n in ((a, size_a), (b, size_b)))
        # Both sides of a text have as many bytes, so ends can be compared across all texts.
        end_a, end_b = (np.array([len(t) for t in table])[ids].cumsum() for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        at = np.searchsorted(end_b, end_a)
        closes_a = end_b[at] == end_a
        last_a = np.flatnonzero(closes_a)
        last_b = at[last_a]
        closes_b = np.zeros(len(b), bool)
        closes_b[last_b] = True
        # Groups one after the other, A's tokens before B's in each.
        before = np.r_[0, last_b + 1][closes_a.cumsum() - closes_a]
        after = last_a[closes_b.cumsum() - closes_b] + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before] = 2 * a + closes_a
        order[np.arange(len(b)) + after] = 2 * (len(self.bytes_a) + b) + closes_b
        stop = np.r_[0, (size_a + size_b).cumsum()]
        order, written = order.tolist(), self.written
        digests = [hashlib.sha256(b"".join([written[c] for c in order[i:j]])[:-1]).hexdigest() if j > i else "" for i, j in zip(stop[:-1], stop[1:])]

        text = np.repeat(np.arange(len(texts)), size_a)[last_a]
        link_a, link_b = a[last_a], b[last_b]
        equal = self.same[link_a] == link_b

        def lists(ids: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
            ends = np.r_[0, np.bincount(text[chosen], minlength=len(texts)).cumsum()]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[chosen], pa.int32()))

        return {
            "n_a": pa.array(size_a, pa.int64()), "n_b": pa.array(size_b, pa.int64()),
            "n_groups": pa.array(np.bincount(text, minlength=len(texts)), pa.int64()), "groups_sha256": pa.array(digests),
            "equal": lists(link_a, equal), "last_a": lists(link_a, ~equal), "last_b": lists(link_b, ~equal),
        }


@dataclass
class Alignment:
    """``texts`` has one row per document, with its links; ``equal`` says how often each id of A is
    linked with the id of the same bytes (``same``), ``pairs`` how often other ids are (``a``, ``b``, ``n``);
    ``highest`` is the count of the most frequent link of each id of B."""

    texts: DataFrame
    pairs: DataFrame
    equal: np.ndarray
    same: np.ndarray
    highest: np.ndarray

    def links(self) -> DataFrame:
        """How often each id of A (``a``) is linked with each of B (``b``) in all texts: ``n``."""
        known = [(int(i), int(self.same[i]), int(self.equal[i])) for i in np.flatnonzero(self.equal)]
        return self.pairs.unionByName(self.pairs.sparkSession.createDataFrame(known, self.pairs.schema))


def align(docs: DataFrame, byte_level: str, pieces: str) -> Alignment:
    """Tokenize ``text`` of every row of ``docs`` with both tokenizers (paths of their files) and count all links.

    Rows are kept apart even if they are equal or have no ``doc_id``. Null and empty texts
    have no tokens, nor have texts that a tokenizer changes. Other columns are ignored.
    """
    spark = docs.sparkSession
    both = Tokenizers.read(byte_level, pieces)
    same, pieces_in_b = both.same, len(both.bytes_b)
    sent = spark.sparkContext.broadcast(Tokenizers(both.a, both.b))

    def tokenized(batches):
        for batch in words.slices(batches, most=1 << 20):
            columns = sent.value.cut(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns.values()], ["row", "doc_id", *columns])

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, equal array<int>, last_a array<int>, last_b array<int>"
    texts = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(tokenized, schema))

    def counted(batches):
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("equal").flatten(), minlength=len(total))
        a = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(total[a])], ["a", "n"])

    equal = np.zeros(len(same), np.int64)
    for a, n in texts.select("equal").mapInArrow(counted, "a int, n long").groupBy("a").agg(F.sum("n")).collect():
        equal[a] = n
    pairs = materialize(irregular(texts).groupBy("a", "b").agg(F.count("*").alias("n")))
    highest = np.zeros(pieces_in_b, np.int64)
    np.maximum.at(highest, same[equal > 0], equal[equal > 0])
    for b, n in pairs.groupBy("b").agg(F.max("n")).collect():
        highest[b] = max(highest[b], n)
    return Alignment(texts, pairs, equal, same, highest)


def irregular(texts: DataFrame) -> DataFrame:
    """``row``, ``a`` and ``b`` of every link between tokens with different bytes."""
    return texts.select("row", F.inline(F.arrays_zip(F.col("last_a").alias("a"), F.col("last_b").alias("b")))).toDF("row", "a", "b")


def rated(found: Alignment) -> DataFrame:
    """Each document's counts, with ``n_best``: links that are the most frequent of their id of B, and
    ``count_sum``: how often its links occur in all texts, added up."""
    spark = found.texts.sparkSession
    known = spark.sparkContext.broadcast((found.equal, found.equal == found.highest[found.same]))

    def rate(batches):
        count, best = known.value
        for batch in batches:
            lists = batch.column("equal")
            ids, stop = lists.flatten().to_numpy(), np.r_[0, lists.value_lengths().to_numpy().cumsum()]
            sums = [pa.array(np.diff(np.r_[0, per_id[ids].cumsum(dtype=np.int64)][stop])) for per_id in (best, count)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], [*batch.schema.names[:-1], "_best", "_sum"])

    plain = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    columns = [c.split()[0] for c in plain.split(", ")]
    texts = found.texts.select(*columns, "equal").mapInArrow(rate, plain + ", _best long, _sum long")
    highest = spark.createDataFrame([(int(b), int(found.highest[b])) for b in np.flatnonzero(found.highest)], "b int, highest long")
    pairs = found.pairs.join(F.broadcast(highest), "b")
    others = look_up(irregular(found.texts), pairs, ["a", "b"], "n").groupBy("row").agg(
        F.count_if(F.col("n") == F.col("highest")).alias("_more_best"), F.sum("n").alias("_more")
    )
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return texts.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        add("_best", "_more_best").alias("n_best"), add("_sum", "_more").alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each row of ``documents``.
    The vocabularies lie in the folder ``tokenizers`` or the one that TOKENIZER_DIR names."""
    at = tokenizers or os.environ["TOKENIZER_DIR"]
    return rated(align(read_table(prepare(spark), folder, "documents"), os.path.join(at, BYTE_LEVEL), os.path.join(at, PIECES)))
