"""Encoding text into the pieces of a SentencePiece BPE model, and decoding it again.

The model's vocabulary is read with its own library; the merging is done here for many
words at once. All symbols of all new words lie in one flat array. A round finds the best
pair of every word (the pair whose joined piece has the best score, the leftmost if
several do), merges these pairs all together and closes the gaps; words without a pair to
merge leave the array. Words are remembered, so a word is merged once per task and not
once per occurrence.

Text is cut into words before spaces: in these models no piece goes on behind a word's end.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import words
from tickwork.session import prepare
from tickwork.sources.tables import read_table

SPACE = "▁"
#: Words remembered by a task before it starts afresh.
REMEMBERED = 400_000
NONE = np.iinfo(np.int32).max
MODEL = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """Pieces of a BPE model with byte fallback: ``text`` and ``rank`` (0 merges first) by id;
    ids that stand for bytes have them in ``byte``, control ids have no text."""

    text: list[str]
    rank: np.ndarray
    byte: dict[int, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
        plain = [not (i in byte or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        text = [model.id_to_piece(i) if plain[i] else "" for i in ids]
        if len(byte) != 256 or any(SPACE in t.lstrip(SPACE) for t in text):
            raise ValueError("the model needs byte fallback and pieces that end with their word")
        scores = np.array([model.get_score(i) for i in ids])
        return cls(text, np.unique(-scores, return_inverse=True)[1].astype(np.int32), byte)


@dataclass
class Merger:
    """Encodes words by a vocabulary; remembers each word's ids."""

    vocabulary: Vocabulary
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        text, rank = self.vocabulary.text, self.vocabulary.rank
        ids = {t: i for i, t in enumerate(text) if t}
        self.single = {ord(t): i for t, i in ids.items() if len(t) == 1}
        joined = sorted(
            (ids[t[:k]] * len(text) + ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids
        )
        self.pair, self.piece = (np.array(x, np.int64) for x in zip(*joined))
        # A piece is calm if all that can be joined to it comes after it in rank: all
        # places where it is the best pair can then be merged in one round.
        left, right = np.divmod(self.pair, len(text))
        self.calm = np.ones(len(text), bool)
        for part in (left, right):
            self.calm[part[rank[self.piece] <= rank[part]]] = False
        self.byte_id = np.zeros(256, np.int32)
        for i, b in self.vocabulary.byte.items():
            self.byte_id[b] = i
        self.apart = "" if any("\n" in t for t in text) else "\n"
        self.cut = re.compile(f"{SPACE}*[^{SPACE}{self.apart}]+|{SPACE}+" + f"|{self.apart}+" * bool(self.apart))
        self.forget()

    def forget(self):
        self.known.clear()
        self.flat, self.start = [], [0]

    def joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours make, or -1."""
        key = np.where((a < 0) | (b < 0), -1, a.astype(np.int64) * len(self.vocabulary.text) + b)
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.piece[at], -1)

    def merge(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``new`` words in a row, and how many each has. Characters without a
        piece come out as their bytes."""
        size = np.array([len(w) for w in new])
        codes = np.frombuffer("".join(new).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, kind = np.unique(codes, return_inverse=True)
        # Symbols: piece ids, or -1 - k for the k-th character that has no piece.
        symbol = np.array([self.single.get(int(c), -1 - k) for k, c in enumerate(kinds)], np.int64)[kind]
        word = np.repeat(np.arange(len(new)), size)
        joined = np.full(len(symbol), -1, np.int64)
        joined[:-1] = np.where(word[1:] == word[:-1], self.joins(symbol[:-1], symbol[1:]), -1)
        done_word, done_symbol = [], []
        rank = self.vocabulary.rank
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(np.r_[first, len(word)])
            order = np.where(joined >= 0, rank[joined], NONE)
            best = np.repeat(np.minimum.reduceat(order, first), count)
            still = best != NONE
            if not still.all():
                done_word.append(word[~still])
                done_symbol.append(symbol[~still])
                word, symbol, joined, order, best = (x[still] for x in (word, symbol, joined, order, best))
                continue
            at = np.flatnonzero(order == best)
            # Of pairs in a row that overlap every other one counts; a pair that isn't calm
            # waits until the one before it is merged, unless that is too far off to matter.
            gap = np.diff(at, prepend=-(10**9))
            gap[np.r_[True, word[at[1:]] != word[at[:-1]]]] = 10**9
            run = np.flatnonzero(gap > 1)
            turn = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            at = at[np.where(self.calm[joined[at]], turn % 2 == 0, gap > 32)]
            symbol[at] = joined[at]
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            merged = at - np.arange(len(at))
            word, symbol, joined = word[left], symbol[left], joined[left]
            for side in (merged - 1, merged):
                side = side[side >= 0]
                after = np.minimum(side + 1, len(symbol) - 1)
                joined[side] = np.where((after > side) & (word[after] == word[side]), self.joins(symbol[side], symbol[after]), -1)
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        if (symbol < 0).any():
            as_bytes = [self.byte_id[list(chr(c).encode("utf-8", "replace"))] for c in kinds]
            width = np.where(symbol < 0, np.array([len(b) for b in as_bytes])[np.maximum(-1 - symbol, 0)], 1)
            out = np.repeat(symbol, width)
            out[out < 0] = np.concatenate([as_bytes[-1 - s] for s in symbol[symbol < 0]])
            word, symbol = np.repeat(word, width), out
        return symbol.astype(np.int32), np.bincount(word, minlength=len(new))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; none for null and empty texts."""
        cut = [self.cut.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(dict.fromkeys(w for text in cut for w in text if w not in self.known))
        if new:
            ids, count = self.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat = np.concatenate((self.flat, ids)).astype(np.int32)
            self.start = np.concatenate((self.start, self.start[-1] + count.cumsum()))
        seen = np.fromiter((self.known[w] for text in cut for w in text), np.int64)
        begin, size = self.start[seen], self.start[seen + 1] - self.start[seen] if len(seen) else seen
        ends = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
        ids = self.flat[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)] if len(seen) else np.zeros(0, np.int32)
        offsets = ends[np.concatenate(([0], np.cumsum([len(text) for text in cut])))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> list[str]:
    """The text of each list of ids: pieces one after the other, without the space put before
    the first; bytes that are no valid text become U+FFFD."""
    piece = [bytes([vocabulary.byte[i]]) if i in vocabulary.byte else t.replace(SPACE, " ").encode() for i, t in enumerate(vocabulary.text)]
    flat, offsets = ids.flatten().to_pylist(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    texts = [b"".join([piece[i] for i in flat[a:b]]).decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
    return [t[1:] if t.startswith(" ") else t for t in texts]


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (piece ids of the whole text) and ``decoded`` (the text they stand for).

    ``model`` is the path of the model file on the machine that starts the job; its
    vocabulary travels with the tasks. Null texts count as empty; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model))

    def rows(batches):
        merger = Merger(vocabulary.value)
        for batch in words.slices(batches):
            ids = merger.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(decode(merger.vocabulary, ids), pa.string())], ["doc_id", "ids", "decoded"]
            )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Count and digests of the pieces of each row of ``documents``. The model is the 32,000-piece
    one in the folder that the environment variable TOKENIZER_DIR names, or ``model``."""
    pieces = with_pieces(read_table(prepare(spark), folder, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
