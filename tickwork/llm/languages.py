"""The language of each document, by labelling its words.

Texts may switch language on the way. A conditional random field gives every word a
probability for each language, from its beginnings and ends, its letter n-grams, whether it
is a frequent word, and the words around it; a document's language is the one with most of
its words. The field is trained on labelled documents, with passages of different
languages put together so that it learns how rarely and how fully a text switches.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import crf, words
from tickwork.session import prepare
from tickwork.sources.tables import read_table

#: Documents of each language to learn from, and characters of a passage taken from each.
DOCUMENTS, PASSAGE = 400, 1500
#: Words that are labelled together.
CHAIN = 64
#: Words remembered by a task before it starts afresh.
REMEMBERED = 400_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


_KIND = np.zeros(256, np.uint8)  # 1: letter or part of a character beyond ASCII, 2: punctuation around words
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[list(b".,;:!?\"'()#*$%&|<>")] = 2
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one range after the other."""
    before = size.cumsum() - size
    return np.arange(size.sum()) + np.repeat(first - before, size)


def features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of words given by where they lie in ``data``, and where each word's rows begin.

    A word has its first and last three letters, all its pairs and triples of bytes with a
    blank at both ends, and itself, which is how the field keeps a lexicon. Words without
    letters have row 0 alone.
    """
    end = end.copy()
    for _ in range(4):
        end -= (_KIND[data[end - 1]] == 2) & (end - start > 1)
    size = end - start
    text = np.full(size.sum() + len(size) + 4, 32, np.uint64)
    at = 1 + size.cumsum() - size + np.arange(len(size))
    text[spans(at, size)] = _LOWER[data[spans(start, size)]]
    lettered = np.concatenate(([0], (_KIND[data] == 1).cumsum()))
    letters = lettered[end] > lettered[start]
    gram = {1: text}
    for n in (2, 3, 4):
        gram[n] = gram[n - 1][:-1] * np.uint64(256) + text[n - 1 :]
    word = np.arange(len(size))
    long = size > 2
    whole = words.mix(np.add.reduceat(text * words.powers(len(text))[0][: len(text)], at) * words.powers(len(text))[1][at] + np.uint64(5))
    parts = [(word, whole), (word[long], gram[4][at[long] - 1]), (word[long], gram[4][at[long] + size[long] - 3] + np.uint64(1 << 40))]
    parts += [(np.repeat(word, size + 2 - n + 1), gram[n][spans(at - 1, size + 2 - n + 1)] + np.uint64(n << 41)) for n in (2, 3)]
    owner = np.concatenate([p[0] for p in parts])
    rows = (words.mix(np.concatenate([p[1] for p in parts])) % np.uint64(crf.ROWS - 1)).astype(np.int64) + 1
    rows[~letters[owner]] = 0
    order = np.argsort(owner, kind="stable")
    return rows[order], np.searchsorted(owner[order], word)


def train(labelled: DataFrame, documents: int = DOCUMENTS, seed: int = 11) -> crf.Field | None:
    """Learn from ``text`` and ``lang``: at most ``documents`` passages of each language, drawn from
    all rows and from any place in the text. None without a labelled text."""
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    start = 1 + F.floor(F.rand(seed) * F.greatest(F.length("text") - PASSAGE, F.lit(0))).cast("int")
    drawn = rows.sampleBy("lang", {k: min(1.0, documents / n) for k, n in counts.items()}, seed)
    passages = drawn.select("lang", F.substring("text", start, F.lit(PASSAGE)).alias("text")).orderBy("lang", "text").collect()
    labels = sorted({p["lang"] for p in passages} or counts)
    number = {k: i for i, k in enumerate(labels)}
    random = np.random.default_rng(seed)
    chains = []
    for p in passages:
        cut = words.split(pa.array([p["text"]]))
        if not len(cut.hash):
            continue
        rows, begin = features(cut.data, cut.start, cut.end)
        found = [part.tolist() for part in np.split(rows, begin[1:])]
        chains += [(found[i : i + CHAIN], number[p["lang"]]) for i in range(0, len(found), CHAIN)]
    sequences, answers = [], []
    for i in random.permutation(len(chains)):
        (a, lang_a), (b, lang_b) = chains[i], chains[random.integers(len(chains))]
        cut = random.integers(1, CHAIN) if random.random() < 0.3 else CHAIN
        sequences.append(a[:cut] + b[: CHAIN - cut])
        answers.append([lang_a] * len(a[:cut]) + [lang_b] * len(b[: CHAIN - cut]))
    return crf.train(labels, sequences, answers, rounds=4)


class Labeller:
    """Labels the words of texts; remembers the scores of each word."""

    def __init__(self, field: crf.Field):
        self.field, self.known, self.scores = field, {}, np.zeros((0, len(field.labels)), np.float32)

    def word_scores(self, found: words.Words) -> np.ndarray:
        distinct, first, of = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.__init__(self.field)
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            of_new = first[new]
            rows, begin = features(found.data, found.start[of_new], found.end[of_new])
            self.known.update(zip((keys[i] for i in new), range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate((self.scores, np.add.reduceat(self.field.weight[rows], begin)))
        return self.scores[np.array([self.known[k] for k in keys], np.int64)][of]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text, the expected share of each language among its words with letters; all
        zero without such a word."""
        found = words.split(texts)
        total = np.zeros((len(texts), len(self.field.labels)))
        if not len(found.hash):
            return total
        score = self.word_scores(found)
        size = np.diff(found.first)
        rows = -(-size // CHAIN)
        text = np.repeat(np.arange(len(texts)), rows)
        start = found.first[text] + CHAIN * (np.arange(len(text)) - np.repeat(rows.cumsum() - rows, rows))
        at = start[:, None] + np.arange(CHAIN)
        real = at < found.first[text + 1][:, None]
        at = np.minimum(at, len(score) - 1)
        lettered = real & (score[at] != 0).any(-1)
        chance, _ = self.field.chances(score[at], real)
        np.add.at(total, text, (chance * lettered[..., None]).sum(1))
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def identify(docs: DataFrame, field: crf.Field | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the share of words in that language, 0 to 1).

    Whole texts are read. ``und`` with score 0 stands for null texts and texts without a
    letter, and for all texts if there was nothing to learn from. Other columns are ignored.
    """
    if field is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def rows(batches):
        labeller = Labeller(shared.value)
        names = np.array([*shared.value.labels, UNKNOWN], object)
        for batch in words.slices(batches):
            texts = batch.column("text")
            share = labeller.shares(texts)
            lettered = np.array([bool(t and LETTER.search(t)) for t in texts.to_pylist()], bool)
            best = np.where(lettered, share.argmax(1), len(names) - 1)
            score = np.where(lettered, np.minimum(share.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each row of ``documents``, learned from two thirds of them."""
    docs = read_table(prepare(spark), folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = train(docs.where(~held_out))
    return identify(docs, field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
