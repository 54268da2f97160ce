"""Finding and masking private data: addresses, numbers and secrets.

Patterns find what has a fixed form. A conditional random field over the shapes of words
adds what people write in many ways, such as phone numbers without a country code and
passwords; it learns from a small table of labelled sentences and labels every word.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import crf, words
from tickwork.llm.private_examples import SENTENCES
from tickwork.session import prepare
from tickwork.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = ["", *KINDS]
#: Words read together; a longer line is read in parts, with so many words around each.
CHAIN, CONTEXT = 200, 12

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Numbers are looked for only where a run of digits begins: no match can begin inside one.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Signs behind a word that change nothing but its shape.
ENDS = ".,;!?)]}>\"'#*$%&|"
TELLING = re.compile(r"[0-9@]")
#: Quotes, brackets and a name like ``password=`` in front of a secret.
NAMED = re.compile(r"""^["'`(\[{<]*(?:[A-Za-z_-]+\s*[=:]\s*)?["'`]*""")
#: What may touch the end of a secret, or of other private data, without being part of it.
AFTER_SECRET, AFTER_OTHERS = re.compile(r"""["'`.,;:>)\]}]+$"""), re.compile(r"[^\w)]+$")


def emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, found from their at sign outwards so that long words cost no more than
    their length."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def by_pattern(text: str) -> list[tuple[int, int, str]]:
    """Spans with a fixed form (start, end, kind), leftmost first within each kind. Kinds may overlap."""
    out = [(a, b, "email") for a, b in emails(text)]
    if TELLING.search(text):
        out += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((*m.span(), "card"))
        out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> str:
    """Letters and digits by kind, runs of digits with their length up to 4."""
    w = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word[:60])
    return re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 4), w)


def traits(word: str) -> list[str]:
    digits = sum(c in "0123456789" for c in word)
    letters = sum(c.isalpha() for c in word)
    out = ["digits" + str(min(digits, 12) // 3), "none" if not digits else "some"]
    if digits >= 2 and letters and len(word) >= 14 and not set(word.strip("\"'.,;!#*$%&")) & set(".,@/:"):
        out.append("jumbled")
    if digits and not letters:
        out.append("number")
    if "@" in word[1:]:
        out.append("at")
    name = re.match(r"\W*([A-Za-z_-]{1,20})[=:](.?)", word)
    if name:
        out.append(("valued " if name[2] else "named ") + name[1].lower())
    return out


def plain(word: str) -> str:
    """The letters and digits that a word begins with, in lower case."""
    return re.sub(r"\W+", "", word[:60].lower())[:12]


def numbers_near(side: str, word: str) -> list[str]:
    """The shape of a word with digits or an at sign, for a word near it; ``side`` says where it stands."""
    return [side + shape(word)[:24]] if TELLING.search(word) else []


def words_before(side: str, word: str) -> list[str]:
    """As :func:`numbers_near`, with the word itself. Short words like "is" stand before anything."""
    name = plain(word)
    return [*numbers_near(side, word), *([side + "w" + name] if len(name) > 3 or not word else [])]


#: What a word adds to the features of each word, by its distance from that word.
AROUND = {
    0: lambda w: ["s" + shape(w[:60].rstrip(".,;!?") or w)[:24], *traits(w)],
    -1: lambda w: words_before("<", w),
    -2: lambda w: words_before("<<", w),
    1: lambda w: numbers_near(">", w),
}


def features(line: list[str]) -> list[list[str]]:
    """Features of each word of a line, from itself and the words around it."""
    at = lambda i: line[i] if 0 <= i < len(line) else ""
    return [[n for k, told in AROUND.items() for n in told(at(i + k))] for i in range(len(line))]


@dataclass
class Reader:
    """A trained field and the number of each feature it was trained on; others count for nothing."""

    field: crf.Field
    known: dict[str, int]

    def __post_init__(self):
        self.telling = {name.lstrip("<")[1:] for name in self.known if name.startswith("<")}

    def stand_in(self, word: str) -> str:
        """A word with the same known features, equal for most words that the field knows nothing of."""
        core = word.rstrip(ENDS)
        if len(word) > 60 or not core.isalpha() or core.lower()[:12] in self.telling:
            return word
        return ("QQQQ" if core.isupper() else "qqqq")[: len(core)] + word[len(core) :]


def varied(line: str, random: Random) -> str:
    """A labelled sentence with another phone number, in other groups of digits, and other keys of the
    same kinds of characters."""

    def phone(_):
        groups = [random.choice([2, 2, 3, 3, 4]) for _ in range(random.choice([3, 4]))] + [2]
        return "{phone|" + random.choice("  -").join("".join(random.choices("0123456789", k=n)) for n in groups) + "}"

    def key(match):
        signs = "".join(s for s in (string.ascii_lowercase, string.ascii_uppercase, string.digits) if set(s) & set(match[1]))
        return "{secret|" + re.sub("[A-Za-z0-9]", lambda _: random.choice(signs), match[1]) + "}" if re.search("[0-9]", match[1]) else match[0]

    return re.sub(r"\{secret\|([^}]*)\}", key, re.sub(r"\{phone\|[^+}][^}]*\}", phone, line))


def learned(sentences: str = SENTENCES, variants: int = 6, seed: int = 2) -> Reader:
    """Train on labelled sentences, one per line, with spans written ``{kind|text}``, and on
    ``variants`` of each that has a number or key to vary."""
    rows, answers, random = [], [], Random(seed)
    lines = sentences.strip().splitlines()
    for line in lines + [v for line in lines for v in (varied(line, random) for _ in range(variants)) if v != line]:
        found, labels = [], []
        for part in re.split(r"(\{\w+\|[^}]*\})", line):
            kind, _, text = part[1:-1].partition("|") if part.startswith("{") else ("", "", part)
            for k, piece in enumerate(text.split()):
                # Punctuation and names like password= stay in one word with what they touch.
                if k == 0 and found and not part[0].isspace() and glued:
                    found[-1] += piece
                    labels[-1] = labels[-1] or LABELS.index(kind)
                else:
                    found.append(piece)
                    labels.append(LABELS.index(kind))
            glued = not text[-1:].isspace()
        rows.append(features(found))
        answers.append(labels)
    known = {name: k for k, name in enumerate(sorted({n for row in rows for word in row for n in word}), 1)}
    numbered = [[[known[n] for n in word] for word in row] for row in rows]
    return Reader(crf.train(LABELS, numbered, answers, rounds=30, batch=16), known)


def plausible(kind: str, text: str) -> bool:
    """Whether a span the field found can be what it is taken for: a number that fails its check
    digit is no card, and one of few digits no phone."""
    digits = "".join(c for c in text if c in "0123456789")
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    return bool(text) if kind == "secret" else bool(TELLING.search(text))


def word_scores(reader: Reader, found: words.Words, line: np.ndarray) -> np.ndarray:
    """Score of each label for each word. A word adds the same wherever it stands, so that is worked
    out once for each different word, and then looked up for all places."""
    _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
    data, number = found.data.tobytes(), {"": 0}
    cuts = zip(found.start[first].tolist(), found.end[first].tolist())
    which = np.array([number.setdefault(reader.stand_in(data[a:b].decode()), len(number)) for a, b in cuts])[which]
    out = np.zeros((len(line), len(LABELS)), np.float32)
    place = np.arange(len(line))
    for k, told in AROUND.items():
        listed, _ = crf.padded([[[reader.known.get(n, 0) for n in told(w)] or [0] for w in number]])
        there = np.clip(place + k, 0, len(line) - 1)
        inside = (there == place + k) & (line[there] == line)
        out += reader.field.scores(listed[0])[np.where(inside, which[there], 0)]
    return out


def labelled(field: crf.Field, scores: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The most likely label of every word. Long lines are read in parts, each with ``CONTEXT`` words of
    the line on both sides, whose labels are not used."""
    place = np.arange(len(line))
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    cut = np.flatnonzero((place - np.repeat(begin, np.diff(np.append(begin, len(line))))) % CHAIN == 0)
    stop = np.append(cut[1:], len(line))
    low = np.maximum(cut - CONTEXT, np.searchsorted(line, line[cut]))
    high = np.minimum(stop + CONTEXT, np.searchsorted(line, line[cut], side="right"))
    out = np.zeros(len(line), np.int8)
    order = np.argsort(high - low, kind="stable")
    for some in (order[k : k + 512] for k in range(0, len(order), 512)):
        at = low[some, None] + np.arange((high - low)[some].max())
        best = field.best(scores[np.minimum(at, len(line) - 1)], at < high[some, None])
        own = (at >= cut[some, None]) & (at < stop[some, None])
        out[at[own]] = best[own]
    return out


def by_field(reader: Reader, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Spans that the field labels in each text; it reads every word."""
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    column = pa.array(texts, pa.large_string())
    found = words.split(column)
    if not len(found.hash):
        return out
    text_of = found.text_of()
    breaks = np.searchsorted(np.flatnonzero(found.data == 10), found.start)
    line = np.cumsum((np.diff(breaks, prepend=0) != 0) | (np.diff(text_of, prepend=0) != 0))
    label = labelled(reader.field, word_scores(reader, found, line), line)
    # Runs of one label in one line; places are counted in characters of their text.
    begins = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(line, prepend=-1) != 0))
    ends = np.append(begins[1:], len(label)) - 1
    characters = np.concatenate(([0], np.cumsum(found.data & 0xC0 != 0x80)))
    lengths = np.array([len(t) for t in texts])
    before = lengths.cumsum() - lengths
    for first, last in zip(begins[label[begins] > 0], ends[label[begins] > 0]):
        i, kind = text_of[first], LABELS[label[first]]
        start, end = (int(characters[x] - before[i]) for x in (found.start[first], found.end[last]))
        text = texts[i][start:end]
        core = NAMED.sub("", text) if kind == "secret" else text.lstrip("\"'[{<:;,.")
        start += len(text) - len(core)
        end = start + len((AFTER_SECRET if kind == "secret" else AFTER_OTHERS).sub("", core))
        if plausible(kind, texts[i][start:end]):
            out[i].append((start, end, kind))
    return out


def spans(reader: Reader, texts: list[str]) -> list[list[tuple[int, int, str, bool]]]:
    """All spans of each text (start, end, kind, fixed): those by pattern, and those by the field
    that touch none of them."""
    out = []
    for fixed, more in zip([by_pattern(t) for t in texts], by_field(reader, texts)):
        free = [s for s in more if not any(a < s[1] and s[0] < b for a, b, _ in fixed)]
        both = [(*s, True) for s in fixed] + [(*s, False) for s in free]
        out.append(sorted(both, key=lambda s: (s[0], KINDS.index(s[2]))))
    return out


def masked(text: str, found: list[tuple[int, int, str, bool]]) -> str:
    """The text with ``[kind]`` in place of each span; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind, _ in found:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``[kind]`` in place of private data in ``text``; all other columns stay as they are."""
    reader = docs.sparkSession.sparkContext.broadcast(learned())

    def rows(batches):
        for batch in words.slices(batches):
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            clean = [t if not f else masked(t, f) for t, f in zip(texts, spans(reader.value, [t or "" for t in texts]))]
            yield batch.set_column(at, "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(rows, docs.schema)


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``found`` and ``masked`` for each document (``doc_id``, ``text``).

    ``found`` lists ``start``, ``end`` (exclusive, in code points), ``kind`` and ``fixed`` (found by a
    pattern) by start; ``masked`` is the text without them. A null text has none and stays
    null. Whole texts are read; other columns are ignored.
    """
    reader = docs.sparkSession.sparkContext.broadcast(learned())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("fixed", pa.bool_())]))

    def rows(batches):
        for batch in words.slices(batches):
            texts = batch.column("text").to_pylist()
            found = spans(reader.value, [t or "" for t in texts])
            clean = [t if not f else masked(t, f) for t, f in zip(texts, found)]
            lists = [[dict(zip(("start", "end", "kind", "fixed"), s)) for s in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, kind), pa.array(clean, pa.string())], ["doc_id", "found", "masked"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, found array<struct<start:int,end:int,kind:string,fixed:boolean>>, masked string"
    )


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of private data in each row of ``documents``."""
    found = find(read_table(prepare(spark), folder, "documents")).drop("masked")
    fixed = F.filter("found", lambda s: s["fixed"])
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.withColumn("fixed", fixed).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:4]), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("found").alias("spans")
    )
