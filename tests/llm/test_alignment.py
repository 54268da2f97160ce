"""Alignment of two tokenizers against a plain version that walks over every token."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwork.llm import alignment

# Made up for the test: marks of control tokens, blanks, bytes without a piece, texts that change.
TEXTS = [
    "The tokenizers agree on most words, rarely on unbelievable ones.", "The tokenizers agree on most words.", None, "", " ", "\n\n  x\t",
    "<|endoftext|> </s> <s> [INST]", "naïve café 日本語 𐍈 \u0085", "a▁b", "    indented = 1\n" * 40, "1234567 3.14159", "x" * 500, "the the the the",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]


def by_hand(files):
    """Per text the groups of ids, and the id pairs linked."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = alignment.byte_of_letter()
    bytes_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in TEXTS:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        told = [[f(i) for i in side] for f, side in zip((bytes_a, bytes_b), ids)]
        if not text or any(b"".join(side) != (" " + text).encode() for side in told):
            yield [], [], []
            continue
        ends = []
        for side in told:
            at, found = 0, {}
            for k, t in enumerate(side):
                at += len(t)
                found[at] = k
            ends.append(found)
        groups, done = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = (ends[0][end] + 1, ends[1][end] + 1)
            groups.append((ids[0][done[0] : stop[0]], ids[1][done[1] : stop[1]]))
            done = stop
        yield *ids, groups


def test_alignment_equals_a_walk_over_all_tokens(spark, files):
    rows = [(k, t, k) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    found = alignment.align(docs, *files)
    expected = list(by_hand(files))
    count = collections.Counter((a[-1], b[-1]) for _, _, groups in expected for a, b in groups)
    assert {(r["a"], r["b"]): r["n"] for r in found.links().collect()} == count
    highest = collections.defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    got = {r["doc_id"]: r for r in alignment.rated(found).collect()}
    assert len(got) == len(TEXTS)
    for k, (a, b, groups) in enumerate(expected):
        r, links = got[k], [(x[-1], y[-1]) for x, y in groups]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert r["n_best"] == sum(count[x] == highest[x[1]] for x in links) and r["count_sum"] == sum(count[x] for x in links)
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert r["groups_sha256"] == (hashlib.sha256(told.encode()).hexdigest() if groups else "")


def test_repeated_rows_and_empty_table(spark, files):
    docs = spark.createDataFrame([(None, "same words"), (1, "same words"), (1, "same words")], "doc_id long, text string")
    rows = alignment.rated(alignment.align(docs, *files)).collect()
    assert [(r["n_links"], r["count_sum"]) for r in rows] == [(2, 6)] * 3
    assert alignment.rated(alignment.align(docs.limit(0), *files)).count() == 0
