"""The trie of conversation beginnings against one built node by node."""

from __future__ import annotations

import random

import pytest

from plain_trie import plain_trie
from tickwork.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


@pytest.mark.parametrize("block", [2, 4096])
def test_trie(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK", block)
    r = random.Random(block)
    # Made-up turns of few kinds, so that beginnings of all lengths are shared.
    talks = {c: [(r.choice(["user", ""]), r.choice(["", "a b", "c"])) for _ in range(r.randrange(1, 7))] for c in range(80)}
    talks |= {100 + c: talks[3] + talks[4] for c in range(30)} | {200: talks[3] * 30, 201: talks[3] * 30}
    rows = [(c, k if k else None, role or None, text or None, 7) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", 7)], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(500,), (500,), (3,), (None,)], "conv_id long")
    for given, expected in ((None, talks), (silent, talks | {500: []})):
        got = [tuple(row) for row in prefixes.trie(turns, given).collect()]
        told = plain_trie(expected)
        assert len(got) == len(told) and set(got) == told


def test_empty_table(spark):
    assert prefixes.trie(spark.createDataFrame([], SCHEMA)).count() == 0
