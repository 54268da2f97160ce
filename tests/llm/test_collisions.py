"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tickwork.llm import collisions

SCHEMA = "vec_id long, embedding array<float>, label int, row int, partners int"


@pytest.mark.parametrize("undivided, block", [(2048, 4096), (40, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, undivided, block):
    monkeypatch.setattr(collisions, "UNDIVIDED", undivided)
    monkeypatch.setattr(collisions, "BLOCK", block)
    random = np.random.default_rng(2)
    # Made-up vectors: one large group of near copies, chains of smaller ones, equal and scaled ones.
    base = random.normal(size=(60, 24))
    x = np.concatenate([base, base[0] + random.normal(0, 0.08, (90, 24)), base[:30] + random.normal(0, 0.2, (30, 24)), base[:20], base[:20] * 3]).astype(np.float32)
    label = np.r_[np.zeros(150, int), random.integers(0, 2, len(x) - 150)]
    rows = [(i, v.tolist(), int(k), 1, 1) for i, (v, k) in enumerate(zip(x, label))]
    nan, first = float("nan"), x[0].tolist()
    odd = [None, [], [0.0] * 24, [nan] + first[1:], [None] + first[1:], [float("inf")] + first[1:], first[:23]]
    rows += [(1000 + i, v, 0, 1, 1) for i, v in enumerate(odd)] + [(1100, first, None, 1, 1)]
    got = {r["vec_id"]: r for r in collisions.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    first = np.arange(len(x))
    for _ in x:
        first = np.where(linked, first, len(x)).min(1)
    for i in range(len(x)):
        r = got[i]
        assert (r["n_links"], r["component_id"], r["kept"]) == (linked[i].sum() - 1, first[i], first[i] == i)
    assert all((r["n_links"], r["component_id"], r["kept"]) == (0, i, True) for i, r in got.items() if i >= 1000)


def test_empty_table(spark):
    assert collisions.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
