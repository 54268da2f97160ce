"""Blockwise ordered scans against plain Python, with blocks small enough to span many."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase

from pyspark.sql import functions as F

from tickwork.operators.ranks import values_at_ranks

SETTINGS = dict(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
EPOCH = dt.datetime(1970, 1, 1)


def test_every_rank_is_found(spark):
    nan, inf = float("nan"), float("inf")
    groups = {1: [3.0, 1.0, 1.0, nan, 2.0, inf, -inf, nan], 2: [5.0] * 8, 3: [0.0, -1.0, 7.0, 7.0, 7.0, 8.0, inf, inf]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g int, v double")
    found = values_at_ranks(df, ["g"], "v", (0.5,), lambda n: [F.lit(k) for k in range(8)]).collect()
    got = {(r.g, r.place): str(r.v) for r in found}
    in_order = {g: sorted(values, key=lambda x: (x != x, x)) for g, values in groups.items()}
    assert got == {(g, k): str(v) for g, values in in_order.items() for k, v in enumerate(values)} and len(found) == 24
