"""Latency log parsing, filters, statistics and histograms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickwork.operators import latency as lt
from tickwork.operators.histogram import auto_histogram, fixed_width_histogram
from tickwork.operators.profile import describe
from tickwork.operators.ranks import ACCURACY, nearest_rank_quantiles

# Made-up log lines for the test, one per case the parser must tell apart.
LINES = [
    (1, '{"symbol": "A", "delay": -1.5, "window_end": "2024-03-04T14:00:01+00:00", "sum": 1.0, "count": 2.0}', "record"),
    (2, '{"window_end": "w", "count": 1.0, "sum": NaN, "delay": 12, "symbol": "B", "note": "replayed"}', "record"),
    (3, '{"symbol": "A", "delay": 1', "reject"),
    (4, "", "blank"),
    (5, "   \t", "blank"),
    (6, '{"symbol": "A", "delay": "12"}', "reject"),
    (7, '{"symbol": 12, "delay": 1.0}', "reject"),
    (8, '{"symbol": "A", "delay": 1.0} trailing', "reject"),
    (9, "[1, 2]", "reject"),
    (10, '{"symbol": null, "delay": 5.0}', "record"),
    (11, '{"delay": Infinity, "symbol": "C"}', "record"),
    (12, "null", "reject"),
    (13, '{"symbol": "A", "delay": 1.0}{"symbol": "B", "delay": 2.0}', "reject"),
    (14, '{"symbol": "A", "delay": 1.0}, {"symbol": "B", "delay": 2.0}', "reject"),
    (15, "{'symbol': 'A', 'delay': 1.0}", "reject"),
    (16, '{"symbol": "A", "delay": 1.0, "note": {"symbol": 5, "delay": "late"}}', "record"),
    (17, '{"symbol": 5, "delay": NaN, "note": {"symbol": "A"}}', "reject"),
    (18, '{"symbol": "A", "delay": NaN, "note": {"symbol": 5}}', "record"),
    (19, '{"symbol": {"a": 1}, "delay": 1.0}', "reject"),
]


def test_parse_kinds(spark):
    df = spark.createDataFrame([(i, "kafka", line) for i, line, _ in LINES], "line_id long, broker string, line string")
    got = {r.line_id: r.kind for r in lt.parse_lines(df).collect()}
    assert got == {i: kind for i, _, kind in LINES}
    recs = {r.line_id: r for r in lt.records(df).collect()}
    assert recs[2].delay == 12.0 and math.isnan(recs[2].sum) and recs[2].symbol == "B"
    assert recs[10].symbol is None and recs[10].window_end is None


def test_thresholds(spark):
    delays = [100.0, 100.001, 9999.999, 10000.0, -3.0]
    df = spark.createDataFrame([(i, "kafka", d) for i, d in enumerate(delays)], "line_id long, broker string, delay double")
    kept = sorted(r.delay for r in lt.kept(df).collect())
    assert kept == [-3.0, 100.0, 100.001, 9999.999]
    out = sorted(r.delay for r in lt.outliers(df).collect())
    assert out == [100.001, 9999.999]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    (row,) = describe(df, [("x", "number")]).collect()
    assert row["mean"] == 2.5
    assert abs(row["std"] - 1.290994) < 1e-6
    assert (row.q25, row.q50, row.q75) == (2.0, 3.0, 3.0)


def test_exact_quantiles_match_sorting(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(-50, 50, 500).astype(float), [0.0] * 300, [float("nan")] * 3])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn("g", F.lit(1))
    got = nearest_rank_quantiles(df, ["g"], "v", qs=(0.0, 0.1, 0.25, 0.5, 0.9, 1.0)).first()
    ordered = sorted(values, key=lambda x: (math.isnan(x), x))
    n = len(ordered)
    for q, col in [(0.0, "q0"), (0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.9, "q90"), (1.0, "q100")]:
        want = ordered[math.floor((n - 1) * q + 0.5)]
        assert (math.isnan(want) and math.isnan(got[col])) or got[col] == want


def test_auto_histogram_example(spark):
    vals = [-900, -500, -20, 0, 30, 49, 100, 101, 250]
    df = spark.createDataFrame([(float(v),) for v in vals], "delay double")
    bins = sorted((r.bin, r["count"]) for r in auto_histogram(df, "delay").collect())
    assert [c for _, c in bins] == [1, 0, 1, 0, 4, 3]
    counts, _ = np.histogram(np.array(vals, dtype=float), bins="auto")
    assert [c for _, c in bins] == counts.tolist()


def test_auto_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(-300, 250, 2000), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "delay double")
    got = sorted((r.bin, r.lo, r["count"]) for r in auto_histogram(df, "delay").collect())
    counts, edges = np.histogram(vals, bins="auto")
    assert [c for _, _, c in got] == counts.tolist()
    assert np.allclose([lo for _, lo, _ in got], edges[:-1])


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "delay double")
    assert [(r.lo, r.hi, r["count"]) for r in auto_histogram(df, "delay").collect()] == [(5.0, 5.0, 4)]
    empty = spark.createDataFrame([], "delay double")
    assert auto_histogram(empty, "delay").count() == 0
    assert fixed_width_histogram(empty, "delay").count() == 0


def test_fixed_width_bins(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (250.0,)], "delay double")
    got = sorted((r.bin_start, r.bin_end, r["count"]) for r in fixed_width_histogram(df, "delay").collect())
    assert got == [(-100.0, 0.0, 1), (0.0, 100.0, 1), (100.0, 200.0, 0), (200.0, 300.0, 1)]


def test_exact_quantiles_of_uneven_groups_equal_sorting(spark):
    """Over 200 groups from one value to very many, among them some that are mostly one value or NaN."""
    group = "cast(ln(id + 1) * 25 as int)"
    kinds = f"case {group} % 4 when 0 then id * 7919 % 10007 when 1 then least(id % 1000, 3) when 2 then if(id % 3 = 0, double('nan'), -id) else exp(id % 701 - 350) end"
    rows = spark.range(390_000).selectExpr(f"{group} as g", f"cast({kinds} as double) as v")
    qs = (0.0, 0.25, 0.5, 0.999, 1.0)
    got = nearest_rank_quantiles(rows, ["g"], "v", qs=qs).toPandas().set_index("g")
    groups = rows.toPandas().groupby("g")["v"]
    assert len(got) == groups.ngroups > 200 and groups.size().max() > ACCURACY > 3 > groups.size().min()
    for g, values in groups:
        ordered = np.sort(values.to_numpy())
        want = [ordered[math.floor((len(ordered) - 1) * q + 0.5)] for q in qs]
        assert np.array_equal(got.loc[g].to_numpy(float), want, equal_nan=True)
