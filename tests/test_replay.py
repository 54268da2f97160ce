"""The commit replay: hand-computed cutoff fixture, laws, and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import duckdb_frame, frames_match
from tickwork.operators import replay as rp
from tickwork.plans import ticks as jobs
from tickwork.plans import ticks_sql

ORIGIN = dt.datetime(2024, 1, 1)
SCHEMA = "symbol string, timestamp timestamp, price double, batch_id bigint"

# Commit, symbol, seconds after ORIGIN, price: the cutoff fixture with 1 s
# windows and a 10 s cutoff, one commit per row group.
FIXTURE = [
    (0, "a", 0.1, 100.0),
    (0, "a", 0.9, 200.0),
    (0, "b", 1.0, 300.0),
    (1, "a", 10.5, 400.0),
    (2, "a", 0.2, 500.0),
    (3, "b", 11.0, 600.0),
    (4, "a", 0.3, 700.0),
    (5, "a", 0.4, 800.0),
    (5, "b", 1.5, 900.0),
    (6, "c", 30.0, 1000.0),
]


def _ticks(spark, rows):
    data = [(s, ORIGIN + dt.timedelta(seconds=t), p, b) for b, s, t, p in rows]
    return spark.createDataFrame(data, SCHEMA)


def _w(second):
    return ORIGIN + dt.timedelta(seconds=second)


def test_cutoff_fixture_changelog(spark):
    log = rp.replay_ticks(_ticks(spark, FIXTURE)).changelog
    got = sorted((r.batch_id, r.symbol, r.start, r.sum, r["count"], r.diff) for r in log.collect())
    want = sorted(
        [
            (0, "a", _w(0), 300.0, 2, 1),
            (0, "b", _w(1), 300.0, 1, 1),
            (1, "a", _w(10), 400.0, 1, 1),
            (2, "a", _w(0), 300.0, 2, -1),
            (2, "a", _w(0), 800.0, 3, 1),
            (3, "b", _w(11), 600.0, 1, 1),
            (4, "a", _w(0), 800.0, 3, -1),
            (5, "b", _w(1), 300.0, 1, -1),
            (5, "b", _w(1), 1200.0, 2, 1),
            (6, "c", _w(30), 1000.0, 1, 1),
            (7, "a", _w(10), 400.0, 1, -1),
            (7, "b", _w(1), 1200.0, 2, -1),
            (7, "b", _w(11), 600.0, 1, -1),
        ]
    )
    assert got == want


def test_cutoff_fixture_lagged_updates(spark):
    ups = rp.replay_ticks(_ticks(spark, FIXTURE), lagged=True).updates
    got = {(r.batch_id, r.symbol, r.start): (r.sum, r["count"]) for r in ups.collect()}
    assert got[(4, "a", _w(0))] == (1500.0, 4)
    assert got[(5, "b", _w(1))] == (1200.0, 2)
    assert (5, "a", _w(0)) not in got


def test_window_bounds_before_and_after_epoch(spark):
    us = [-1, 0, 999_999, 1_000_000]
    df = spark.createDataFrame([("x", u, 1.0, 0) for u in us], "symbol string, us long, price double, batch_id long")
    df = df.select("symbol", F.timestamp_micros("us").alias("timestamp"), "price", "batch_id")
    starts = sorted(r.start for r in rp.replay_ticks(df).updates.collect())
    epoch = dt.datetime(1970, 1, 1)
    assert starts == [epoch - dt.timedelta(seconds=1), epoch, epoch + dt.timedelta(seconds=1)]


def test_nulls_and_duplicates(spark):
    rows = [("a", _w(0.5), None, 0), ("a", _w(0.5), 2.0, 0), ("a", _w(0.5), 2.0, 0), ("a", None, 9.0, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    (u,) = rp.replay_ticks(df).updates.collect()
    assert (u.sum, u["count"]) == (4.0, 3)
    commits = {r.batch_id: r.rows for r in rp.commit_table(rp.tick_deltas(df)).collect()}
    assert commits == {0: 4, 1: 0}


tick_rows = st.lists(
    st.tuples(
        st.integers(0, 12),
        st.sampled_from(["a", "b", "B ", None]),
        st.one_of(st.none(), st.floats(-5, 40)),
        st.one_of(st.none(), st.floats(1, 100)),
    ),
    max_size=40,
)


def _sortable(rows):
    return sorted(tuple((x is None, "" if x is None else x) for x in r) for r in rows)


@settings(
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(tick_rows)
def test_replay_laws(spark, rows):
    data = [(s, None if t is None else ORIGIN + dt.timedelta(seconds=t), p, b) for b, s, t, p in rows]
    ticks = spark.createDataFrame(data, SCHEMA)
    r = rp.replay_ticks(ticks)
    commits = r.commits
    accepted = r.accepted.agg(F.coalesce(F.sum("dcount"), F.lit(0))).first()[0]
    dropped = rp.dropped_ticks(ticks, commits).count()
    nulls = sum(1 for row in data if row[1] is None)
    assert accepted + dropped + nulls == len(data)
    per_window = r.changelog.groupBy("symbol", "start").agg(F.sum("diff").alias("d")).collect()
    assert all(w.d in (0, 1) for w in per_window)
    counts = r.updates.groupBy("symbol", "start").agg(F.collect_list(F.struct("batch_id", "count")).alias("l"))
    for row in counts.collect():
        seq = [c for _, c in sorted((x.batch_id, x["count"]) for x in row.l)]
        assert seq == sorted(seq)
    again = rp.replay_ticks(ticks.repartition(3)).changelog
    assert _sortable(again.collect()) == _sortable(r.changelog.collect())


@pytest.mark.parametrize(
    "name",
    [
        "tick_windows",
        "tick_windows_multi_duration",
        "commit_clocks",
        "window_updates",
        "window_updates_lagged",
        "dropped_ticks",
        "window_changelog",
        "purged_windows",
        "live_windows",
        "final_windows",
        "live_window_counts",
        "changelog_latency",
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_reference_sql(spark, name, scale):
    from compare import data_dir

    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_frame(folder, getattr(ticks_sql, name.upper() + "_SQL"))
    ok, why = frames_match(got, want)
    assert ok, why


def test_multi_duration_counts_agree(spark, small_dir):
    bars = jobs.tick_windows_multi_duration(spark, small_dir)
    per = bars.groupBy("duration_s", "symbol").agg(F.sum("count").alias("n"))
    spread = per.groupBy("symbol").agg(F.countDistinct("n").alias("k")).where(F.col("k") > 1)
    assert spread.count() == 0
