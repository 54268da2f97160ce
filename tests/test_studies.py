"""Studies of recorded traffic, against row-by-row versions and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import data_dir, duckdb_frame, frames_match
from tickwork.plans import  studies, ticks_sql

T0 = dt.datetime(2024, 3, 4, 14)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_completeness(spark):
    rows = [
        ("a", at(1), 2.0, at(1)), ("a", at(1), 5.0, at(1.05)), ("a", at(1), 5.0, at(9)),
        (None, at(1), 3.0, at(1.2)), ("b", at(1), 4.0, at(60)), ("b", None, 9.0, at(1)),
        ("b", at(1), float("nan"), at(1)), ("c", at(1), None, at(1)), ("c", at(1), float("inf"), at(1)),
    ]
    schema = "symbol string, end timestamp, count double, received_at timestamp"
    got = {r[0]: tuple(r[1:]) for r in studies.completeness(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: (3, 1, 0, 10.0), 50: (3, 1, 1, 7.0), 100: (3, 1, 1, 7.0), 200: (3, 2, 2, 4.0), 10_000: (3, 2, 2, 4.0)}
    empty = studies.completeness(spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in empty] == [(ms, 0, 0, 0, 0.0) for ms in studies.WAITS_MS]


def test_log_lines(spark):
    rows = [
        (1, 0, "A", -412.5, "2024-03-04T14:00:01+00:00", 300.0, 2.0),
        (1, 1, 'q"\\\né\U0001f600\x7f', None, None, float("nan"), 1e16),
        (2, 0, None, 1e-05, "w", float("-inf"), 0.0001),
    ]
    schema = "msg_id bigint, row_index int, symbol string, delay double, window_end string, sum double, count double"
    got = [r.line for r in studies.log_lines(spark.createDataFrame(rows, schema)).orderBy("msg_id", "row_index").collect()]
    assert got == [
        '{"symbol": "A", "delay": -412.5, "window_end": "2024-03-04T14:00:01+00:00", "sum": 300.0, "count": 2.0}',
        r'{"symbol": "q\"\\\n\u00e9\ud83d\ude00\u007f", "delay": null, "window_end": null, "sum": NaN, "count": 1e+16}',
        '{"symbol": null, "delay": 1e-05, "window_end": "w", "sum": -Infinity, "count": 0.0001}',
    ]


def tuned_by_row(ticks, interval_us: int, cutoff_us: int) -> tuple[int, int, int, int]:
    """Accepted, dropped, updates and slow updates, one commit after the other."""
    micros = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    commits: dict[int, list] = {}
    for symbol, time, _, appended in ticks:
        if time is not None:
            commits.setdefault(micros(appended) // interval_us, []).append((symbol, micros(time)))
    clock, accepted, dropped, updates = None, 0, 0, set()
    for commit in sorted(commits):
        for symbol, time in commits[commit]:
            end = time // 1_000_000 * 1_000_000 + 1_000_000
            if clock is not None and end <= clock - cutoff_us:
                dropped += 1
            else:
                accepted += 1
                updates.add((symbol, end, commit))
        clock = max([time for _, time in commits[commit]] + ([] if clock is None else [clock]))
    slow = sum(200_000 < (commit + 1) * interval_us - end < 10_000_000 for _, end, commit in updates)
    return accepted, dropped, len(updates), slow


def test_tuning(spark):
    rows = [
        (None if k % 11 == 0 else "ab"[k % 2], None if k % 17 == 0 else at(k * 0.37 - (k % 5) * 3.1), 1.0, at(k * 0.37 + 0.01 * (k % 7)))
        for k in range(400)
    ]
    ticks = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double, appended_at timestamp")
    got = {(r[0], r[1]): tuple(r[2:]) for r in studies.tuning(ticks).collect()}
    assert got == {
        (ms, s): tuned_by_row(rows, ms * 1000, s * 1_000_000) for ms in studies.INTERVALS_MS for s in studies.CUTOFFS_S
    }
    assert got[10, 2][1] > 0
    assert [tuple(r[2:]) for r in studies.tuning(ticks.limit(0)).collect()] == [(0, 0, 0, 0)] * 9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(studies.late_tick_repair, ticks_sql.LATE_TICK_REPAIR_SQL)]
)
def test_late_ticks_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    same, why = frames_match(job(spark, folder).toPandas(), duckdb_frame(folder, sql))
    assert same, why


def test_slow_updates_split_their_delay(spark, odd_dir):
    rows = studies.slow_update_causes(spark, odd_dir).collect()
    assert all(200 < r.delay < 10_000 and abs(r.before_publish + r.after_publish - r.delay) < 1e-6 for r in rows)
    lines = studies.latency_consumer_log(spark, odd_dir)
    assert lines.count() == lines.select("msg_id", "row_index").distinct().count() >= len(rows)
