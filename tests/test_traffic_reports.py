"""Exact sums, price moves, delay history, the feed audit and the repair of resent messages."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import data_dir
from tickwork.operators.exact import exact_sums
from tickwork.plans import studies, ticks

SECOND = dt.timedelta(seconds=1)


def floor(t: dt.datetime, seconds: int) -> dt.datetime:
    return t.replace(tzinfo=None) - (t.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) % (seconds * SECOND)


def ticks_in(payload: bytes) -> list[tuple] | None:
    found = bf.decode_tick_payload(payload)
    return None if isinstance(found, str) else [(s, None if us is None else bf.micros_to_datetime(us).replace(tzinfo=None), p) for s, us, p in found]


def test_sums_are_exact_in_any_order(spark):
    r = random.Random(4)
    groups = {
        0: [1e308, 1.0, -1e308, 2.0**-1074], 1: [0.1] * 10, 2: [2.0**k for k in range(-1074, 1023, 7)], 3: [-0.0, 0.0], 4: [1e308, 1e308],
        5: [r.uniform(-1, 1) * 10.0 ** r.randrange(-300, 300) for _ in range(500)], 6: [math.nextafter(2.0**k, 0) for k in range(-1000, 1000, 3)],
        7: [1.0, float("inf")], 8: [float("inf"), float("-inf")], 9: [1.0, float("nan")], 10: [5e-324, 1.5e-310, -5e-324],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    for parts in (1, 7):
        r.shuffle(rows)
        got = {x["g"]: x for x in exact_sums(spark.createDataFrame(rows, "g int, v double").repartition(parts), ["g"], "v").collect()}
        for g, values in groups.items():
            assert got[g]["count"] == len(values)
            try:
                want = float(sum(map(Fraction, values))) if all(map(math.isfinite, values)) else sum(values)
            except OverflowError:
                want = math.inf
            assert str(got[g]["sum"]) == str(want), g


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_price_moves(spark, name):
    folder = data_dir(name)
    prices = collections.defaultdict(lambda: collections.defaultdict(list))
    for t in pq.read_table(f"{folder}/ticks.parquet").to_pylist():
        if t["timestamp"] is not None and t["price"] is not None:
            prices[t["symbol"]][floor(t["timestamp"], 1)].append(t["price"])
    want = {}
    for symbol, seconds in prices.items():
        last = None
        for start in sorted(seconds):
            mean = math.fsum(seconds[start]) / len(seconds[start])
            want[symbol, start] = (mean, None, None) if last is None else (mean, (start - last[0]) // SECOND, mean / last[1] if last[1] else None)
            last = start, mean
    got = {(r["symbol"], r["start"]): (r["mean"], r["gap_s"], r["ratio"]) for r in ticks.price_moves(spark, folder).withColumn("start", F.col("start").cast("timestamp_ntz")).collect()}
    assert got == want


def test_feed_audit_and_resent_messages(spark):
    folder = data_dir("odd")
    audit = collections.defaultdict(lambda: [0] * 6)
    for feed, table, at, value in (("kafka", "tick_messages", "appended_at", "value"), ("redis", "pubsub_frames", "received_at", "data")):
        for m in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            if m.get("kind", "message") != "message":
                continue
            row = audit[feed, floor(m[at], 60)]
            row[0] += 1
            row[1] += m[value] is None
            if m[value] is not None:
                found = ticks_in(m[value])
                row[2] += found is None
                for t in found or []:
                    row[3] += 1
                    row[4] += None in t
                    row[5] += t[1] is not None and m[at].replace(tzinfo=None) - t[1] > 10 * SECOND
    names = ["messages", "tombstones", "invalid", "ticks", "incomplete", "late"]
    got = studies.feed_audit(spark, folder).withColumn("minute", F.col("minute").cast("timestamp_ntz")).collect()
    assert {(r["feed"], r["minute"]): [r[n] for n in names] for r in got} == audit

    times = collections.Counter(v for v in pq.read_table(f"{folder}/tick_messages.parquet").column("value").to_pylist() if v is not None)
    windows = collections.defaultdict(lambda: [0, 0])
    for value, n in times.items():
        for symbol, at, _ in ticks_in(value) or []:
            if at is not None:
                windows[symbol, floor(at, 1)][0] += n
                windows[symbol, floor(at, 1)][1] += 1
    got = studies.retry_repair(spark, folder).withColumn("start", F.col("start").cast("timestamp_ntz")).collect()
    assert {(r["symbol"], r["start"]): [r["counted_count"], r["count"]] for r in got} == {k: v for k, v in windows.items() if v[1] < v[0]}
    assert got and all(r["sum"] is None or r["counted_sum"] >= r["sum"] for r in got)
