"""Arrow message jobs: decoding, quarantine, encoding and packing."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import bruteforce as bf
from tickwork.functions import wire
from tickwork.operators import messages as msg


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as w:
        w.write_table(table)
    return sink.getvalue().to_pybytes()


def _messages(spark, payloads):
    rows = [(i, 0, i, 7, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_id long, `partition` int, `offset` long, batch_id long, value binary")


def test_nanoseconds_floor_and_loose_types(spark):
    ns = pa.table(
        {
            "symbol": pa.array(["a", "b"], pa.large_string()),
            "timestamp": pa.array([1001, -1001], pa.timestamp("ns", tz="UTC")),
            "price": pa.array([1.0, None], pa.float64()),
        }
    )
    zoneless = pa.table(
        {"symbol": ["c"], "timestamp": pa.array([5], pa.timestamp("us")), "price": pa.array([2.0], pa.float64())}
    )
    two_batches = pa.concat_tables([zoneless, zoneless])
    empty = zoneless.slice(0, 0)
    out = msg.decode_ticks(_messages(spark, [_stream(ns), _stream(zoneless), _stream(two_batches), _stream(empty), None]), ["msg_id"])
    rows = sorted((r.msg_id, r.tick_index, r.symbol, _us(r.timestamp), r.price) for r in out.collect())
    assert rows == [(0, 0, "a", 1, 1.0), (0, 1, "b", -2, None), (1, 0, "c", 5, 2.0), (2, 0, "c", 5, 2.0), (2, 1, "c", 5, 2.0)]


def _us(ts):
    return None if ts is None else round((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_bad_tick_messages_are_quarantined(spark):
    good = pa.table({"symbol": ["a"], "timestamp": pa.array([1], pa.timestamp("us")), "price": [1.0]})
    reordered = good.select(["price", "symbol", "timestamp"])
    extra = good.append_column("venue", pa.array(["x"]))
    missing = good.select(["symbol", "timestamp"])
    wrong = pa.table({"symbol": ["a"], "timestamp": pa.array([1], pa.timestamp("us")), "price": pa.array([1], pa.int64())})
    # Made-up corrupt payloads for the test: junk bytes and a truncated stream.
    junk = b"not an arrow stream"
    truncated = _stream(good)[:-20]
    payloads = [_stream(good), _stream(reordered), _stream(extra), _stream(missing), _stream(wrong), junk, truncated]
    out = msg.decode_ticks(_messages(spark, payloads), ["msg_id"]).collect()
    rejects = sorted(r.msg_id for r in out if r.reason is not None)
    assert rejects == [1, 2, 3, 4, 5, 6]
    assert [r.msg_id for r in out if r.reason is None] == [0]


def test_aggregate_fields_by_name(spark):
    base = {
        "symbol": ["a", "b"],
        "start": pa.array([0, 1_000_000], pa.timestamp("us", tz="UTC")),
        "end": pa.array([1_000_000, 2_000_000], pa.timestamp("us", tz="UTC")),
        "sum": [1.5, None],
        "count": [1.0, 2.0],
    }
    t = pa.table(base)
    shuffled = t.select(["count", "sum", "end", "start", "symbol"]).append_column("seq", pa.array([1, 2]))
    lacking = t.select(["symbol", "start", "end", "sum"])
    df = spark.createDataFrame(
        [(0, 0, 0, dt.datetime(2024, 1, 1), _stream(t)), (1, 0, 1, dt.datetime(2024, 1, 1), _stream(shuffled)),
         (2, 0, 2, dt.datetime(2024, 1, 1), _stream(lacking))],
        "msg_id long, `partition` int, `offset` long, received_at timestamp, value binary",
    )
    out = msg.decode_aggregates(df, ["msg_id"]).collect()
    assert sorted(r.msg_id for r in out if r.reason) == [2]
    good = sorted((r.msg_id, r.row_index, r.symbol, r.sum, r["count"]) for r in out if not r.reason)
    assert good == [(0, 0, "a", 1.5, 1.0), (0, 1, "b", None, 2.0), (1, 0, "a", 1.5, 1.0), (1, 1, "b", None, 2.0)]


def test_encoded_payloads_round_trip(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1), 3.25, 2), (None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1), None, 1)],
        "symbol string, start timestamp, end timestamp, sum double, count long",
    )
    rows = msg.encode_aggregates(df).collect()
    for r in rows:
        table = pa.ipc.open_stream(r.payload).read_all()
        assert table.schema.equals(wire.AGGREGATE_WIRE) and table.num_rows == 1
        got = table.to_pylist()[0]
        assert (got["symbol"], got["sum"], got["count"]) == (r.symbol, r.sum, float(r["count"]))
