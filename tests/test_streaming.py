"""Streaming jobs: equivalence with the batch replay, restarts, publishing."""

from __future__ import annotations

import datetime as dt
import os
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir, frames_match
from tickwork.sources.tables import read_table_stream


def _split_by_commit(src: str, dest: str, parts: int) -> list[str]:
    """Write the tick table as ``parts`` files of consecutive commits, oldest first."""
    table = pq.read_table(src)
    ids = sorted(set(table.column("batch_id").to_pylist()))
    bounds = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        b = table.column("batch_id")
        mask = pc.and_(pc.greater_equal(b, bounds[i]), pc.less(b, bounds[i + 1]))
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _stream(spark, folder, max_files=1):
    return read_table_stream(spark, folder, "ticks", max_files_per_trigger=max_files)


def _file_client_factory(path):
    """A stand-in for a pub/sub client that appends each published payload to a file.

    The class is local so it is shipped to executors by value.
    """

    class FileClient:
        def publish(self, channel, message):
            with open(path, "ab") as fh:
                fh.write(len(message).to_bytes(4, "big") + message)

    return FileClient


def test_latency_log_round_trip(spark, tmp_path):
    from tickwork.session import run_dir
    from tickwork.sources.ndjson import latency_records_from_files
    from tickwork.sources.tables import stream_path
    from tickwork.streaming.consumers import LatencyConsumer

    folder = data_dir("odd")
    job = LatencyConsumer(spark, run_dir(spark, "latency_round_trip"))
    messages = read_table_stream(spark, stream_path(folder, "aggregate_messages"), "aggregate_messages")
    job.start(messages).awaitTermination()
    written = job.records().select("symbol", "delay", "window_end", "sum", "count").toPandas()
    back = latency_records_from_files(spark, job.tables.path("log"), "kafka")
    ok, why = frames_match(back.select("symbol", "delay", "window_end", "sum", "count").toPandas(), written)
    assert ok, why


def test_upsert_epoch_can_run_again(spark, small_dir):
    """An epoch that ran and committed, but whose offsets were not, is run once more."""
    from tickwork.operators import messages as msg
    from tickwork.session import run_dir
    from tickwork.sources.tables import read_table
    from tickwork.streaming.consumers import KEEP, AggregateUpsert

    log = read_table(spark, small_dir, "aggregate_messages")
    job = AggregateUpsert(spark, run_dir(spark, "upsert_again"))
    halves = [msg.decode_aggregates(log.where(f"msg_id % 2 = {k}").limit(300), KEEP).cache() for k in (0, 1)]
    job._run(halves[0], 0)
    job._run(halves[1], 1)
    before = sorted(map(str, job.table().collect()))
    job._run(halves[1], 1)
    assert before and sorted(map(str, job.table().collect())) == before


def _one_file_per_batch(spark, folder, *batches):
    """A stream of made-up ticks ``(symbol, time, price, batch_id)``, one micro-batch for each list."""
    folder.mkdir()
    for k, rows in enumerate(batches):
        times = pa.array([None if t is None else dt.datetime.fromisoformat(f"2024-03-04T14:00:{t:06.3f}+00:00") for _, t, _, _ in rows], pa.timestamp("us", tz="UTC"))
        symbols, prices, ids = ([r[i] for r in rows] for i in (0, 2, 3))
        table = pa.table({"symbol": pa.array(symbols, pa.string()), "timestamp": times, "price": pa.array(prices, pa.float64()), "batch_id": pa.array(ids, pa.int64())})
        pq.write_table(table, folder / f"part-{k:03d}.parquet")
        os.utime(folder / f"part-{k:03d}.parquet", (time.time() - 1000 + k * 10,) * 2)
    return _stream(spark, str(folder))


def test_persistence_of_nothing_decodable_is_an_empty_table(spark, tmp_path):
    from tickwork.operators import messages as msg
    from tickwork.streaming.consumers import KEEP, AggregatePersistence

    # A made-up payload that is no Arrow stream.
    bad = spark.createDataFrame(
        [(1, 0, 1, bytearray(b"junk"))], "msg_id long, `partition` int, `offset` long, value binary"
    ).withColumn("received_at", F.current_timestamp())
    job = AggregatePersistence(spark, str(tmp_path / "job"))
    job._run(msg.decode_aggregates(bad, KEEP), 0)
    assert job.table().isEmpty() and job.quarantine().count() == 1


def _ticks_of_a_bucket(n, per=10_000):
    """Made-up ticks of 4,000 symbols and no symbol, up to 15 s late, in frames with their commits."""
    rng = np.random.default_rng(5)
    for _ in range(n // per):
        ids = np.sort(rng.integers(0, 40_000, per))
        micros = 10**15 + ids * 90_000 - rng.integers(0, 15_000_000, per)
        symbols = [f"S{k}" if k else None for k in rng.integers(0, 4001, per)]
        yield pd.DataFrame({"symbol": symbols, "micros": micros, "price": rng.integers(0, 999, per) / 4, "priced": True, "batch_id": ids, "commits": None})
        latest = pd.Series(micros).groupby(ids).max()
        packed = np.stack([latest.index.to_numpy(np.int64), latest.to_numpy()]).tobytes()
        yield pd.DataFrame({"symbol": [None], "micros": 0, "price": 0.0, "priced": False, "batch_id": 0, "commits": [packed]})


def _told(ids, latest):
    """A frame that tells a bucket of commits and brings no ticks."""
    packed = np.stack([ids, latest]).astype(np.int64).tobytes()
    return pd.DataFrame({"symbol": [None], "micros": 0, "price": 0.0, "priced": False, "batch_id": 0, "commits": [packed]})
