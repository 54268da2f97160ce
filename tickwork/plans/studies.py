"""Studies of recorded traffic: what the cutoff, the commit interval and the brokers cost.

Each job is a function of ``(spark, folder)`` returning a DataFrame.
"""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.time import MICROS_PER_SECOND, millis_between, shift, window_start
from tickwork.functions.tables import register
from tickwork.operators import latency as lt
from tickwork.operators import messages as msg
from tickwork.operators import replay as rp
from tickwork.plans.ticks import commit_end
from tickwork.session import materialize, prepare, run_dir
from tickwork.sources.tables import read_table

#: Waits after a window's end, in milliseconds.
WAITS_MS = (0, 50, 100, 200, 10_000)
#: Settings that :func:`aggregator_tuning` compares.
INTERVALS_MS = (10, 100, 1000)
CUTOFFS_S = (2, 10, 60)


def completeness(updates: DataFrame, waits_ms: tuple[int, ...] = WAITS_MS) -> DataFrame:
    """Per wait: all windows, those with an update by then, those with their final count by
    then, and the ticks still missing. ``updates`` has ``symbol, end, count, received_at``.

    A window's final count is its largest. Updates without an end or a finite count are left
    out. One pass and one shuffle serve all waits; without updates every figure is 0.
    """
    usable = updates.where(F.col("end").isNotNull() & (F.abs("count") < float("inf")))
    by_then = lambda ms: F.max(F.when(F.col("received_at") <= shift("end", ms / 1000), F.col("count")))
    windows = usable.groupBy("symbol", "end").agg(F.max("count").alias("final"), *(by_then(ms).alias(f"known_{ms}") for ms in waits_ms))

    def figures(ms: int):
        known = F.col(f"known_{ms}")
        return F.struct(
            F.lit(ms).cast("bigint").alias("wait_ms"),
            F.count("*").alias("windows"),
            F.count(known).alias("started"),
            F.count_if(known == F.col("final")).alias("complete"),
            F.coalesce(F.sum(F.col("final") - F.coalesce(known, F.lit(0.0))), F.lit(0.0)).alias("missing"),
        )

    return windows.agg(F.array(*map(figures, waits_ms)).alias("_rows")).select(F.inline("_rows"))


def window_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How long to wait before acting on a window: what is complete after several waits."""
    log = read_table(prepare(spark), folder, "aggregate_messages")
    return completeness(msg.valid_rows(msg.decode_aggregates(log, ["received_at"])))


def _stamped_updates(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(prepare(spark), folder, "stamped_aggregates")
    return msg.valid_rows(msg.decode_aggregates(log, ["msg_id", "batch_id", "received_at"]))


def slow_update_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each slow update's delay, split at the moment its commit ended and was published."""
    published = commit_end("batch_id")
    rows = _stamped_updates(spark, folder).select(
        "msg_id", "row_index", "symbol", "end", "batch_id",
        millis_between("received_at", "end").alias("delay"),
        millis_between(published, "end").alias("before_publish"),
        millis_between("received_at", published).alias("after_publish"),
    )
    return rows.where((F.col("delay") > lt.LATE_MS) & (F.col("delay") < lt.CUTOFF_MS))


def log_lines(records: DataFrame) -> DataFrame:
    """``msg_id, row_index, line``: each latency record as the consumer writes it, one JSON
    object with ``", "`` and ``": "`` between its parts, ASCII only, numbers in the fewest digits."""
    fields = ["symbol", "delay", "window_end", "sum", "count"]

    def run(batches):
        for batch in batches:
            lines = [json.dumps(row) for row in batch.select(fields).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("msg_id"), batch.column("row_index"), pa.array(lines, pa.string())], ["msg_id", "row_index", "line"]
            )

    return records.select("msg_id", "row_index", *fields).mapInArrow(run, "msg_id bigint, row_index int, line string")


def latency_consumer_log(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's latency log as text, one line per received update.

    The lines are also written as a text log in a folder of this run; Spark commits each
    task's file once, so a retried task leaves no line twice.
    """
    lines = materialize(log_lines(lt.latency_records(_stamped_updates(spark, folder))))
    lines.select("line").write.text(f"{run_dir(spark, 'latency_consumer_log')}/log")
    return lines


def late_tick_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that lost ticks to the cutoff: the streamed totals beside the complete ones.

    The complete totals of every window are written as the repaired table. It is worked out
    from the ticks alone, so another repair gives the same table.
    """
    deltas = materialize(rp.tick_deltas(read_table(prepare(spark), folder, "ticks")))
    clocks = rp.commit_table(deltas, extra_commit=False).select("batch_id", "clock")
    accepted = rp.accepts(F.col("start"), F.col("clock"))
    totals = (
        deltas.where("start IS NOT NULL")
        .join(clocks, "batch_id")
        .groupBy("symbol", "start")
        .agg(
            F.sum(F.when(accepted, F.col("dsum"))).alias("streamed_sum"),
            F.coalesce(F.sum(F.when(accepted, F.col("dcount"))), F.lit(0)).cast("bigint").alias("streamed_count"),
            F.sum("dsum").alias("sum"),
            F.sum("dcount").alias("count"),
        )
    )
    repaired = materialize(totals.select("symbol", "start", shift("start", rp.WINDOW_SECONDS).alias("end"), *totals.columns[2:]))
    return repaired.where("count > streamed_count")


def tuning(
    ticks: DataFrame, intervals_ms: tuple[int, ...] = INTERVALS_MS, cutoffs_s: tuple[int, ...] = CUTOFFS_S
) -> DataFrame:
    """What each commit interval and cutoff would have cost on ``ticks`` (``symbol, timestamp,
    price, appended_at``): ticks accepted and dropped, updates published, and slow ones.

    Each interval replays the ticks once for all cutoffs. Ticks without a time count nowhere.
    """
    ticks = materialize(ticks.where("timestamp IS NOT NULL").select("symbol", "timestamp", "price", "appended_at"))

    def of_interval(ms: int) -> DataFrame:
        # Numbered one after the other, so that the clock is scanned in blocks of many commits.
        commit = F.floor(F.unix_micros("appended_at") / (ms * 1000))
        deltas = materialize(rp.tick_deltas(ticks.withColumn("batch_id", commit)))
        clocks = rp.commit_table(deltas, extra_commit=False).select("batch_id", "clock")
        after_end = (F.col("batch_id") + 1) * ms * 1000 - F.unix_micros("start") - rp.WINDOW_SECONDS * MICROS_PER_SECOND
        slow = (after_end > int(lt.LATE_MS * 1000)) & (after_end < int(lt.CUTOFF_MS * 1000))

        def figures(cutoff: int):
            accepted = rp.accepts(F.col("start"), F.col("clock"), cutoff=cutoff)
            total = lambda which: F.coalesce(F.sum(F.when(which, F.col("dcount"))), F.lit(0)).cast("bigint")
            return F.struct(
                F.lit(ms).cast("bigint").alias("interval_ms"),
                F.lit(cutoff).cast("bigint").alias("cutoff_s"),
                total(accepted).alias("accepted"),
                total(~accepted).alias("dropped"),
                F.count_if(accepted).alias("updates"),
                F.count_if(accepted & slow).alias("slow"),
            )

        return deltas.join(clocks, "batch_id").agg(F.array(*map(figures, cutoffs_s)).alias("_rows")).select(F.inline("_rows"))

    return reduce(DataFrame.unionByName, map(of_interval, intervals_ms))


def aggregator_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare commit intervals and cutoffs of the aggregator on the recorded tick topic."""
    log = read_table(prepare(spark), folder, "tick_messages")
    return tuning(msg.valid_rows(msg.decode_ticks(log, ["appended_at"])))


FEED_AUDIT_SQL = """
WITH messages AS (
  SELECT 'kafka' AS feed, appended_at AS at, value AS payload FROM {log}
  UNION ALL
  SELECT 'redis', received_at, data FROM {frames} WHERE kind = 'message'
), read AS (
  SELECT feed, date_trunc('MINUTE', at) AS minute,
         count_if(t.reason IS NOT NULL) AS invalid,
         count_if(t.reason IS NULL) AS ticks,
         count_if(t.reason IS NULL AND (t.symbol IS NULL OR t.timestamp IS NULL OR t.price IS NULL)) AS incomplete,
         count_if(t.timestamp < at - INTERVAL 10 SECONDS) AS late
  FROM messages, LATERAL read_ticks(payload) t GROUP BY ALL
), arrived AS (
  SELECT feed, date_trunc('MINUTE', at) AS minute, count(*) AS messages, count_if(payload IS NULL) AS tombstones
  FROM messages GROUP BY ALL
)
SELECT feed, minute, messages, tombstones, coalesce(invalid, 0) AS invalid, coalesce(ticks, 0) AS ticks,
       coalesce(incomplete, 0) AS incomplete, coalesce(late, 0) AS late
FROM arrived LEFT JOIN read USING (feed, minute)
"""


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tick feeds minute by minute: messages, unusable ones, and the state of their ticks."""
    register(spark)
    tables = {name: read_table(spark, folder, table) for name, table in (("log", "tick_messages"), ("frames", "pubsub_frames"))}
    return spark.sql(FEED_AUDIT_SQL, **tables)


def retry_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose totals count messages that the producer sent again, with their true totals.

    Records with the same bytes are one message. The true totals of every window are written as
    the repaired table; they follow from the log alone, so another repair gives the same table.
    """
    log = read_table(prepare(spark), folder, "tick_messages").where("value IS NOT NULL")
    sent = log.groupBy(F.sha2("value", 256).alias("digest")).agg(F.first("value").alias("value"), F.count("*").alias("times"))
    ticks = msg.valid_rows(msg.decode_ticks(sent, ["times"])).where("timestamp IS NOT NULL")
    totals = ticks.groupBy("symbol", window_start("timestamp", rp.WINDOW_SECONDS).alias("start")).agg(
        F.sum(F.col("price") * F.col("times")).alias("counted_sum"), F.sum("times").alias("counted_count"), F.sum("price").alias("sum"), F.count("*").alias("count")
    )
    repaired = materialize(totals.select("symbol", "start", shift("start", rp.WINDOW_SECONDS).alias("end"), *totals.columns[2:]))
    return repaired.where("count < counted_count")
