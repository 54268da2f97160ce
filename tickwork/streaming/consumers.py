"""Consumers of the aggregate topic: keyed upsert, lake persistence, latency log.

All three decode each micro-batch of deliveries with the Arrow decoder, count a
redelivery (same partition and offset) once, and write through the
epoch-versioned tables of :mod:`tickwork.streaming.epochs`, so a restart from
the checkpoint never applies a micro-batch twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwork.functions.time import millis_between
from tickwork.operators import messages as msg
from tickwork.operators.latency import CUTOFF_MS, latency_records, ndjson_line
from tickwork.streaming.epochs import EpochTables

DELIVERY_KEY = ["partition", "offset", "row_index"]
KEEP = ["msg_id", "partition", "offset", "received_at"]
LAKE_SCHEMA = (
    "`partition` int, `offset` bigint, row_index int, first_received_at timestamp, symbol string, "
    "start timestamp, end timestamp, sum double, count double, date date"
)


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per delivery position in a micro-batch, at its first receipt."""
    return rows.groupBy(*DELIVERY_KEY).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by(F.struct("symbol", "start", "end", "sum", "count"), "received_at").alias("r"),
    ).select(*DELIVERY_KEY, "first_received_at", "last_received_at", "r.*")


class _Consumer:
    name = "consumer"
    scalars = T.StructType([T.StructField("rows", T.LongType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = EpochTables(spark, f"{self.root}/tables", self.scalars)

    def start(self, messages: DataFrame, checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
        """Start on a streaming DataFrame of aggregate-topic deliveries.

        A live topic carries no receipt time; it is then stamped as the
        micro-batch's current time, the moment the consumer read the update.
        """
        if "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", F.current_timestamp())
        if "msg_id" not in messages.columns:
            messages = messages.withColumn(
                "msg_id", F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")
            )
        decoded = msg.decode_aggregates(messages, KEEP)
        writer = decoded.writeStream.foreachBatch(lambda df, epoch: self._run(df, int(epoch)))
        writer = writer.option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _run(self, decoded: DataFrame, epoch: int) -> None:
        decoded = decoded.persist()
        try:
            attempt = self.tables.new_attempt()
            self.tables.write("quarantine", msg.rejected(decoded, ["msg_id", "partition", "offset"]), epoch, attempt)
            rows = self.apply(msg.valid_rows(decoded), epoch, attempt)
            self.tables.commit(epoch, attempt, rows=rows)
        finally:
            decoded.unpersist()

    def apply(self, rows: DataFrame, epoch: int, attempt: str) -> int:
        raise NotImplementedError

    def quarantine(self) -> DataFrame | None:
        got = self.tables.committed("quarantine")
        return None if got is None else got.drop("epoch", "attempt")


class AggregateUpsert(_Consumer):
    """Keyed table of each window's newest totals, merged every micro-batch.

    Per ``(symbol, start)`` the table keeps the update with the largest count,
    then the latest receipt, then the larger sum, and counts the distinct
    delivery positions seen for the window. Positions already merged are kept in
    a ``seen`` table and skipped when redelivered.

    Each epoch writes only the windows it touched, partitioned by window date;
    the table is the newest version of each window. Merging reads the earlier
    versions of the touched windows only, pruned to the dates they fall on.
    """

    name = "aggregate_upsert"
    _KEY = ["symbol", "start"]

    def _versions(self, dates=None, before: int | None = None) -> DataFrame | None:
        got = self.tables.committed("windows", before=before)
        if got is None:
            return None
        if dates is not None:
            got = got.where(F.col("date").isin(dates) | F.col("date").isNull())
        return got

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return versions.groupBy("symbol", "start").agg(
            F.max_by(F.struct("end", "sum", "count", "received_at", "updates", "date"), "epoch").alias("v")
        ).select("symbol", "start", "v.*")

    def apply(self, rows: DataFrame, epoch: int, attempt: str) -> int:
        fresh = _first_deliveries(rows)
        seen = self.tables.committed("seen", before=epoch)
        if seen is not None:
            fresh = fresh.join(seen.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
        fresh = fresh.persist()
        try:
            self.tables.write("seen", fresh.select(*DELIVERY_KEY), epoch, attempt)
            incoming = fresh.select(
                "symbol", "start", "end", "sum", "count", F.col("first_received_at").alias("received_at"),
                F.lit(1).cast("bigint").alias("updates"), F.to_date("start").alias("date"),
            )
            dates = [r["date"] for r in incoming.select("date").distinct().collect()]
            earlier = self._versions(dates, before=epoch)
            if earlier is not None:
                touched = incoming.select(*self._KEY).distinct()
                before = self._newest(earlier.join(touched, self._KEY, "left_semi"))
                incoming = incoming.unionByName(before)
            rank = F.struct("count", "received_at", "sum")
            merged = incoming.groupBy("symbol", "start").agg(
                F.max_by(F.struct("end", "sum", "count", "received_at", "date"), rank).alias("b"),
                F.sum("updates").alias("updates"),
            ).select("symbol", "start", "b.end", "b.sum", "b.count", "b.received_at", "updates", "b.date")
            self.tables.write("windows", merged, epoch, attempt, partition_by=["date"])
            return 0
        finally:
            fresh.unpersist()

    def table(self) -> DataFrame:
        versions = self._versions()
        if versions is None:
            return self.spark.createDataFrame(
                [], "symbol string, start timestamp, end timestamp, sum double, count double, updates bigint"
            )
        return self._newest(versions).select(
            "symbol", "start", "end", "sum", "count", F.col("updates").cast("bigint")
        )


class AggregatePersistence(_Consumer):
    """Append every aggregate update to a lake table, once per delivery position.

    The lake table is partitioned by window date. Each micro-batch keeps the
    positions not yet in the table (an anti-join on the dates it touches, so
    the read is pruned to those partitions) and appends them.
    """

    name = "aggregate_persistence"

    def __init__(self, spark: SparkSession, root: str, lake: str | None = None):
        super().__init__(spark, root)
        self.lake = lake or f"{self.root}/lake"

    def apply(self, rows: DataFrame, epoch: int, attempt: str) -> int:
        fresh = _first_deliveries(rows).withColumn("date", F.to_date("start"))
        fresh = fresh.persist()
        try:
            dates = [r["date"] for r in fresh.select("date").distinct().collect()]
            try:
                have = self.spark.read.parquet(self.lake)
            except AnalysisException as error:
                # Nothing has been saved yet. Any other error must not look like that.
                if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
                have = None
            fresh_new = fresh
            if have is not None:
                if dates:
                    have = have.where(F.col("date").isin(dates) | F.col("date").isNull())
                fresh_new = fresh.join(have.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
            out = fresh_new.select(
                *DELIVERY_KEY, "first_received_at", "symbol", "start", "end", "sum", "count", "date"
            )
            out.write.mode("append").partitionBy("date").parquet(self.lake)
            return 0
        finally:
            fresh.unpersist()

    def table(self) -> DataFrame:
        return self.spark.read.schema(LAKE_SCHEMA).parquet(self.lake).select(
            *DELIVERY_KEY, "first_received_at", "symbol", "start", "end", "sum", "count"
        )


class LatencyConsumer(_Consumer):
    """Record each received update's delay since its window's end as an NDJSON log.

    Every delivery counts, redeliveries included. The log of one run is a new
    folder of text files, one JSON object per line with keys ``symbol``,
    ``delay``, ``window_end``, ``sum`` and ``count``.
    """

    name = "latency_consumer"

    def apply(self, rows: DataFrame, epoch: int, attempt: str) -> int:
        recs = latency_records(rows)
        self.tables.write("records", recs, epoch, attempt)
        lines = recs.select(ndjson_line().alias("value"))
        lines.write.mode("errorifexists").text(f"{self.tables.path('log')}/epoch={epoch}/attempt={attempt}")
        return 0

    def records(self) -> DataFrame:
        got = self.tables.committed("records")
        return got.drop("epoch", "attempt")

    def log_lines(self) -> DataFrame:
        """The committed NDJSON lines (one column, ``value``)."""
        commits = self.tables.commits().select("epoch", "attempt")
        lines = self.spark.read.text(self.tables.path("log"))
        return lines.join(commits, ["epoch", "attempt"], "left_semi").select("value")


class LatencyHistory(_Consumer):
    """Delays of received updates over long periods, told from small stored summaries.

    Each micro-batch adds a quantile sketch for every minute it has updates of. Longer periods
    are told by merging the sketches of their minutes; no message is read again.
    """

    name = "latency_history"
    #: Size of a sketch: ranks are off by less than 0.2 % of a period's updates.
    SIZE = 2000

    def apply(self, rows: DataFrame, epoch: int, attempt: str) -> int:
        delay = millis_between("received_at", "end")
        minutes = rows.select(F.date_trunc("minute", "end").alias("minute"), delay.alias("delay")).where(F.col("delay") < CUTOFF_MS)
        summaries = minutes.groupBy("minute").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("delay", F.lit(self.SIZE)).alias("sketch"))
        self.tables.write("summaries", summaries, epoch, attempt)
        return 0

    def quantiles(self, periods_s: tuple[int, ...] = (60, 3600, 86_400), qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
        """``period_s, period_start, q, n, delay`` for each period with updates."""
        stored = self.tables.committed("summaries").select("minute", "n", "sketch", F.explode(F.array(*(F.lit(p).cast("long") for p in periods_s))).alias("period_s"))
        second = F.unix_seconds("minute")
        merged = stored.groupBy("period_s", F.timestamp_seconds(second - F.pmod(second, F.col("period_s"))).alias("period_start")).agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", self.SIZE).alias("sketch")
        )
        each = F.inline(F.array(*(F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("delay")) for q in qs)))
        return merged.select("period_s", "period_start", "n", each).select("period_s", "period_start", "q", "n", "delay")
