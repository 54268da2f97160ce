"""Epoch-versioned tables for ``foreachBatch`` jobs, safe to re-run after a failure.

A streaming job's micro-batch (epoch) may run twice: when a query restarts,
Spark re-runs the last epoch whose offsets were logged but not committed. Here
every epoch writes its outputs under ``<table>/epoch=<n>/attempt=<id>`` and then
commits by appending one row to the job's ``_commits`` table. Readers keep, per
epoch, only the latest committed attempt, so an attempt that failed half way is
never seen and a re-run never doubles rows. Nothing is deleted or overwritten.

The commit row also carries the small scalars a job hands from one epoch to the
next (for the tick aggregator: the event-time clock and the last commit id).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMITS = "_commits"


class EpochTables:
    """Versioned outputs of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, scalars: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scalars = scalars

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            # No epoch has written the table, or none has had a row for it.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def commits(self) -> DataFrame | None:
        """One row per committed epoch: its latest attempt and scalars."""
        raw = self._read(COMMITS)
        if raw is None:
            return None
        latest = Window.partitionBy("epoch").orderBy(F.col("written_at").desc(), F.col("attempt").desc())
        return raw.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")

    def last_commit(self, before: int | None = None) -> dict | None:
        """Scalars and epoch of the latest committed epoch (before ``before``)."""
        c = self.commits()
        if c is None:
            return None
        if before is not None:
            c = c.where(F.col("epoch") < F.lit(before))
        row = c.orderBy(F.col("epoch").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:16]

    def write(self, table: str, df: DataFrame, epoch: int, attempt: str, partition_by: list[str] | None = None):
        """Write one epoch's rows of ``table`` under a fresh attempt folder."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/epoch={epoch}/attempt={attempt}")

    def commit(self, epoch: int, attempt: str, **scalars) -> None:
        """Make the attempt's outputs visible, with the scalars for the next epoch."""
        fields = [
            T.StructField("epoch", T.LongType()),
            T.StructField("attempt", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
        ] + list(self.scalars.fields)
        row = [int(epoch), attempt, dt.datetime.now(dt.timezone.utc)] + [scalars.get(f.name) for f in self.scalars.fields]
        df = self.spark.createDataFrame([row], T.StructType(fields)).coalesce(1)
        df.write.mode("errorifexists").parquet(f"{self.path(COMMITS)}/epoch={epoch}/attempt={attempt}")

    def committed_attempt(self, table: str, epoch: int, attempt: str) -> DataFrame:
        """The rows one attempt wrote, before or after its commit."""
        return self.spark.read.parquet(f"{self.path(table)}/epoch={epoch}/attempt={attempt}")

    def committed(self, table: str, epoch: int | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of ``table`` from committed attempts: of one epoch, of all epochs, or of those
        before an epoch that may be running again."""
        data = self._read(table)
        c = self.commits()
        if data is None or c is None:
            return None
        keys = c.select("epoch", "attempt")
        if epoch is not None:
            keys = keys.where(F.col("epoch") == F.lit(epoch))
            data = data.where(F.col("epoch") == F.lit(epoch))
        if before is not None:
            data = data.where(F.col("epoch") < F.lit(before))
        return data.join(keys, ["epoch", "attempt"], "left_semi")
