"""Jobs over the landed tick table: windows, commit clocks and the replayed changelog.

Each job is a function of ``(spark, folder)`` returning a DataFrame; ``folder``
holds the tables (see :mod:`tickwork.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.functions.time import millis_between, window_start
from tickwork.operators import replay as rp
from tickwork.operators.exact import exact_sums
from tickwork.operators.windows import multi_duration_totals, window_totals
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

# Commits are the aggregator's 100 ms read cycles, counted from the top of the
# trading hour: 2024-03-04T14:00:00Z, in microseconds since the epoch.
COMMIT_ORIGIN_MICROS = 1_709_560_800_000_000
COMMIT_MILLIS = 100


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "ticks")


def tick_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol sum and count of prices in 1 s windows over all landed ticks."""
    return window_totals(_ticks(spark, folder), 1)


def tick_windows_multi_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol tick bars at 1 s, 1 min and 1 h, epoch-aligned, in one pass."""
    return multi_duration_totals(_ticks(spark, folder), (1, 60, 3600))


def _replay(spark: SparkSession, folder: str, **kw) -> rp.Replay:
    return rp.replay_ticks(_ticks(spark, folder), **kw)


def commit_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time clock at the start of each commit, the cutoff it implies and the commit's size."""
    commits = rp.commit_table(rp.tick_deltas(_ticks(spark, folder)))
    return commits.select("batch_id", "clock", "cutoff", "rows")


def window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Running window totals emitted by each commit under the 10 s cutoff."""
    return _replay(spark, folder, with_purges=False).updates


def window_updates_lagged(spark: SparkSession, folder: str) -> DataFrame:
    """Update-mode totals judged against the clock one commit older (built-in watermark behaviour)."""
    return _replay(spark, folder, lagged=True).updates


def dropped_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks ignored because their window had passed the cutoff when their commit arrived."""
    ticks = _ticks(spark, folder)
    commits = materialize(rp.commit_table(rp.tick_deltas(ticks)))
    return rp.dropped_ticks(ticks, commits)


def window_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Additions, retractions and purges of per-symbol 1 s window totals."""
    return _replay(spark, folder).changelog


def purged_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the cutoff purged, with their final totals and the purge commit."""
    w = _replay(spark, folder).windows
    return w.where(F.col("purge_batch").isNotNull()).select(
        "symbol", "start", "end", "sum", "count", F.col("purge_batch").alias("batch_id")
    )


def live_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The result table after the last commit: windows not yet purged."""
    w = _replay(spark, folder).windows
    return w.where(F.col("purge_batch").isNull()).select("symbol", "start", "end", "sum", "count")


def final_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Last accepted totals of every window, and whether the cutoff purged it."""
    w = _replay(spark, folder).windows
    return w.select("symbol", "start", "end", "sum", "count", F.col("purge_batch").isNotNull().alias("purged"))


def live_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """State size over time: windows held after each commit, opened and purged in it."""
    return rp.live_window_counts(_replay(spark, folder))


def commit_end(batch_id) -> F.Column:
    """End of a commit's 100 ms read cycle."""
    return F.timestamp_micros(F.lit(COMMIT_ORIGIN_MICROS) + (F.col(batch_id) + 1) * F.lit(COMMIT_MILLIS * 1000))


def read_cycle(received_at: str) -> F.Column:
    """The 100 ms read cycle that a receipt time falls in, counted from the trading hour."""
    return F.floor((F.unix_micros(F.col(received_at)) - F.lit(COMMIT_ORIGIN_MICROS)) / F.lit(COMMIT_MILLIS * 1000)).cast("bigint")


def changelog_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from each window's end to the end of the commit that emitted each change."""
    log = _replay(spark, folder).changelog
    return log.select("symbol", "start", "batch_id", "diff", millis_between(commit_end("batch_id"), "end").alias("delay"))


__all__ = [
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
]


def price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's mean price per second and its move since the second it last traded in.

    Means come from exact sums, so every run gives the same bits, as trading signals need.
    """
    ticks = read_table(prepare(spark), folder, "ticks").where("timestamp IS NOT NULL")
    sums = exact_sums(ticks.select("symbol", window_start("timestamp").alias("start"), "price"), ["symbol", "start"], "price")
    before = Window.partitionBy("symbol").orderBy("start")
    seconds = sums.select("symbol", "start", (F.col("sum") / F.col("count")).alias("mean"))
    seconds = seconds.select("*", F.lag("start").over(before).alias("_start"), F.lag("mean").over(before).alias("_mean"))
    gap = F.unix_seconds("start") - F.unix_seconds("_start")
    return seconds.select("symbol", "start", "mean", gap.alias("gap_s"), F.when(F.col("_mean") != 0, F.col("mean") / F.col("_mean")).alias("ratio"))
