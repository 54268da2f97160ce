"""Replay of the windowed aggregator, commit by commit, as batch DataFrame plans.

The aggregator keeps ``sum(price)`` and ``count`` per symbol and tumbling window,
publishes every change, and purges a window once the event-time clock has moved
``cutoff`` seconds past its end. The rules, applied to commits (the aggregator's
read cycles, a ``batch_id`` column) in ascending order:

1. ``clock(b)`` is the largest tick time of all commits before ``b``, across all
   symbols; null before the first tick.
2. A tick in commit ``b`` is dropped when ``end <= clock(b) - cutoff``; the test
   is on the window's end, not the tick's own time.
3. Each commit, every window that accepted ticks emits its previous totals with
   ``diff = -1`` (if it had any), then its new totals with ``diff = +1``.
4. A window is purged at the first commit ``b`` (an existing one, or one more
   after the last) with ``end <= clock(b) - cutoff``, emitting its last totals
   with ``diff = -1``.

How this maps onto Spark without replaying rows one by one:

- Ticks are reduced once to one row per ``(symbol, window, commit)`` with a
  partial sum, count and latest time (map-side combined, one shuffle). Every
  later step works on these deltas, never on raw ticks.
- The commit table (one row per commit) is derived from the deltas, and the
  clock is an exclusive running max over it, computed blockwise
  (:func:`tickwork.operators.scans.prefix_scan`).
- Accept or drop is a join of deltas with the commit table on ``batch_id``; AQE
  broadcasts the commit table when it is small and splits a hot commit when it is
  not.
- Running totals, the next update of the same window (``lead``) and the first
  update (``lag``) come from one window sort partitioned by ``(symbol, start)``;
  a window has one row per commit that touched it.
- The purge commit of a window end is the first commit whose clock minus cutoff
  reaches it: an as-of lookup over distinct ends
  (:func:`tickwork.operators.scans.next_at_or_after`).
- Each update is retracted at the next update of its window or at its purge,
  which yields the whole changelog from one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.time import MICROS_PER_SECOND, shift, window_start
from tickwork.operators.scans import next_at_or_after, prefix_scan
from tickwork.session import materialize

CUTOFF_SECONDS = 10
WINDOW_SECONDS = 1
# The prior-state pseudo commit sorts before every real commit.
PRIOR_BATCH = -(2**63)


def tick_deltas(ticks: DataFrame, duration: int = WINDOW_SECONDS) -> DataFrame:
    """One row per ``(symbol, start, batch_id)``: partial sum, tick count, latest time.

    Null-timestamp ticks are kept under a null ``start`` so commit sizes stay
    exact; they belong to no window.
    """
    return (
        ticks.select("symbol", "batch_id", "price", "timestamp", window_start("timestamp", duration).alias("start"))
        .groupBy("symbol", "start", "batch_id")
        .agg(
            F.sum("price").alias("dsum"),
            F.count(F.lit(1)).alias("dcount"),
            F.max("timestamp").alias("tmax"),
        )
    )


def commit_table(
    deltas: DataFrame,
    cutoff: int = CUTOFF_SECONDS,
    extra_commit: bool = True,
    start_clock: Column | None = None,
) -> DataFrame:
    """One row per commit: ``batch_id, clock, cutoff, rows``.

    ``extra_commit`` adds commit ``max(batch_id) + 1`` with no rows, which
    purges what the last real commit's clock allows. ``start_clock`` is the
    clock carried in from earlier input (a streaming job's previous
    micro-batches).
    """
    per = deltas.groupBy("batch_id").agg(F.max("tmax").alias("cmax"), F.sum("dcount").alias("rows"))
    if extra_commit:
        extra = (
            per.agg((F.max("batch_id") + 1).alias("batch_id"))
            .where(F.col("batch_id").isNotNull())
            .select("batch_id", F.lit(None).cast("timestamp").alias("cmax"), F.lit(0).cast("bigint").alias("rows"))
        )
        per = per.unionByName(extra)
    clocks = prefix_scan(per, "batch_id", {"clock": ("max", "cmax")}, inclusive=False)
    clock = F.col("clock") if start_clock is None else F.greatest(F.col("clock"), start_clock)
    return clocks.select(
        "batch_id",
        clock.alias("clock"),
        shift(clock, -cutoff).alias("cutoff"),
        F.col("rows").cast("bigint").alias("rows"),
        "cmax",
    )


def accepts(start: Column, clock: Column, duration: int = WINDOW_SECONDS, cutoff: int = CUTOFF_SECONDS) -> Column:
    """True when a window starting at ``start`` is still open at ``clock``."""
    horizon = F.lit((duration + cutoff) * MICROS_PER_SECOND)
    return clock.isNull() | (F.unix_micros(start) + horizon > F.unix_micros(clock))


def lagged_clocks(commits: DataFrame, before_first: Column | None = None) -> DataFrame:
    """``batch_id, clock`` where clock is the clock of the commit just before.

    This is how an engine's built-in watermark behaves: it is computed at the end
    of a micro-batch and first applied to the one after next. ``before_first``
    is the clock of the commit preceding the first one here (carried in by a
    streaming job); without it the first commit has no clock.
    """
    ids = commits.select("batch_id")
    prev = prefix_scan(ids, "batch_id", {"prev_batch": ("max", "batch_id")}, inclusive=False)
    earlier = commits.select(F.col("batch_id").alias("prev_batch"), F.col("clock").alias("lagged"))
    lagged = F.col("lagged")
    if before_first is not None:
        lagged = F.when(F.col("prev_batch").isNull(), before_first).otherwise(lagged)
    return prev.join(earlier, "prev_batch", "left").select("batch_id", lagged.alias("clock"))


@dataclass
class Replay:
    """Lazily planned results of replaying ticks through the aggregator."""

    commits: DataFrame
    clocks: DataFrame
    accepted: DataFrame
    running: DataFrame
    purges: DataFrame
    duration: int
    cutoff: int

    @property
    def updates(self) -> DataFrame:
        """New totals of each window touched by each commit."""
        return self.running.where(~F.col("_prior")).select(
            "symbol", "start", "end", "sum", "count", "batch_id"
        )

    @property
    def changelog(self) -> DataFrame:
        """Additions, retractions and purges: ``..., batch_id, diff``.

        Each running total is added in its own commit and retracted at the next
        update of its window or at the purge; one pass emits both rows.
        """
        cols = ["symbol", "start", "end", "sum", "count"]
        retracted_in = F.coalesce("next_batch", "purge_batch")
        change = F.explode(
            F.array(
                F.struct(F.col("batch_id").alias("b"), F.lit(1).alias("diff"), (~F.col("_prior")).alias("emit")),
                F.struct(retracted_in.alias("b"), F.lit(-1).alias("diff"), retracted_in.isNotNull().alias("emit")),
            )
        )
        return (
            self.running.select(*cols, change.alias("c"))
            .where(F.col("c.emit"))
            .select(*cols, F.col("c.b").alias("batch_id"), F.col("c.diff").alias("diff"))
        )

    @property
    def windows(self) -> DataFrame:
        """Every window with its last totals, first accepting commit and purge commit."""
        return self.running.where(F.col("next_batch").isNull()).select(
            "symbol", "start", "end", "sum", "count", "first_batch", "purge_batch"
        )


def replay(
    deltas: DataFrame,
    cutoff: int = CUTOFF_SECONDS,
    duration: int = WINDOW_SECONDS,
    extra_commit: bool = True,
    prior: DataFrame | None = None,
    start_clock: Column | None = None,
    lagged: bool = False,
    prior_lagged_clock: Column | None = None,
    has_prior_commit: bool = False,
    with_purges: bool = True,
) -> Replay:
    """Replay ``deltas`` (from :func:`tick_deltas`) commit by commit.

    ``prior`` holds windows still live from earlier input (``symbol, start,
    sum, count``) and ``start_clock`` the clock after it; both come from a
    streaming job's state. ``lagged`` judges each commit against the clock of
    the commit before it and emits no purges; with ``has_prior_commit``, the
    first commit here is judged against ``prior_lagged_clock``. Without
    ``with_purges`` the purge lookup is skipped (for jobs that only need updates).
    """
    if int(cutoff) != cutoff or cutoff < 0:
        raise ValueError(f"cutoff must be a non-negative whole number of seconds, got {cutoff!r}")
    spark = deltas.sparkSession
    deltas = materialize(deltas)
    commits = materialize(commit_table(deltas, cutoff, extra_commit, start_clock))
    if lagged:
        before_first = None
        if has_prior_commit:
            before_first = prior_lagged_clock if prior_lagged_clock is not None else F.lit(None).cast("timestamp")
        clocks = lagged_clocks(commits, before_first)
    else:
        clocks = commits.select("batch_id", "clock")
    accepted = (
        deltas.where(F.col("start").isNotNull())
        .join(clocks, "batch_id")
        .where(accepts(F.col("start"), F.col("clock"), duration, cutoff))
        .select("symbol", "start", "batch_id", "dsum", "dcount", F.lit(False).alias("_prior"))
    )
    rows = accepted
    if prior is not None:
        rows = rows.unionByName(
            prior.select(
                "symbol",
                "start",
                F.lit(PRIOR_BATCH).cast("bigint").alias("batch_id"),
                F.col("sum").alias("dsum"),
                F.col("count").cast("bigint").alias("dcount"),
                F.lit(True).alias("_prior"),
            )
        )

    if lagged or not with_purges:
        purges = spark.createDataFrame([], "end timestamp, purge_batch bigint")
    else:
        # One row per distinct window end: the first commit whose clock passes it.
        thresholds = (
            commits.where(F.col("cutoff").isNotNull())
            .groupBy(F.col("cutoff").alias("end"))
            .agg(F.min("batch_id").alias("purge_batch"))
        )
        ends = rows.select(shift("start", duration).alias("end"))
        purges = next_at_or_after(ends, thresholds, "end", "purge_batch")

    by_window = Window.partitionBy("symbol", "start").orderBy("batch_id")
    so_far = by_window.rowsBetween(Window.unboundedPreceding, 0)
    first_batch = F.min(F.when(~F.col("_prior"), F.col("batch_id"))).over(
        Window.partitionBy("symbol", "start")
    )
    running = rows.select(
        "symbol",
        "start",
        shift("start", duration).alias("end"),
        "batch_id",
        "_prior",
        F.sum("dsum").over(so_far).alias("sum"),
        F.sum("dcount").over(so_far).alias("count"),
        F.lead("batch_id").over(by_window).alias("next_batch"),
        first_batch.alias("first_batch"),
    )
    running = materialize(running.join(purges, "end", "left"))
    return Replay(commits, clocks, accepted, running, purges, duration, cutoff)


def replay_ticks(ticks: DataFrame, cutoff: int = CUTOFF_SECONDS, duration: int = WINDOW_SECONDS, **kw) -> Replay:
    """Replay a landed tick table (``symbol, timestamp, price, batch_id``)."""
    return replay(tick_deltas(ticks, duration), cutoff, duration, **kw)


def dropped_ticks(ticks: DataFrame, commits: DataFrame, cutoff: int = CUTOFF_SECONDS, duration: int = WINDOW_SECONDS) -> DataFrame:
    """Tick rows ignored as too late, each as often as it occurs, with window end and clock.

    ``commits`` has ``batch_id, clock``: the clock each commit is judged by.
    """
    start = window_start("timestamp", duration)
    return (
        ticks.where(F.col("timestamp").isNotNull())
        .join(commits.where(F.col("clock").isNotNull()).select("batch_id", "clock"), "batch_id")
        .where(~accepts(start, F.col("clock"), duration, cutoff))
        .select("symbol", "timestamp", "price", "batch_id", shift(start, duration).alias("end"), "clock")
    )


def live_window_counts(r: Replay) -> DataFrame:
    """Per commit (with the extra one): windows live after it, opened and purged in it."""
    windows = r.windows
    opened = windows.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("opened"))
    purged = (
        windows.where(F.col("purge_batch").isNotNull())
        .groupBy(F.col("purge_batch").alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("purged"))
    )
    per = (
        r.commits.select("batch_id")
        .join(opened, "batch_id", "left")
        .join(purged, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
            F.coalesce("purged", F.lit(0)).cast("bigint").alias("purged"),
        )
        .withColumn("net", F.col("opened") - F.col("purged"))
    )
    scanned = prefix_scan(per, "batch_id", {"live": ("sum", "net")}, inclusive=True)
    return scanned.select("batch_id", F.col("live").cast("bigint").alias("live"), "opened", "purged")
