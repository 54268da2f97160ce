"""Latency records: parse the NDJSON log, filter cutoff updates, summarise delays.

A latency record is what the consumer writes for each aggregate update it
receives: ``symbol``, ``delay`` (signed milliseconds since the window's end),
``window_end`` (ISO-8601 text), ``sum`` and ``count``.

Parsing uses Spark's JSON reader (``from_json``) with a fixed schema. That reader
ignores what follows a complete value and turns numbers into text and back, so each
line is read as one part of a larger object, whose last part only comes out right if
the line is one value, and doubtful lines are read again for the types of their fields.
All of it runs in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.functions.time import iso_utc, millis_between
from tickwork.operators.ranks import nearest_rank_quantiles
from tickwork.session import materialize
from tickwork.schemas import LATENCY_RECORD

# Updates delayed this long or more are the copies a cutoff purge emits.
CUTOFF_MS = 10_000.0
# Delays above this are listed as outliers (the study's filter).
OUTLIER_MS = 100.0
# Delays above this are reported as late (the study's headline figure).
LATE_MS = 200.0
# Updates within this many milliseconds of the window's end are "on time".
ON_TIME_MS = 50.0

RECORD_FIELDS = [f.name for f in LATENCY_RECORD.fields]
_PARSE_SCHEMA = T.StructType(
    [T.StructField("r", LATENCY_RECORD), T.StructField("whole", T.BooleanType()), T.StructField("_corrupt", T.StringType())]
)
_TYPES_SCHEMA = "r struct<" + ", ".join(f"`{f}`: variant" for f in RECORD_FIELDS) + ">"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}
# Somewhere in the line, perhaps inside an extra field, a text field whose value is neither
# a JSON string nor null, or a number field whose value is a JSON string.
_DOUBTFUL = r'"(symbol|window_end)"\s*:\s*(?!null\b)[^"\s]|"(delay|sum|count)"\s*:\s*"'
# Looks like a JSON object.
_OBJECT = r"^\s*\{.*\}\s*$"


def _typed(whole: Column) -> Column:
    """Whether the record's own fields have the types they should have."""
    found = F.from_json(whole, _TYPES_SCHEMA, {k: v for k, v in _JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"})
    kind = lambda field: F.coalesce(F.schema_of_variant(found["r"][field]), F.lit("VOID"))
    text = [kind(f).isin("STRING", "VOID") for f in ("symbol", "window_end")]
    number = [kind(f) != "STRING" for f in ("delay", "sum", "count")]
    return reduce(Column.__and__, text + number)


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify each log line and parse the records.

    Adds ``kind`` (``record``, ``reject`` or ``blank``) and the five record
    fields (null unless ``kind = 'record'``). Blank means empty or only white
    space. Keys are found by name in any order, extra keys are ignored and
    absent keys give null.
    """
    text = F.col(line)
    whole = F.concat(F.lit('{"r": '), text, F.lit(', "whole": true}'))
    parsed = F.from_json(whole, _PARSE_SCHEMA, _JSON_OPTIONS)
    df = lines.withColumn("_p", parsed)
    blank = text.isNull() | text.rlike(r"^\s*$")
    valid = (
        F.col("_p.r").isNotNull()
        & F.coalesce(F.col("_p.whole"), F.lit(False))
        & F.col("_p._corrupt").isNull()
        & text.rlike(_OBJECT)
        & F.when(text.rlike(_DOUBTFUL), _typed(whole)).otherwise(F.lit(True))
    )
    kind = F.when(blank, F.lit("blank")).when(valid, F.lit("record")).otherwise(F.lit("reject"))
    df = df.withColumn("kind", kind)
    fields = [F.when(F.col("kind") == "record", F.col(f"_p.r.{f}")).alias(f) for f in RECORD_FIELDS]
    return df.select(*[c for c in lines.columns], "kind", *fields)


def records(lines: DataFrame) -> DataFrame:
    """Typed latency records, carrying the line's other columns (``line`` dropped)."""
    keep = [c for c in lines.columns if c != "line"]
    return parse_lines(lines).where(F.col("kind") == "record").select(*keep, *RECORD_FIELDS)


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a valid record, as stored."""
    return parse_lines(lines).where(F.col("kind") == "reject").select(*lines.columns)


def kept(recs: DataFrame, cutoff_ms: float = CUTOFF_MS) -> DataFrame:
    """Records without the updates emitted by cutoff purges (non-null delay < cutoff)."""
    return recs.where(F.col("delay") < F.lit(cutoff_ms))


def outliers(recs: DataFrame, threshold_ms: float = OUTLIER_MS, cutoff_ms: float = CUTOFF_MS) -> DataFrame:
    """Kept records delayed more than ``threshold_ms`` (both bounds strict)."""
    return kept(recs, cutoff_ms).where(F.col("delay") > F.lit(threshold_ms))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def report(
    recs: DataFrame,
    cutoff_ms: float = CUTOFF_MS,
    on_time_ms: float = ON_TIME_MS,
    late_ms: float = LATE_MS,
) -> DataFrame:
    """Per broker: removed, kept, early, within ``on_time_ms``, over ``late_ms`` and
    the distinct windows (``window_end`` text) those late updates hit."""
    d = F.col("delay")
    is_kept = d < F.lit(cutoff_ms)
    late = is_kept & (d > F.lit(late_ms))
    return recs.groupBy("broker").agg(
        _count_if(d >= F.lit(cutoff_ms)).alias("removed"),
        _count_if(is_kept).alias("kept"),
        _count_if(is_kept & (d < 0)).alias("early"),
        _count_if(is_kept & (d >= 0) & (d < F.lit(on_time_ms))).alias("within_50"),
        _count_if(late).alias("over_200"),
        F.count_distinct(F.when(late, F.col("window_end"))).cast("bigint").alias("outlier_windows"),
    )


def outlier_windows(recs: DataFrame, late_ms: float = LATE_MS, cutoff_ms: float = CUTOFF_MS) -> DataFrame:
    """Per broker and window end text: how many late updates, from how many symbols, how late."""
    late = outliers(recs, late_ms, cutoff_ms)
    return late.groupBy("broker", "window_end").agg(
        F.count(F.lit(1)).alias("outliers"),
        F.count_distinct("symbol").cast("bigint").alias("symbols"),
        F.max("delay").alias("max_delay"),
    )


def by_broker(recs: DataFrame, cutoff_ms: float = CUTOFF_MS) -> DataFrame:
    """Delay statistics per broker over kept, non-NaN delays, with exact quartiles."""
    # Written once: the statistics and quartiles read it three times, and parsing costs more.
    k = materialize(kept(recs, cutoff_ms).where(~F.isnan("delay")).select("broker", "delay"))
    stats = k.groupBy("broker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay").alias("mean"),
        F.stddev_samp("delay").alias("std"),
        F.min("delay").alias("min"),
        F.max("delay").alias("max"),
    )
    quart = nearest_rank_quantiles(k, ["broker"], "delay")
    return stats.join(quart, "broker").select("broker", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def by_symbol(recs: DataFrame, late_ms: float = LATE_MS, cutoff_ms: float = CUTOFF_MS) -> DataFrame:
    """Per broker and exact symbol (null a key): updates, mean and max delay, late updates."""
    k = kept(recs, cutoff_ms)
    return k.groupBy("broker", "symbol").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        _count_if(F.col("delay") > F.lit(late_ms)).alias("over_200"),
    )


def approx_quantiles(
    recs: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), cutoff_ms: float = CUTOFF_MS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay quantiles per broker (rank error at most ``n / accuracy``).

    ``percentile_approx`` merges fixed-size sketches, so memory per group stays
    bounded however many delays there are.
    """
    k = kept(recs, cutoff_ms).where(~F.isnan("delay"))
    agg = k.groupBy("broker").agg(F.percentile_approx("delay", list(qs), accuracy).alias("_q"))
    levels = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("broker", levels.alias("_l"), F.posexplode("_q").alias("_i", "delay")).select(
        "broker", F.element_at("_l", F.col("_i") + 1).alias("q"), "delay"
    )


def latency_records(rows: DataFrame) -> DataFrame:
    """Latency record of each decoded aggregate row: delay since the window's end."""
    return rows.select(
        "msg_id",
        "row_index",
        "symbol",
        millis_between("received_at", "end").alias("delay"),
        iso_utc("end").alias("window_end"),
        "sum",
        "count",
    )


def ndjson_line():
    """One JSON object per record with nulls kept; non-finite numbers unquoted."""
    body = F.to_json(
        F.struct("symbol", "delay", "window_end", "sum", "count"), {"ignoreNullFields": "false"}
    )
    return F.regexp_replace(body, r'"(delay|sum|count)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
