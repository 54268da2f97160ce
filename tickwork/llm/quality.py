"""Quality rules for documents, applied as a cascade that stops at the first rejection.

A rule is a boolean SQL expression over a document's text measures. Which rules reject a
document does not depend on their order, but the time spent does: the cascade measures
each rule's cost and how often it rejects on a small sample, and then asks the rules in
descending order of rejections per second. ``CASE`` evaluates its branches lazily, so a
rejected document never pays for the rules behind the one that rejected it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

#: Characters that separate words, besides the space.
BREAKS = "\t\n\x0b\x0c\r"
#: Characters that mark leftovers of markup, tables and code.
SYMBOLS = "#*$%&|<>"
#: Documents looked at to order the rules.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document that the rule turns down."""

    name: str
    rejects: Column


def blank_breaks(text: Column) -> Column:
    return F.translate(text, BREAKS, " " * len(BREAKS))


def word_list(text: Column) -> Column:
    """The words of a text: runs of anything but spaces, tabs and line ends."""
    return F.array_remove(F.split(blank_breaks(text), " "), "")


def count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(blank_breaks(x)) != "")
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long")


def with_repeated_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: the words of array column ``words`` inside three-word windows that occur
    twice or more in it.

    Windows are sorted by a 64-bit hash within the row, so the work is linear-logarithmic in
    the length of a document, and equal neighbours give the positions that repeat.
    """
    kept = [c for c in docs.columns if c != words]
    later = lambda k: F.slice(words, k + 1, F.size(words)).alias(f"w{k}")
    windows = F.arrays_zip(F.col(words).alias("w0"), later(1), later(2))
    whole = F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = docs.select(*kept, F.sort_array(F.transform(whole, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))).alias("_windows"))
    hash_at = lambda k: F.get("_windows", k)["h"]
    same = F.filter("_windows", lambda w, k: w["h"].eqNullSafe(hash_at(k - 1)) | w["h"].eqNullSafe(hash_at(k + 1)))
    starts = hashed.select(*kept, F.sort_array(F.transform(same, lambda w: w["i"])).alias("_starts"))
    covered = F.transform("_starts", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - p, F.lit(3))))
    return starts.select(*kept, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias(out))


def measured(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``carried`` columns with the counts that the rules read.

    n_words, word_chars (code points inside words), n_symbols, n_dup_lines and
    n_repeat_words. A null text has no words and every count is 0.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(*carried, "doc_id", text.alias("text"), word_list(text).alias("_words"))
    counted = base.select(
        *carried,
        "doc_id",
        "text",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("text", " " + BREAKS, "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        repeated_line_count(F.col("text")).alias("n_dup_lines"),
        "_words",
    )
    return with_repeated_words(counted, "_words", "n_repeat_words")


def too_little_or_repetitive() -> Column:
    """The two rules every document must pass first: 50 words, and at most half of the
    words inside repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def standard_rules() -> list[Rule]:
    """Rules over the columns of :func:`measured`."""
    words = F.greatest("n_words", F.lit(1))
    letters = F.greatest(F.length(F.regexp_replace("text", r"[^\p{L}]+", "")), F.lit(1))
    # Many scripts write vowels as marks on the letter before them.
    written = F.greatest(F.length(F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")), F.lit(1))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("word length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("repeated lines", (F.col("n_dup_lines") >= 5) & (10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n")))),
        Rule("capitals", 2 * capitals > letters),
        Rule("few letters", 10 * written < 6 * F.col("word_chars")),
    ]


def ordered_by_yield(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on ``sample``, best first; ties keep their order.

    Each rule runs twice over the sample, the second time with compiled code; the time
    of a job without a rule is taken off.
    """

    def timed(rejects: Column) -> tuple[float, int]:
        for _ in range(2):
            began = time.perf_counter()
            found = sample.agg(F.sum(F.coalesce(rejects, F.lit(False)).cast("long"))).first()[0] or 0
            took = time.perf_counter() - began
        return took, found

    idle, _ = timed(F.col("n_words") < 0)
    gain = {}
    for rule in rules:
        took, found = timed(rule.rejects)
        gain[rule.name] = found / max(took - idle, 1e-3)
    return sorted(rules, key=lambda r: -gain[r.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.rejects, F.lit(rule.name)).otherwise(found)
    return found


def judge(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    its measures, ``base_failed`` and ``rejected_by`` (null for a document worth keeping).

    Every document is judged on its whole text. The sample only decides the order of the
    rules, never a verdict. Null and empty texts fail for want of words; repeated rows are
    judged each on its own; an empty table gives an empty result.
    """
    return verdicts(docs.select("doc_id", "text"), rules, sample_rows).drop("text")


def accepted(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    # The row number keeps the optimizer from moving the filter below the measures, which
    # would repeat their expressions over and over.
    judged = verdicts(rows, rules, sample_rows, "_row").select("_row", "rejected_by", F.monotonically_increasing_id().alias("_at"))
    return judged.where(F.col("rejected_by").isNull() & (F.col("_at") >= 0)).select("_row.*")


def verdicts(rows: DataFrame, rules: list[Rule] | None, sample_rows: int, *carried: str) -> DataFrame:
    """Put the rules in order by a sample of ``rows``, then judge all of them."""
    rules = rules if rules is not None else standard_rules()
    total = rows.count()
    if total and len(rules) > 1:
        sample = rows.select("doc_id", "text").sample(fraction=min(1.0, sample_rows / total), seed=7)
        rules = ordered_by_yield(materialize(measured(sample)), rules)
    facts = measured(rows, *carried).withColumn("base_failed", too_little_or_repetitive())
    verdict = F.when(F.col("base_failed"), F.lit("base")).otherwise(first_rejection(rules))
    return facts.withColumn("rejected_by", verdict)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return judge(read_table(prepare(spark), folder, "documents")).withColumn("kept", F.col("rejected_by").isNull())
