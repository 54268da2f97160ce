"""Mixing sources of text to target weights without repeating any source too often.

Each source has a weight. The words of the mix are shared out by weight, but no source
gives more than ``max_epochs`` times its own size; what it can't give goes to the others
by weight, again and again until no source is above its limit. That fixed point is found
in one step: in the order of ``limit / weight`` the capped sources come first, so a
running sum over the sources gives the share per weight of all the rest.

A document is then repeated a whole number of times, and one fraction of the documents
once more. Which ones is drawn by a seeded hash, so a rerun on the same rows gives the
same mix. Documents are drawn within strata of bounded size, so a source that holds most
of the rows is spread over many tasks. A stratum draws its long documents first, class by
class of similar size. What a class leaves open, or takes too much, is made up for by the
shorter ones, and the document that best fits what is left in the end closes the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.llm.quality import word_list
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table

#: Documents that share a stratum, on average.
STRATUM_ROWS = 10_000
#: Weights given to sources in order, over and over.
CYCLE = (3, 1, 2)


def capped_targets(sources: DataFrame, share_of_all: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets add up to ``share_of_all`` times all sizes, or to all limits if that is
    less. The table has one row per source and is small beside the documents.
    """
    # Limits per weight, smallest first: these sources are the first to be full.
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs))).select(
        "*",
        (
            (F.sum("source_size").over(everything) * F.lit(float(share_of_all)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward)
        ).alias("_level"),
    )
    # The first source whose limit is above its share sets the level for itself and all after it.
    open_level = F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.col("_level"))
    level = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.withColumn("_set", level).select(
        *sources.columns, F.coalesce(F.least("_limit", F.col("_set") * F.col("weight")), F.col("_limit")).alias("target")
    )


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """Add ``weight``: the numbers of ``cycle`` in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).cast("double"))


def drawn_documents(placed: DataFrame, seed: int) -> DataFrame:
    """Add ``_drawn`` to documents with ``source``, ``_stratum``, ``size``, ``_draw`` and ``_part``,
    the part of the words to draw.

    Each class of sizes has its part of the words to give. Whether the document that goes
    beyond it is taken is decided by chance, in proportion to the part of it that is owed,
    unless all shorter documents owe too little to make up for it.
    """
    by_class = ["source", "_stratum", "_class"]
    classed = placed.withColumn("_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1))
    order = Window.partitionBy(*by_class).orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = classed.withColumn("_sum", F.sum("size").over(order))
    classes = summed.groupBy(*by_class).agg(
        (F.first("_part") * F.sum("size")).alias("owed"), F.collect_list(F.struct(F.col("_sum").alias("sum"), "size")).alias("docs")
    )
    chance = F.pmod(F.xxhash64(F.lit(seed + 2), *by_class), F.lit(1 << 30)) / (1 << 30)
    strata = classes.groupBy("source", "_stratum").agg(
        F.sort_array(F.collect_list(F.struct("_class", "owed", chance.alias("chance"), "docs")), asc=False).alias("classes"), F.sum("owed").alias("owed")
    )

    def draw(done: Column, now: Column) -> Column:
        """Go on with the next shorter class: ``open`` is owed by the longer ones, ``later`` by the rest."""
        owed, later = done["open"] + now["owed"], done["later"] - now["owed"]
        fits = F.filter(now["docs"], lambda d: (d["sum"] - now["chance"] * d["size"] <= owed) & (d["sum"] <= owed + later))
        taken = F.coalesce(F.array_max(fits)["sum"], F.lit(0).cast("long"))
        return F.struct(
            (owed - taken).alias("open"),
            later.alias("later"),
            F.concat(done["taken"], F.array(F.struct(now["_class"].alias("of"), taken.alias("upto")))).alias("taken"),
        )

    start = F.struct(F.lit(0.0).alias("open"), F.col("owed").alias("later"), F.array().cast("array<struct<of:bigint,upto:bigint>>").alias("taken"))
    limits = strata.select(
        F.col("source").alias("_of"), F.col("_stratum").alias("_in"), F.explode(F.aggregate("classes", start, draw, lambda done: done["taken"])).alias("_taken")
    )
    same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("_stratum") == F.col("_in")) & (F.col("_class") == F.col("_taken.of"))
    return summed.join(limits, same).select(*placed.columns, (F.col("_sum") <= F.col("_taken.upto")).alias("_drawn"))


def repetitions(
    sizes: DataFrame, share_of_all: float = 1.5, max_epochs: float = 2.0, weigh=cycled_weights, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (in words); the result adds
    ``source_size``, ``target`` and ``times``. Null is a source of its own. Documents
    without words are never taken. Rows that repeat a ``doc_id`` are taken equally often,
    apart from those at the edge of a stratum. No rows give no rows.
    """
    sizes = sizes.select("doc_id", "source", "size")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = materialize(capped_targets(weigh(sources), share_of_all, max_epochs))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sizes.alias("d")
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target", rate.alias("_rate"), drawn.alias("_draw"),
            F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.ceil(F.col("_rows") / STRATUM_ROWS)).alias("_stratum"),
        )
    )
    stratum = Window.partitionBy("source", "_stratum")
    whole = F.floor("_rate")
    drawn_ones = drawn_documents(placed.withColumn("_part", F.col("_rate") - whole), seed)
    filled = drawn_ones.select("*", whole.alias("_whole"), (F.col("_part") * F.sum("size").over(stratum)).alias("_owed"))
    # What the drawn documents leave open goes to the one that fits it best.
    left = filled.withColumn("_left", F.col("_owed") - F.coalesce(F.sum(F.when(F.col("_drawn"), F.col("size"))).over(stratum), F.lit(0)))
    misfit = F.abs(F.col("size") - F.col("_left"))
    fitting = left.withColumn("_place", F.row_number().over(stratum.orderBy("_drawn", misfit, "_draw", "doc_id")))
    closes = ~F.col("_drawn") & (F.col("_place") == 1) & (misfit < F.col("_left"))
    once_more = (F.col("_drawn") | closes).cast("long")
    return fitting.withColumn("times", F.when(F.col("size") > 0, F.col("_whole") + once_more).otherwise(F.lit(0))).select(
        "doc_id", "source", "size", "source_size", "target", "times"
    )


def word_count(text: Column) -> Column:
    return F.size(word_list(F.coalesce(text, F.lit("")))).cast("long")


def measured_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` of each document, written once: the texts are read
    a single time however many passes the mix takes over the sizes."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed(docs: DataFrame, share_of_all: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The rows of the mix, with all columns of ``docs``: each as often as the mix takes it."""
    # Documents without an id are told apart by what they hold.
    key = F.coalesce("doc_id", F.xxhash64("source", "text"))
    taken = repetitions(measured_sizes(docs.withColumn("doc_id", key)), share_of_all, max_epochs).where("times > 0").groupBy("doc_id").agg(F.max("times").alias("_times"))
    rows = docs.select(key.alias("_id"), F.struct("*").alias("_row")).join(taken.hint("shuffle_hash"), F.col("_id") == F.col("doc_id"))
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each row of ``documents``."""
    docs = read_table(prepare(spark), folder, "documents")
    return repetitions(measured_sizes(docs)).withColumn("taken", F.col("times") * F.col("size"))
