"""From raw documents to pieces for training, in five stages.

Each stage reads the rows that the one before it kept, from a table of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwork.llm import mixing, pieces, private, quality, similar
from tickwork.session import materialize, prepare
from tickwork.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    prepare(spark)
    return quality.accepted(docs)


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return similar.without_near_duplicates(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of private data in its place."""
    prepare(spark)
    return private.without_private_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    prepare(spark)
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into piece ids, with the text that they decode to."""
    prepare(spark)
    return pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_kind),
    ("private data", mask_private_data),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(prepare(spark), folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
