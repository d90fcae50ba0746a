"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.llm.common import stored
from tunefeed.llm.exact_dedup import drop_exact_duplicates
from tunefeed.llm.language import UNDETERMINED, language_of, train_language_model
from tunefeed.llm.near_dedup import drop_near_duplicates
from tunefeed.llm.pii import replace_private_data
from tunefeed.llm.queries import packed_sequences
from tunefeed.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told; those without letters go, and
    those for which every language stays below a chance of 0.3.

    Where no document has a language to learn from, all stay."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("__found", language_of(F.col("text"), model))
    told = (F.col("__found.lang_pred") != UNDETERMINED) & (F.col("__found.score") >= 0.3)
    return found.where(told).drop("__found")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Private data replaced by surrogates, drawn with the secret in ``$SURROGATE_KEY``."""
    replaced = replace_private_data(docs, os.environ.get("SURROGATE_KEY", "corpus"), count_col="__replaced")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces packed into sequences of 4096."""
    return packed_sequences(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("private data", without_private_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
