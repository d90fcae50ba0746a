"""Packing each object's records into blocks of at most N CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefeed.config import BLOCK_RECORDS, CSV_FIELDS
from tunefeed.functions import csv_record
from tunefeed.operators.ranking import position_in_key

# Block numbers are listed in runs of this many, so that no row holds a large object's whole list.
LISTED_AT_ONCE = 10_000


def assign_blocks(
    records: DataFrame, n: int = BLOCK_RECORDS, key: str = "object_id", order: str = "line_no", keys: DataFrame | None = None
) -> DataFrame:
    """Add ``block_no``: 0 for an object's first n records in line order, then 1, ...

    Positions come from ``position_in_key``, so a very large object is
    numbered in many tasks, not one. With ``keys``, only their records are kept.
    """
    if n < 1:
        raise ValueError("a block holds at least one record")
    positioned = position_in_key(records, [key], order, out="_pos", keys=keys)
    return positioned.withColumn("block_no", F.floor((F.col("_pos") - 1) / n).cast("int")).drop("_pos")


def pack_record_blocks(records: DataFrame, n: int = BLOCK_RECORDS) -> DataFrame:
    """One row per block: first and last line number and its record count."""
    blocks = assign_blocks(records.select("object_id", "line_no"), n)
    return blocks.groupBy("object_id", "block_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
    )


def count_blocks(objects: DataFrame, records: DataFrame, n: int = BLOCK_RECORDS) -> DataFrame:
    """Add ``blocks``, their number, to ``objects``; objects without records drop out."""
    blocks = F.ceil(F.count("line_no") / n).cast("int").alias("blocks")
    return objects.join(records.groupBy("object_id").agg(blocks), "object_id").where("blocks > 0")


def list_blocks(counted: DataFrame) -> DataFrame:
    """One row per block of the objects of ``count_blocks``: the object's columns and ``block_no``."""
    runs = counted.withColumn("_first", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(LISTED_AT_ONCE))))
    last = F.least(F.col("_first") + LISTED_AT_ONCE, "blocks") - 1
    return runs.withColumn("block_no", F.explode(F.sequence("_first", last))).drop("blocks", "_first")


def block_texts(records: DataFrame, n: int = BLOCK_RECORDS, keys: DataFrame | None = None) -> DataFrame:
    """One row per block with its CSV text: lines in line order, joined by LF.

    A line is the five fields written as CSV (see ``csv_record``); there is no
    header and no trailing line break. A block holds at most n lines, so
    collecting one block's lines is bounded. With ``keys`` (object_id), only
    the blocks of these objects are made.
    """
    lines = records.select(
        "object_id", "line_no", csv_record(*CSV_FIELDS).alias("line")
    )
    blocks = assign_blocks(lines, n, keys=keys)
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return blocks.groupBy("object_id", "block_no").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.array_join(F.transform(ordered, lambda s: s["line"]), "\n").alias("value"),
    )
