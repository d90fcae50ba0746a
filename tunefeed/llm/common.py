"""Helpers that several corpus operators share."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefeed.session import work_dir


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched.

    ``lower`` does exactly that on pure ASCII text and is much faster than
    ``translate``, which is needed only where other letters occur.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Cuts the lineage: a later executor loss re-reads files instead of
    recomputing, and a costly result used twice is computed once.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(
    df: DataFrame, group: str, order: list[str], name: str, rows_per_chunk: int = 8192
) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    No task ever holds a whole group. Rows are dealt into chunks by a hash of
    the ``order`` columns; each (group, chunk) is numbered on its own, and
    starts where the chunks before it end. The number of chunks grows with
    the table, so a chunk keeps its size however large a group is. ``order``
    must tell rows apart (an id); rows that agree in it are numbered in any
    order. ``group`` must not be null.
    """
    chunks = max(1, math.ceil(df.count() / rows_per_chunk))
    dealt = df.withColumn("__chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = dealt.groupBy(group, "__chunk").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "__chunk", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, "__chunk").orderBy(*order)
    return (
        dealt.withColumn("__place", F.row_number().over(inside) - 1)
        .join(starts, [group, "__chunk"])
        .withColumn(name, F.col("__start") + F.col("__place"))
        .drop("__chunk", "__place", "__start")
    )
