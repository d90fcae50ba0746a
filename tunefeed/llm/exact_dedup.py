"""Exact duplicates: texts that are equal after lower-casing A-Z.

Rows are grouped by a 128-bit hash of the text and, inside each hash group,
by the text's bytes, so two texts that merely share a hash stay apart. Copies
collapse before the shuffle, which therefore carries each distinct text about
once, and a text with very many copies is only a counter by then. Rows then
look up their group by digest; that join has no text in it, and adaptive
execution can split a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.common import ascii_lower


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the id that stays of its
    group), ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` is ``smallest`` or ``largest`` id. A null text counts as empty.
    A row without an id stays only if its whole group has none. Rows that
    repeat an id with the same text stay or go together. Other columns of
    ``docs`` are not read.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(
        F.col(id_col).alias("_id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_text")
    )
    groups = (
        texts.groupBy(hash_fn(F.col("_text")).alias("_hash"), "_text")
        .agg(pick("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("_id", hash_fn(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    return rows.join(groups, ["_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one document of every group of equal texts, all columns kept.

    Where ids repeat, each row goes by its own text.
    """
    gone = exact_duplicates(docs, id_col, text_col, keep).where(~F.col("kept"))
    gone = gone.select(F.col(id_col).alias("_gone"), F.col("text_sha256").alias("_gone_text")).distinct()
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    return docs.join(gone, F.col(id_col).eqNullSafe(F.col("_gone")) & (digest == F.col("_gone_text")), "left_anti")
