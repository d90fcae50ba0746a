"""Ranking and ordered scans that stay balanced under skew.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task. These helpers rank and scan through small per-key summaries
instead, so a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, groups: list[str], score: str, k: int) -> DataFrame:
    """Rows whose ``score`` ranks within the top ``k`` of their group, ties kept.

    ``rank`` is 1 plus the number of rows of the group with a strictly larger
    score. The rank is computed on the histogram of scores per group -- one
    row per distinct score, far fewer than rows -- and joined back on
    (group, score); only the at most ``k`` winning scores per group take part
    in that join.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hist = df.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_with_score"))
    w = (
        Window.partitionBy(*groups)
        .orderBy(F.col(score).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = hist.withColumn(
        "rank", (F.coalesce(F.sum("_with_score").over(w), F.lit(0)) + 1).cast("int")
    ).where(F.col("rank") <= k)
    return df.join(ranked.drop("_with_score"), [*groups, score])


def position_in_key(
    df: DataFrame,
    key: list[str],
    order: str,
    out: str = "position",
    bucket_width: int = 1 << 16,
    bucket: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """1-based position of each row within its key, ordered by ``order``.

    ``order`` is an integer column, unique within a key (a line number or an
    offset). Rows are cut into ranges of ``bucket_width`` order values; a
    prefix sum over the per-range counts gives each range's starting
    position, and a window over one range at a time numbers the rows inside
    it. No task ever holds more than ``bucket_width`` rows of a key.

    ``bucket`` names an existing column to use as the range instead (for
    example the start of a file split); ranges must then be ordered the same
    way as ``order`` across them.

    With ``keys`` (the key columns), rows of other keys drop out. The counts
    are filtered, so this needs no shuffle of ``df`` besides the one by range.
    """
    b = F.col(bucket) if bucket else F.floor(F.col(order) / F.lit(bucket_width))
    with_bucket = df.withColumn("_bucket", b)
    counts = with_bucket.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    if keys is not None:
        counts = counts.join(keys, key, "left_semi")
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*key)
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    inner = F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy(order))
    return (
        with_bucket.withColumn("_inner", inner)
        .join(before, [*key, "_bucket"])
        .withColumn(out, F.col("_before") + F.col("_inner"))
        .drop("_bucket", "_inner", "_before")
    )


def prior_max_in_key(
    df: DataFrame, key: list[str], order: str, value: str, out: str = "prior_max",
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """Largest ``value`` among earlier rows of the same key (null for the first).

    Same range decomposition as ``position_in_key``: a running maximum over
    per-range maxima, combined with a running maximum inside each range.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    with_bucket = df.withColumn("_bucket", bucket)
    maxima = with_bucket.groupBy(*key, "_bucket").agg(F.max(value).alias("_range_max"))
    earlier_ranges = maxima.withColumn(
        "_before",
        F.max("_range_max").over(
            Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_range_max")
    inside = F.max(value).over(
        Window.partitionBy(*key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_bucket.withColumn("_inside", inside)
        .join(earlier_ranges, [*key, "_bucket"])
        .withColumn(out, F.greatest("_before", "_inside"))
        .drop("_bucket", "_inside", "_before")
    )
