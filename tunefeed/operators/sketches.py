"""Approximate aggregates and sampling over valid records.

The sketches are mergeable aggregate states, so each task summarizes its
rows and only small states cross the shuffle, however many records a year,
theme or artist holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog size: 2^14 registers, about 0.8% relative standard error. Below
# a few thousand distinct values the sketch keeps exact coupons, so small
# counts come out exact.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(groups: list[str], value: str, df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group: exact row count and an HLL estimate of distinct ``value``."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias(f"{value}_est"),
    )


def quartiles(df: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: row count and the 25th, 50th and 75th percentile of ``value``.

    Each percentile is a value that occurs in the group, within a rank error
    of n / accuracy.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return per.select(
        group,
        "records",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counting combines map-side, so each task ships one partial count per
    key it saw; the threshold is applied to the per-key totals.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("records_est"))
    # The total is one number; fetching it keeps the per-key counts spread
    # over all tasks instead of gathering them into one window partition.
    total = df.count()
    return counts.where(F.col("records_est") >= F.lit(min_share * total))


def uniform_by_key(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the key columns.

    The same record draws the same number in every run, whatever the
    partitioning, which makes samples reproducible.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: tuple[str, ...]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_by_key(seed, *key) < fraction)
