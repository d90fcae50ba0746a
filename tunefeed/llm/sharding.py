"""Sharding by jump consistent hashing.

A key walks a fixed sequence of ever larger shard numbers, drawn from a hash
of the key and the shard it stands on. Its shard is the last number below the
shard count. Appending a shard extends every walk by at most one step, so a
row either stays or moves into the new shard; about 1 in n+1 rows move, and
no ring table exists. (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm", 2014; the walk's random numbers come from Spark's xxhash64.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.common import number_within


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards - 1``. Null keys share one shard.

    A walk takes about ln(shards) steps and never more than ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(2**31))
        further = F.struct(
            at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).cast("long").alias("next")
        )
        return F.when(at["next"] < shards, further).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)), start, step, lambda at: at["shard"].cast("int")
    )


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Give every row a shard and a place in it.

    Adds ``shard`` (0 to ``shards - 1``), ``slot`` (gapless from 0 within the
    shard) and ``grown_shard`` (the shard if there were one more); columns of
    these names are replaced. ``key`` and the shard count alone decide the
    shard. Rows with a null key are kept and share a shard; repeated rows
    each get a slot of their own; an empty table gives an empty result.
    """
    placed = rows.drop("shard", "slot", "grown_shard").select(
        "*",
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    return number_within(placed, "shard", [key], "slot")
