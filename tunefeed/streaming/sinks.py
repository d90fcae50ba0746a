"""Idempotent foreachBatch sinks.

Each micro-batch writes into its own ``_epoch=<id>`` folder with overwrite,
so a replayed batch replaces what its failed attempt left behind. Readers
then take either the latest epoch (complete output) or the latest row per
key (update output).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to ``path/_epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_epoch={epoch_id}")

    return write


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last epoch written (complete-mode output)."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("_epoch")).first()[0]
    return df.where(F.col("_epoch") == last).drop("_epoch")


def read_latest_per_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """For update-mode output: each key's row from the last epoch that emitted it."""
    df = spark.read.parquet(path)
    latest = F.max("_epoch").over(Window.partitionBy(*key))
    return df.withColumn("_last", latest).where(F.col("_epoch") == F.col("_last")).drop("_epoch", "_last")


def read_all_epochs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every epoch (append-mode output)."""
    return spark.read.parquet(path).drop("_epoch")
