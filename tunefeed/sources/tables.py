"""The feed's tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Tables of the feed and what each holds.
FEED_TABLES = {
    "source_objects": "object listing of the landing bucket",
    "song_rows": "records of the CSV objects, read with the five-field schema",
    "topic_messages": "the topic as a consumer receives it",
    "offset_commits": "progress recorded by consumers",
    "published_objects": "log of objects the publisher sent",
    "song_table": "rows under the song table's location, with their batch_id",
    "table_partitions": "the catalog's partition list of the song table",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that readers take for patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_table_stream(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """One feed table as a stream, whether it is a single file or a folder.

    The path is a pattern that matches only the table, because a stream over
    a plain file path is refused and one over ``root`` would miss a folder's files.
    Spark's file streams take brackets, braces and stars in a folder's name for
    patterns and would read its files wrongly, so such a ``root`` is refused.
    """
    if literal_path(root) != root:
        raise ValueError(f"a stream cannot read below {root!r}: its name holds pattern characters")
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table from ``root``."""
    return spark.read.parquet(literal_path(table_path(root, name)))
