"""Rewriting a song table's small files into fewer, larger ones.

All partitions that need it are rewritten in one job: their text lines are
read, spread over ``n`` buckets per partition (n = the partition's bytes
divided by the target, with head room, at least 1) and written to a new
folder. Each partition is then pointed at its new folder with one catalog
update, so a reader sees either the old files or the new ones, never a mix.
The old files are left where they are; they belong to whoever wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tunefeed.sources.song_table import SongTable
from tunefeed.sources.tables import literal_path

# A partition's files are merged into size // (target * HEADROOM) files, so
# uneven buckets still stay at or above the target.
HEADROOM = 1.25


def _files(spark: SparkSession, location: str) -> list[int]:
    """Sizes of the visible data files directly under a partition folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [
        s.getLen() for s in fs.listStatus(path)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    ]


def compact_partitions(table: SongTable, target_file_bytes: int) -> list[str]:
    """Compact every registered partition with more than one file below the
    target; returns the batch ids that were rewritten."""
    spark = table.spark
    plan = []
    for batch_id, location in table.partition_locations():
        sizes = _files(spark, location)
        if sum(1 for s in sizes if s < target_file_bytes) > 1:
            n = max(1, int(sum(sizes) // (target_file_bytes * HEADROOM)))
            plan.append((len(plan), batch_id, location.rstrip("/"), n))
    if not plan:
        return []
    out = f"{table.location}/_compacted-{uuid.uuid4().hex[:12]}"
    parts = spark.createDataFrame([(i, b, n) for i, b, _, n in plan], "part_no INT, batch_id STRING, buckets INT")
    lines = spark.table(table.lines_name).join(parts, "batch_id")
    tagged = lines.withColumn(
        "_bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id(), "value"), F.col("buckets"))
    )
    tagged.repartition("part_no", "_bucket").select("value", "part_no").write.partitionBy("part_no").text(out)
    before = lines.groupBy("part_no").agg(F.count(F.lit(1)).alias("rows"))
    after = spark.read.schema("value STRING, part_no INT").text(literal_path(out)).groupBy("part_no").agg(F.count(F.lit(1)).alias("now"))
    if not before.join(after, "part_no", "full").where(~F.col("rows").eqNullSafe(F.col("now"))).isEmpty():
        raise RuntimeError(f"compaction changed the number of rows; no partition was moved, see {out}")
    for i, batch_id, _, _ in plan:
        table.set_location(batch_id, f"{out}/part_no={i}")
    return [b for _, b, _, _ in plan]
