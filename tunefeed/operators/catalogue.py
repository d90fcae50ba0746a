"""The song catalogue: one row per normalized (artist, title), upserted from
song-table batches.

Each merge reads the current snapshot, combines it with the batches it has
not merged yet and writes a new snapshot next to it; the snapshot records
which batches it holds, so merging a batch twice changes nothing. A snapshot
counts once Spark has committed its ``merged`` folder (``_SUCCESS``), so a
merge that fails half-way leaves the previous snapshot current. All the
combining rules -- smallest year, count of distinct batches, latest batch by
(added_at, batch_id) -- are order-free, so the result does not depend on the
order batches are merged in.

With a table format that has ``MERGE INTO`` (Delta, Iceberg), the same
combine step is a single MERGE statement; this keeps the job runnable on
plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.functions import norm_name
from tunefeed.sources.storage import list_dirs, path_exists

SNAPSHOT_SCHEMA = (
    "norm_artist STRING, norm_title STRING, first_year INT, batches BIGINT, "
    "last_batch_id STRING, last_added_at TIMESTAMP"
)


def batch_songs(rows: DataFrame) -> DataFrame:
    """Per normalized (artist, title): the batches' contribution.

    ``rows`` has artist, title, year, batch_id and added_at; rows with a null
    artist or title, or a form that normalizes to empty, are skipped.
    """
    keyed = (
        rows.where(F.col("artist").isNotNull() & F.col("title").isNotNull())
        .withColumn("norm_artist", norm_name("artist"))
        .withColumn("norm_title", norm_name("title"))
        .where((F.col("norm_artist") != "") & (F.col("norm_title") != ""))
    )
    latest = F.max_by(F.struct("batch_id", "added_at"), F.struct("added_at", "batch_id"))
    return keyed.groupBy("norm_artist", "norm_title").agg(
        F.min("year").alias("first_year"),
        F.countDistinct("batch_id").alias("batches"),
        latest.alias("_last"),
    ).select(
        "norm_artist", "norm_title", "first_year", "batches",
        F.col("_last.batch_id").alias("last_batch_id"), F.col("_last.added_at").alias("last_added_at"),
    )


def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: keys in both are updated, keys in one are kept as they are."""
    a, b = current.alias("a"), incoming.alias("b")
    joined = a.join(b, ["norm_artist", "norm_title"], "full_outer")
    b_later = F.col("b.last_added_at").isNotNull() & (
        F.col("a.last_added_at").isNull()
        | (F.struct("b.last_added_at", "b.last_batch_id") > F.struct("a.last_added_at", "a.last_batch_id"))
    )
    return joined.select(
        "norm_artist",
        "norm_title",
        F.least("a.first_year", "b.first_year").alias("first_year"),
        (F.coalesce("a.batches", F.lit(0)) + F.coalesce("b.batches", F.lit(0))).alias("batches"),
        F.when(b_later, F.col("b.last_batch_id")).otherwise(F.col("a.last_batch_id")).alias("last_batch_id"),
        F.when(b_later, F.col("b.last_added_at")).otherwise(F.col("a.last_added_at")).alias("last_added_at"),
    )


class SongCatalogue:
    """A versioned catalogue under ``location``: ``v<N>/songs`` and ``v<N>/merged``."""

    def __init__(self, spark: SparkSession, location: str, table_name: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.table_name = table_name

    def _version(self) -> int | None:
        done = [
            int(d[1:]) for d in list_dirs(self.spark, self.location)
            if d.startswith("v") and d[1:].isdigit()
            and path_exists(self.spark, f"{self.location}/{d}/merged/_SUCCESS")
        ]
        return max(done) if done else None

    def _dir(self, version: int) -> str:
        return f"{self.location}/v{version:08d}"

    def songs(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self._dir(v)}/songs")

    def merged_batches(self) -> DataFrame:
        v = self._version()
        if v is None:
            return self.spark.createDataFrame([], "batch_id STRING")
        return self.spark.read.schema("batch_id STRING").parquet(f"{self._dir(v)}/merged")

    def merge(self, rows: DataFrame) -> bool:
        """Merge the batches of ``rows`` not merged yet; False when none is new.

        ``rows``: artist, title, year, batch_id, added_at. Several batches
        may come at once; the result equals merging them one by one.
        """
        v = self._version()
        done = self.merged_batches()
        new_rows = rows.join(done, "batch_id", "left_anti")
        new_ids = new_rows.select("batch_id").distinct()
        if new_ids.limit(1).count() == 0:
            return False
        target = self._dir(0 if v is None else v + 1)
        combine(self.songs(), batch_songs(new_rows)).write.mode("overwrite").parquet(f"{target}/songs")
        done.unionByName(new_ids).distinct().write.mode("overwrite").parquet(f"{target}/merged")
        if self.table_name:
            self._point_table(f"{target}/songs")
        return True

    def _point_table(self, path: str) -> None:
        literal = "'" + path.replace("'", "\\'") + "'"
        if self.spark.catalog.tableExists(self.table_name):
            self.spark.sql(f"ALTER TABLE {self.table_name} SET LOCATION {literal}")
            self.spark.catalog.refreshTable(self.table_name)
        else:
            self.spark.sql(f"CREATE TABLE {self.table_name} ({SNAPSHOT_SCHEMA}) USING parquet LOCATION {literal}")

    def read(self) -> DataFrame:
        """The catalogue as users see it."""
        return self.songs().select("norm_artist", "norm_title", "first_year", "batches", "last_batch_id")
