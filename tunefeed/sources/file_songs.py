"""The songs of uploaded files, kept as a log of signed changes.

Files are uploaded again and again, and only one version of each should count.
Moving a file to another version adds the songs that are new in it and retracts
those that are gone. Each run writes its changes and the versions it moved to into
one new folder. That folder counts once Spark has completed it, so a run that fails
leaves no trace, and a run that is repeated finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR
from tunefeed.functions.text import tsv_safe
from tunefeed.operators.records import valid_records
from tunefeed.sources.storage import list_dirs, path_exists
from tunefeed.sources.tables import literal_path

FILE = ["bucket", "object_key"]
SONG = ["artist", "title", "year"]

# A row with a version says that the file moved to it; all others change a song's records.
CHANGES_SCHEMA = "bucket STRING, object_key STRING, version_id BIGINT, artist STRING, title STRING, year INT, delta BIGINT"


class FileSongs:
    """Songs by file under ``location``, one folder ``run=<n>`` per change."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def changes(self) -> DataFrame:
        """All changes so far, with the number of their ``run``."""
        schema = f"{CHANGES_SCHEMA}, run INT"
        done = [d for d in list_dirs(self.spark, self.location) if path_exists(self.spark, f"{self.location}/{d}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], schema)
        root = literal_path(self.location)
        return self.spark.read.schema(schema).option("basePath", self.location).parquet(*[f"{root}/{d}" for d in done])

    def versions(self) -> DataFrame:
        """The version of each file that counts: bucket, object_key, version_id."""
        moves = self.changes().where(F.col("version_id").isNotNull())
        return moves.groupBy(*FILE).agg(F.max_by("version_id", "run").alias("version_id"))

    def songs(self) -> DataFrame:
        """Every file's songs with their number of ``records``."""
        counted = self.changes().where(F.col("version_id").isNull()).groupBy(*FILE, *SONG).agg(F.sum("delta").alias("records"))
        return counted.where(F.col("records") > 0)

    def move_to(self, versions: DataFrame, rows: DataFrame, max_year: int | None = None) -> DataFrame:
        """Make ``versions`` (bucket, object_key, version_id) the ones that count.

        ``rows`` holds the raw records of all versions. Only files that change
        their version are read. Returns the songs with more or fewer records than
        before: the file, the song and ``delta``.
        """
        known = self.versions().withColumnRenamed("version_id", "known_id")
        moved = versions.join(known, FILE, "left").where(~F.col("version_id").eqNullSafe(F.col("known_id"))).drop("known_id")
        if moved.isEmpty():
            return self.spark.createDataFrame([], CHANGES_SCHEMA).drop("version_id")
        added = valid_records(rows.join(moved, "version_id"), MIN_YEAR, max_year).select(
            *FILE, tsv_safe("artist").alias("artist"), tsv_safe("title").alias("title"), F.col("year_int").alias("year"), F.lit(1).alias("delta")
        )
        gone = self.songs().join(moved.select(*FILE), FILE, "left_semi").select(*FILE, *SONG, (-F.col("records")).alias("delta"))
        changed = added.union(gone).groupBy(*FILE, *SONG).agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
        number = 0
        while path_exists(self.spark, path := f"{self.location}/run={number}"):
            number += 1
        moved.unionByName(changed, allowMissingColumns=True).write.parquet(path)
        written = self.changes().where((F.col("run") == number) & F.col("version_id").isNull())
        return written.select(*FILE, *SONG, "delta")
