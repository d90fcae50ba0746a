"""Jobs that write the song table or tables derived from it.

Each writes under a fresh folder of the cluster's shared folder and returns
what it reads back. Object-store access (endpoint, credentials, path-style
addressing) comes from the session's ``spark.hadoop.fs.s3a.*`` settings,
never from code; see ``tunefeed.session.object_store_settings``.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR, REPORT_CUTOFF
from tunefeed.operators import records as R
from tunefeed.operators import reports as REP
from tunefeed.plans.songs import valid_song_rows
from tunefeed.plans.table import table_rows
from tunefeed.session import unique_name, work_dir
from tunefeed.sources.song_table import SongTable


def _fresh_table(spark: SparkSession, job: str) -> SongTable:
    base = work_dir(spark, job)
    return SongTable(spark, unique_name("song_table"), f"{base}/song_table")


def _batch_label() -> str:
    """Time of the load and a random part, so that no two loads share a directory."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"load-{now}-{uuid.uuid4().hex[:8]}"


def write_batch_text(
    spark: SparkSession, root: str, batch_id: str = "batch-0", max_year: int | None = None,
    table: SongTable | None = None,
) -> DataFrame:
    """Write all valid records as one batch of TSV lines and read the directory back.

    Writing the same batch id twice leaves only the second content visible.
    """
    t = table or _fresh_table(spark, "write-batch")
    lines = R.format_tsv(valid_song_rows(spark, root, MIN_YEAR, max_year))
    path = t.write_batch(lines, batch_id)
    return spark.read.text(path).select(F.col("value").alias("line"))


def batch_load_song_files(
    spark: SparkSession, root: str, batch_id: str | None = None, max_year: int | None = None,
    table: SongTable | None = None,
) -> DataFrame:
    """Load all CSV object records as one new, registered partition.

    Cleans years, keeps valid records, writes them as TSV into the batch's
    directory (replacing an earlier run with the same id), creates the table
    if needed and registers the partition. Returns the loaded records with
    their source coordinates.
    """
    t = table or _fresh_table(spark, "batch-load")
    bid = batch_id or _batch_label()
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year)
    t.create()
    t.write_batch(R.format_tsv(valid), bid)
    t.add_batch(bid)
    return R.song_rows_for_table(valid, keep=("object_id", "line_no"))


def create_song_table(
    spark: SparkSession, root: str, max_year: int | None = None, name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create the partitioned song table at a location (if missing), load the
    valid records as its first batch, and read the table back."""
    t = SongTable(
        spark, name or unique_name("song_table"), location or f"{work_dir(spark, 'create')}/song_table"
    )
    batch_load_song_files(spark, root, batch_id="initial", max_year=max_year, table=t)
    return t.read()


def persist_report(
    spark: SparkSession, root: str, cutoff: int = REPORT_CUTOFF, name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store the per-year report before ``cutoff`` as a table, replacing any
    earlier version, and read it back."""
    table_name = name or unique_name("songs_per_year")
    path = location or f"{work_dir(spark, 'report')}/songs_per_year"
    report = REP.count_by_year(REP.filter_before_year(table_rows(spark, root), cutoff))
    report.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table_name)
    return spark.table(table_name)


def merge_songs_into_catalog(
    spark: SparkSession, root: str, location: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Upsert every registered batch into the song catalogue and read it back.

    Batches not merged before are combined into the catalogue -- existing
    keys updated, new keys inserted -- and a second run changes nothing.
    All pending batches are merged in one pass; the rules are order-free, so
    this equals merging them one by one in ``added_at`` order.
    """
    from tunefeed.operators.catalogue import SongCatalogue
    from tunefeed.plans.table import catalog_partitions, stored_rows

    catalog = catalog_partitions(spark, root).select("batch_id", "added_at")
    rows = stored_rows(spark, root).join(catalog, "batch_id")
    cat = SongCatalogue(
        spark, location or f"{work_dir(spark, 'catalogue')}/song_catalogue",
        table_name or unique_name("song_catalogue"),
    )
    cat.merge(rows)
    return cat.read()


def compact_small_partitions(table: SongTable, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact the table's small files and return the table as read afterwards."""
    from tunefeed.operators.compaction import compact_partitions

    compact_partitions(table, target_file_bytes)
    return table.read().select("batch_id", "artist", "title", "year")


def register_written_batches(table: SongTable, written_ids: list[str] | None = None) -> DataFrame:
    """Add every written batch to the table's catalog and list the catalog afterwards.

    Creates the table if it is missing. ``written_ids`` overrides the listing of
    the table's location. Partitions that were registered before stay as they are.
    """
    table.create()
    added = set(table.recover_partitions(written_ids))
    entries = [(batch_id, location, batch_id in added) for batch_id, location in table.partition_locations()]
    return table.spark.createDataFrame(entries, "batch_id STRING, location STRING, newly_added BOOLEAN")
