"""Jobs over the song table: its stored rows (``song_table``) and its
partition catalog (``table_partitions``).

A reader of the table sees only the rows of registered partitions; rows of
directories the catalog never listed stay invisible, and registered
partitions without files contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunefeed.config import DEFAULT_TABLE_ROOT, REPORT_CUTOFF
from tunefeed.operators import catalog as C
from tunefeed.operators import reports as REP
from tunefeed.sources.tables import read_table


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_table")


def catalog_partitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "table_partitions")


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of registered partitions, year typed as an integer."""
    return C.registered_rows(stored_rows(spark, root), catalog_partitions(spark, root)).select(
        "batch_id", "artist", "title", "year"
    )


def rows_before_year(spark: SparkSession, root: str, cutoff: int = REPORT_CUTOFF) -> DataFrame:
    """Table rows with a year strictly below ``cutoff``."""
    return REP.filter_before_year(table_rows(spark, root), cutoff)


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Table rows per year (null years as one row), duplicates included."""
    return REP.count_by_year(table_rows(spark, root))


def songs_per_year_before_2000(spark: SparkSession, root: str, cutoff: int = REPORT_CUTOFF) -> DataFrame:
    """The headline report: rows per year below ``cutoff``, ascending by year."""
    return REP.songs_per_year_before(table_rows(spark, root), cutoff)


def report_lines(spark: SparkSession, root: str, cutoff: int = REPORT_CUTOFF, out=print) -> DataFrame:
    """Print the report as ``year -> count`` lines and return them numbered."""
    lines = REP.report_lines(songs_per_year_before_2000(spark, root, cutoff))
    REP.print_lines(lines, out)
    return lines


def year_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per registered batch and year, the rows it added to the report."""
    return C.year_counts_per_batch(stored_rows(spark, root), catalog_partitions(spark, root))


def rows_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog partition: rows and rows that lost their year."""
    return C.rows_per_partition(stored_rows(spark, root), catalog_partitions(spark, root))


def orphan_batch_directories(spark: SparkSession, root: str) -> DataFrame:
    """Written batch directories the catalog never registered."""
    return C.orphan_directories(stored_rows(spark, root), catalog_partitions(spark, root))


def replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches written again, row for row, under another batch id."""
    return C.replayed_batches(stored_rows(spark, root))


def dedupe_song_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct registered song with how often and where it first appeared."""
    return C.dedupe_rows(stored_rows(spark, root), catalog_partitions(spark, root))


def cumulative_report(spark: SparkSession, root: str, cutoff: int = REPORT_CUTOFF) -> DataFrame:
    """The per-year report as it stood after each registered batch."""
    return C.cumulative_report(stored_rows(spark, root), catalog_partitions(spark, root), cutoff)


def song_table_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per artist, ranges of years without a stored song, to find files never uploaded."""
    return C.year_gaps(table_rows(spark, root))


def catalog_after_adding(spark: SparkSession, root: str, table_root: str = DEFAULT_TABLE_ROOT) -> DataFrame:
    """The partition list after every written batch directory is registered.

    Existing entries keep their location; new ones live under ``table_root``.
    """
    return C.catalog_after_adding(stored_rows(spark, root), catalog_partitions(spark, root), table_root)


def partitions_to_recover(spark: SparkSession, root: str, table_root: str = DEFAULT_TABLE_ROOT) -> DataFrame:
    """Written batch directories the catalog lacks, with the location to register."""
    return C.missing_partitions(stored_rows(spark, root), catalog_partitions(spark, root), table_root)


def batch_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label of every micro-batch a consumer committed."""
    return C.batch_labels(read_table(spark, root, "offset_commits"))
