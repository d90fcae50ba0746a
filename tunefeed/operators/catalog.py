"""Operators over the song table's stored rows and its partition catalog.

``stored`` is what lies under the table location: rows with their
``batch_id``, registered or not. ``catalog`` is the partition list:
``batch_id``, ``location``, ``added_at``. The table a reader sees is the
stored rows of registered partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefeed.config import REPORT_CUTOFF
from tunefeed.functions import norm_name

# Partition directories are named <column>=<value>.
PARTITION_PREFIX = "batch_id="


def registered_rows(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows whose batch_id the catalog lists (exact match)."""
    return stored.join(catalog.select("batch_id"), "batch_id", "left_semi")


def partition_dir_name(batch_id: Column | str) -> Column:
    """Directory of a partition: the id itself when it already carries the
    ``batch_id=`` prefix (older writers put it into the value), otherwise
    ``batch_id=<id>``."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.when(b.startswith(PARTITION_PREFIX), b).otherwise(F.concat(F.lit(PARTITION_PREFIX), b))


def partition_location(table_root: str, batch_id: Column | str) -> Column:
    """Location of a partition under the table root."""
    root = table_root if table_root.endswith("/") else table_root + "/"
    return F.concat(F.lit(root), partition_dir_name(batch_id))


def written_batches(stored: DataFrame) -> DataFrame:
    """Distinct batch ids present under the table location."""
    return stored.select("batch_id").distinct()


def missing_partitions(stored: DataFrame, catalog: DataFrame, table_root: str) -> DataFrame:
    """Written batch directories the catalog does not list, with their location."""
    missing = written_batches(stored).join(catalog.select("batch_id"), "batch_id", "left_anti")
    return missing.select("batch_id", partition_location(table_root, "batch_id").alias("location"))


def catalog_after_adding(stored: DataFrame, catalog: DataFrame, table_root: str) -> DataFrame:
    """The partition list after every written directory is added if missing."""
    existing = catalog.select("batch_id", "location", F.lit(False).alias("newly_added"))
    added = missing_partitions(stored, catalog, table_root).withColumn("newly_added", F.lit(True))
    return existing.unionByName(added)


def orphan_directories(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Written batch ids the catalog never registered, with their row counts."""
    orphans = stored.join(catalog.select("batch_id"), "batch_id", "left_anti")
    return orphans.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def rows_per_partition(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog partition: rows, rows without a year, and when it was added."""
    per_batch = stored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("year").isNull(), 1)).alias("null_years"),
    )
    joined = catalog.select("batch_id", "added_at").join(per_batch, "batch_id", "left")
    return joined.select(
        "batch_id",
        "added_at",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("null_years", F.lit(0)).alias("null_years"),
    )


def year_counts_per_batch(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per registered batch and non-null year, its rows."""
    rows = registered_rows(stored, catalog).where(F.col("year").isNotNull())
    return rows.groupBy("batch_id", "year").agg(F.count(F.lit(1)).alias("count"))


def batch_order(catalog: DataFrame) -> DataFrame:
    """Catalog partitions numbered 1.. in order of (added_at, batch_id).

    The catalog holds one row per partition -- metadata, not data -- so one
    ordered window over it is cheap.
    """
    w = Window.orderBy("added_at", "batch_id")
    return catalog.select("batch_id", "added_at", F.row_number().over(w).alias("batch_seq"))


def cumulative_report(stored: DataFrame, catalog: DataFrame, cutoff: int = REPORT_CUTOFF) -> DataFrame:
    """The report after each registered batch, over all batches up to it.

    Per (batch, year) counts are summed along the batch order. A year is
    reported from the first batch that holds it onwards, so batches that add
    nothing repeat the previous report. The grid of (batch, year) cells is
    generated per year from its first batch to the last one -- exactly the
    output rows -- and the running sums run per year.
    """
    order = batch_order(catalog)
    cells = (
        registered_rows(stored, catalog)
        .where(F.col("year") < cutoff)
        .groupBy("batch_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(order, "batch_id")
    )
    last_seq = catalog.count()
    first = cells.groupBy("year").agg(F.min("batch_seq").alias("first_seq"))
    grid = first.select(
        "year", F.explode(F.sequence("first_seq", F.lit(last_seq))).alias("batch_seq")
    )
    # The grid is exploded; its size estimate ignores the fan-out, so its
    # joins are pinned to sort-merge.
    filled = grid.hint("merge").join(cells.select("batch_seq", "year", "n"), ["batch_seq", "year"], "left")
    running = F.sum(F.coalesce("n", F.lit(0))).over(
        Window.partitionBy("year").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        filled.withColumn("count", running)
        .join(order.select("batch_seq", "batch_id"), "batch_seq")
        .select("batch_id", "year", "count")
    )


def _row_hash(seed: int) -> Column:
    """64-bit hash of a table row; null flags tell nulls apart by position."""
    cols = [F.col("artist"), F.col("title"), F.col("year")]
    flags = [c.isNull() for c in cols]
    return F.xxhash64(F.lit(seed), *cols, *flags)


def replayed_batches(stored: DataFrame) -> DataFrame:
    """Groups of two or more batches whose rows are the same multiset.

    Each batch gets a fingerprint -- its row count and two independent sums
    of 64-bit row hashes, which are order-free and combine map-side. Batches
    with equal fingerprints are candidates; each candidate is then checked
    exactly against the group's first batch by joining per-row counts, so a
    hash collision can never merge two different batches.
    """
    fp = stored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash(17).cast("decimal(38,0)")).alias("h1"),
        F.sum(_row_hash(101).cast("decimal(38,0)")).alias("h2"),
    )
    grp = Window.partitionBy("rows", "h1", "h2")
    candidates = (
        fp.withColumn("group_size", F.count(F.lit(1)).over(grp))
        .where(F.col("group_size") >= 2)
        .withColumn("rep", F.min("batch_id").over(grp))
        .select("batch_id", "rep", "rows")
    )
    counts = (
        stored.join(candidates.select("batch_id"), "batch_id", "left_semi")
        .groupBy("batch_id", "artist", "title", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    member = counts.join(candidates, "batch_id")
    rep_counts = counts.select(
        F.col("batch_id").alias("rep"), "artist", "title", "year", F.col("n").alias("rep_n")
    )
    on = [
        member["rep"] == rep_counts["rep"],
        member["artist"].eqNullSafe(rep_counts["artist"]),
        member["title"].eqNullSafe(rep_counts["title"]),
        member["year"].eqNullSafe(rep_counts["year"]),
        member["n"] == rep_counts["rep_n"],
    ]
    # A member equals its representative when every one of its distinct rows
    # matches a representative row with the same multiplicity; equal row
    # counts (part of the fingerprint) then rule out extra representative rows.
    matched = (
        member.join(rep_counts, on, "left")
        .groupBy(member["batch_id"], member["rep"], member["rows"])
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.count(rep_counts["rep_n"]).alias("matched"))
    )
    confirmed = matched.where(F.col("distinct_rows") == F.col("matched"))
    groups = confirmed.groupBy("rep", "rows").agg(
        F.array_sort(F.collect_list("batch_id")).alias("batch_ids")
    )
    return groups.where(F.size("batch_ids") >= 2).select("batch_ids", "rows")


def dedupe_rows(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct registered song with copies, batches and first batch.

    Rows are first combined per (song, batch), so the catalog join sees one
    row per song and batch rather than one per stored row.
    """
    per_batch = (
        registered_rows(stored, catalog)
        .groupBy("artist", "title", "year", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(catalog.select("batch_id", "added_at"), "batch_id")
    )
    return per_batch.groupBy("artist", "title", "year").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("batches"),
        F.min_by("batch_id", F.struct("added_at", "batch_id")).alias("first_batch_id"),
    )


def year_gaps(rows: DataFrame) -> DataFrame:
    """Per artist, the years without a song between the first and the last one, as ranges.

    Artists are compared by normal form; rows without an artist or year are skipped.
    """
    named = rows.where(F.col("year").isNotNull()).select(norm_name("artist").alias("norm_artist"), "year")
    years = named.where(F.col("norm_artist") != "").distinct()
    following = F.lead("year").over(Window.partitionBy("norm_artist").orderBy("year"))
    gaps = years.withColumn("following", following).where(F.col("following") > F.col("year") + 1)
    return gaps.select(
        "norm_artist",
        (F.col("year") + 1).alias("gap_start"),
        (F.col("following") - 1).alias("gap_end"),
        (F.col("following") - F.col("year") - 1).cast("long").alias("missing_years"),
    )


def batch_label(stream_id: Column | str, batch_no: Column | str) -> Column:
    """A micro-batch's label: ``<stream_id>-<batch_no>``.

    Unique per (stream, batch number) and the same on every replay, it names
    both the batch's directory and its partition.
    """
    s = F.col(stream_id) if isinstance(stream_id, str) else stream_id
    n = F.col(batch_no) if isinstance(batch_no, str) else batch_no
    return F.concat(s, F.lit("-"), n.cast("string"))


def batch_labels(commits: DataFrame) -> DataFrame:
    """One label per (stream_id, batch_no) of a commit log; replays collapse."""
    pairs = commits.select("stream_id", "batch_no").distinct()
    return pairs.withColumn("batch_id", batch_label("stream_id", "batch_no"))
