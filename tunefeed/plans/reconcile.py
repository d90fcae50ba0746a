"""Jobs that compare, merge and repair song records across uploads, files and
the song table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefeed.config import CSV_FIELDS, MIN_YEAR
from tunefeed.functions import norm_name, track_link
from tunefeed.functions.text import tsv_safe
from tunefeed.operators import records as R
from tunefeed.plans.songs import song_rows, valid_song_rows
from tunefeed.plans.table import catalog_partitions, stored_rows
from tunefeed.session import unique_name, work_dir
from tunefeed.sources.file_songs import FileSongs
from tunefeed.sources.objects import csv_objects, is_csv_key
from tunefeed.sources.song_table import SongTable
from tunefeed.sources.tables import read_table


def _with_song(records: DataFrame) -> DataFrame:
    """Add the normal forms that make up a song; records with an empty form drop out."""
    named = records.withColumn("norm_artist", norm_name("artist")).withColumn("norm_title", norm_name("title"))
    return named.where((F.col("norm_artist") != "") & (F.col("norm_title") != ""))


def song_master(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """One master record per song: its most frequent spelling, theme, year and track id.

    Values are counted before they are compared, so a song with very many
    records is only a few counters when its values meet. Ties go to the
    smallest value.
    """
    song = ["norm_artist", "norm_title"]
    records = _with_song(valid_song_rows(spark, root, MIN_YEAR, max_year))
    theme = norm_name("theme")
    values = {
        "artist": F.col("artist"),
        "title": F.col("title"),
        "theme": F.when(theme != "", theme),
        "year": F.lpad(F.col("year_int").cast("string"), 10, "0"),
        "track_id": track_link("spotify_url")["track_id"],
    }
    fields = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in values.items()])
    counts = records.select(*song, F.inline(fields)).groupBy(*song, "field", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("rank"), "value")))
    per_field = counts.groupBy(*song, "field").agg(best["value"].alias("value"), F.sum("n").alias("records"))

    def of(name: str) -> Column:
        return F.max(F.when(F.col("field") == name, F.col("value")))

    return per_field.groupBy(*song).agg(
        of("artist").alias("artist"),
        of("title").alias("title"),
        of("theme").alias("theme"),
        of("year").cast("int").alias("year"),
        of("track_id").alias("track_id"),
        F.max("records").alias("records"),
    )


def recovered_records(
    spark: SparkSession, root: str, max_year: int | None = None, table: SongTable | None = None
) -> DataFrame:
    """Records rejected only for their year, with the year most valid records of their song have.

    They are stored as a new batch of ``table`` (a fresh one by default).
    ``votes`` is the number of valid records with that year; ties go to the
    earliest year.
    """
    song = ["norm_artist", "norm_title"]
    votes = (
        _with_song(valid_song_rows(spark, root, MIN_YEAR, max_year))
        .groupBy(*song, F.col("year_int").alias("year"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    chosen = votes.groupBy(*song).agg(F.min(F.struct((-F.col("votes")).alias("rank"), "year")).alias("best"))
    named = R.filter_required_fields(song_rows(spark, root))
    rejected = _with_song(R.mark_valid(named, MIN_YEAR, max_year).where(~F.col("is_valid")))
    found = rejected.join(chosen, song).select(
        "object_id", "line_no", "artist", "title", F.col("best.year").alias("year"), (-F.col("best.rank")).alias("votes")
    )
    target = table or SongTable(spark, unique_name("song_table"), f"{work_dir(spark, 'recovered')}/song_table")
    target.create()
    target.write_batch(found.withColumn("year", F.col("year").cast("string")).select(R.tsv_line(year="year").alias("line")), "recovered")
    target.add_batch("recovered")
    return found.select("object_id", "line_no", "year", "votes")


def files_against_table(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Songs that the CSV objects hold more or less often than the registered table does."""
    song = ["artist", "title", "year"]
    keys = csv_objects(read_table(spark, root, "source_objects")).select("object_id")
    files = valid_song_rows(spark, root, MIN_YEAR, max_year).join(keys, "object_id", "left_semi").select(
        tsv_safe("artist").alias("artist"), tsv_safe("title").alias("title"), F.col("year_int").alias("year"), F.lit(1).alias("in_files")
    )
    table = stored_rows(spark, root).join(catalog_partitions(spark, root).select("batch_id"), "batch_id", "left_semi")
    both = files.unionByName(table.select(*song, F.lit(0).alias("in_files")))
    counts = both.groupBy(*song).agg(
        F.sum("in_files").alias("file_records"), F.sum(1 - F.col("in_files")).alias("table_rows")
    )
    return counts.where(F.col("file_records") != F.col("table_rows"))


def version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV key with several uploads, records added, removed and changed
    between the published version and the latest one.

    Equal records cancel out one for one; of the rest, records of the same
    artist and title count as changed.
    """
    newest = F.max(F.struct("uploaded_at", "version_id"))
    published = F.max(F.when(F.col("published_at").isNotNull(), F.struct("published_at", "version_id")))
    keys = (
        read_table(spark, root, "object_versions")
        .where(is_csv_key())
        .groupBy("bucket", "object_key")
        .agg(F.count(F.lit(1)).alias("versions"), published["version_id"].alias("published_id"), newest["version_id"].alias("latest_id"))
        .where((F.col("versions") > 1) & F.col("published_id").isNotNull())
        .drop("versions")
    )
    sides = keys.select(
        "bucket",
        "object_key",
        F.inline(F.array(
            F.struct(F.col("published_id").alias("version_id"), F.lit(-1).alias("side")),
            F.struct(F.col("latest_id").alias("version_id"), F.lit(1).alias("side")),
        )),
    )
    file = ["bucket", "object_key"]
    surplus = (
        read_table(spark, root, "version_rows")
        .join(sides, "version_id")
        .groupBy(*file, *CSV_FIELDS)
        .agg(F.sum("side").alias("more"))
    )
    per_song = surplus.groupBy(*file, "artist", "title").agg(
        F.sum(F.greatest("more", F.lit(0))).alias("new"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("old")
    )
    changed = F.least("new", "old")
    drift = per_song.groupBy(*file).agg(
        F.sum(F.col("new") - changed).alias("added"), F.sum(F.col("old") - changed).alias("removed"), F.sum(changed).alias("changed")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed")]
    return keys.join(drift, file, "left").select(*file, "published_id", "latest_id", *counts)


def rejections_by_day(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Per UTC day of broker time and reason, the rejected lines and their share of the day's lines."""
    messages = R.decode_payload(read_table(spark, root, "topic_messages"))
    marked = R.mark_rejection(R.parse_lines(R.explode_lines(messages, keep=("msg_timestamp",))), MIN_YEAR, max_year)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_timestamp") / 86400).cast("int")).alias("day")
    counts = marked.groupBy(day, "reason").agg(F.count(F.lit(1)).alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("day"))
    return counts.withColumn("share", share).where(F.col("reason").isNotNull())


def reupload_corrections(
    spark: SparkSession, root: str, max_year: int | None = None, songs: FileSongs | None = None
) -> DataFrame:
    """Songs to add or retract so that only each file's latest upload counts.

    ``songs`` holds what is stored so far (a fresh store by default). Files it does
    not know yet enter with the version that was published last; then all files
    move to their latest version. A second run on the same store changes nothing.
    """
    songs = songs or FileSongs(spark, f"{work_dir(spark, 'corrections')}/file_songs")
    uploads, rows = read_table(spark, root, "object_versions").where(is_csv_key()), read_table(spark, root, "version_rows")
    per_file = uploads.groupBy("bucket", "object_key").agg(
        F.max_by("version_id", F.struct("uploaded_at", "version_id")).alias("latest"),
        F.max(F.when(F.col("published_at").isNotNull(), F.struct("published_at", "version_id")))["version_id"].alias("published"),
    )
    file = ["bucket", "object_key"]
    published = per_file.where(F.col("published").isNotNull()).select(*file, F.col("published").alias("version_id"))
    songs.move_to(published.join(songs.versions().select(*file), file, "left_anti"), rows, max_year)
    return songs.move_to(per_file.select(*file, F.col("latest").alias("version_id")), rows, max_year)
