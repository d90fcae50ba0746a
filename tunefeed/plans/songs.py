"""Jobs over the records of the CSV objects (``song_rows``).

Validity everywhere is the feed's rule: title and artist not null, and the
year's ASCII digits, concatenated, forming an integer from ``min_year`` to
``max_year`` (default: the current year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR
from tunefeed.functions import (
    clean_year,
    decade_of,
    norm_name,
    norm_theme,
    track_link,
    year_shape,
    year_value,
)
from tunefeed.functions.years import current_year
from tunefeed.operators import records as R
from tunefeed.operators.ranking import top_k_with_ties
from tunefeed.sources.tables import read_table


def song_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_rows")


def valid_song_rows(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records with ``year_clean`` (digit string) and ``year_int``."""
    return R.valid_records(song_rows(spark, root), min_year, max_year)


def _with_artist_form(df: DataFrame) -> DataFrame:
    """Add ``norm_artist`` and drop rows whose artist normalizes to empty."""
    return df.withColumn("norm_artist", norm_name("artist")).where(F.col("norm_artist") != "")


# ---------------------------------------------------------------- record steps


def cleaned_years(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned year of every record."""
    return song_rows(spark, root).select(
        "object_id", "line_no", F.col("year").alias("year_raw"), clean_year("year").alias("year_clean")
    )


def records_with_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records whose title and artist are both present (blank counts as present)."""
    return R.filter_required_fields(song_rows(spark, root)).select(
        "object_id", "line_no", "title", "artist"
    )


def records_in_year_range(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Records whose cleaned year is within range, with its integer value."""
    return R.filter_year_range(song_rows(spark, root), min_year, max_year).select(
        "object_id", "line_no", "year"
    )


def record_validity(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Every record with a never-null validity flag."""
    return R.mark_valid(song_rows(spark, root), min_year, max_year).select(
        "object_id", "line_no", "is_valid"
    )


def tsv_lines(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records as ``artist<TAB>title<TAB>year`` lines, leading zeros kept."""
    return R.format_tsv(valid_song_rows(spark, root, min_year, max_year), keep=("object_id", "line_no"))


def valid_records_for_table(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records shaped for the song table, with their source coordinates."""
    return R.song_rows_for_table(
        valid_song_rows(spark, root, min_year, max_year), keep=("object_id", "line_no")
    )


# ------------------------------------------------------------- quality reports


def rejection_reason_counts(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Records per validation outcome: ``valid`` or the first failed check."""
    outcomes = R.mark_rejection(song_rows(spark, root), min_year, max_year).select(
        F.coalesce("reason", F.lit("valid")).alias("outcome")
    )
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("share", F.col("records") / total)


def year_cleaning_profile(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Records per year shape (digits shown as 9) and how many fall in range."""
    hi = current_year() if max_year is None else max_year
    rows = song_rows(spark, root).select(
        year_shape("year").alias("shape"),
        F.coalesce(year_value(clean_year("year")).between(min_year, hi), F.lit(False)).alias("ok"),
    )
    return rows.groupBy("shape").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ok"), 1)).alias("in_range"),
    )


def invalid_rows_per_object(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Per object: records, invalid records and their share, with the object key."""
    flagged = R.mark_valid(song_rows(spark, root), min_year, max_year)
    per_object = flagged.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid"),
    )
    listing = read_table(spark, root, "source_objects").select("object_id", "object_key")
    return per_object.join(listing, "object_id", "left").select(
        "object_id",
        "object_key",
        "records",
        "invalid",
        (F.col("invalid") / F.col("records")).alias("invalid_share"),
    )


def duplicate_song_records(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid songs (exact artist, title, year) with two or more records."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    return (
        valid.groupBy("artist", "title", F.col("year_int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("object_id").alias("objects"),
        )
        .where(F.col("copies") >= 2)
    )


def normalize_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Artist spellings grouped by normal form, with a display spelling.

    The display spelling is the raw spelling with the most records, ties
    going to the smallest by code point. Two aggregations: per (form,
    spelling), then per form; the hot artist collapses in the first one's
    map-side combine.
    """
    rows = _with_artist_form(song_rows(spark, root).where(F.col("artist").isNotNull()))
    per_spelling = rows.groupBy("norm_artist", "artist").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("norm_artist").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("records"),
        F.min_by("artist", F.struct(-F.col("n"), F.col("artist"))).alias("display"),
    )


# ------------------------------------------------------------------ analytics


def valid_songs_per_year(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records per integer year, all years, ascending."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    return (
        valid.groupBy(F.col("year_int").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("year")
    )


def running_total_by_year(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records per year and the running total up to each year.

    The running sum is a window over the per-year aggregate, at most
    max_year - min_year + 1 rows, so one ordered partition is enough.
    """
    per_year = valid_songs_per_year(spark, root, min_year, max_year)
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("running_total", F.sum("count").over(w))


def songs_per_decade(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records and distinct (artist, title) songs per decade."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    return valid.groupBy(decade_of("year_int").alias("decade")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("artist", "title").alias("songs"),
    )


def distinct_songs_per_year(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records, distinct songs and repeats per year."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    per_year = valid.groupBy(F.col("year_int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("artist", "title").alias("songs"),
    )
    return per_year.withColumn("repeats", F.col("records") - F.col("songs"))


def songs_per_theme_and_decade(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Valid records per normalized theme and decade, with the theme's share."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    counts = valid.groupBy(
        norm_theme("theme").alias("theme"), decade_of("year_int").alias("decade")
    ).agg(F.count(F.lit(1)).alias("records"))
    decade_total = F.sum("records").over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("records") / decade_total)


def top_artists_by_song_count(
    spark: SparkSession, root: str, k: int = 10, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """The k artists (by normal form) with the most valid records, ties kept."""
    valid = _with_artist_form(valid_song_rows(spark, root, min_year, max_year))
    per_artist = valid.groupBy("norm_artist").agg(F.count(F.lit(1)).alias("records"))
    return top_k_with_ties(per_artist, [], "records", k).select("rank", "norm_artist", "records")


def top_artists_per_decade(
    spark: SparkSession, root: str, k: int = 3, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Per decade, the k artists with the most valid records, ties kept."""
    valid = _with_artist_form(valid_song_rows(spark, root, min_year, max_year))
    per_artist = valid.groupBy(decade_of("year_int").alias("decade"), "norm_artist").agg(
        F.count(F.lit(1)).alias("records")
    )
    return top_k_with_ties(per_artist, ["decade"], "records", k).select(
        "decade", "rank", "norm_artist", "records"
    )


def artist_active_span(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Per artist: first and last year, span, valid records and distinct titles."""
    valid = _with_artist_form(valid_song_rows(spark, root, min_year, max_year))
    spans = valid.groupBy("norm_artist").agg(
        F.min("year_int").alias("first_year"),
        F.max("year_int").alias("last_year"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("title").alias("titles"),
    )
    return spans.select(
        "norm_artist",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year")).alias("span_years"),
        "records",
        "titles",
    )


def track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Link form and track id of every record that has a URL."""
    rows = song_rows(spark, root).where(F.col("spotify_url").isNotNull())
    return rows.select("object_id", "line_no", F.inline(F.array(track_link("spotify_url"))))


def url_coverage_by_theme(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Per normalized theme: valid records, those with a usable track link, share."""
    valid = valid_song_rows(spark, root, min_year, max_year)
    linked = track_link("spotify_url").getField("track_id").isNotNull()
    per_theme = valid.groupBy(norm_theme("theme").alias("theme")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(linked, 1)).alias("linked"),
    )
    return per_theme.withColumn("share", F.col("linked") / F.col("records"))
