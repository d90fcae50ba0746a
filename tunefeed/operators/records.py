"""Record operators: from topic bytes to validated, formatted song lines.

Each step is a narrow transformation (no shuffle), so a micro-batch flows
from the topic scan to the table write in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.config import CSV_FIELDS, MIN_YEAR
from tunefeed.functions import (
    clean_year,
    decode_utf8,
    is_valid_record,
    parse_csv,
    rejection_reason,
    tsv_safe,
    year_value,
)
from tunefeed.functions.years import current_year


def decode_payload(df: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Decode the message value from UTF-8 bytes without failing on bad bytes."""
    return df.withColumn(out, decode_utf8(value))


def line_pieces(text: Column | str) -> Column:
    """The non-empty lines of a block, as an array.

    The text is split at every line feed, one trailing CR is removed from each
    piece, and pieces that are then empty are dropped; pieces made only of
    spaces are kept. Null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(t, "\n"), lambda p: F.regexp_replace(p, "\r\\z", ""))
    return F.filter(pieces, lambda p: p != "")


def explode_lines(
    df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("kafka_partition", "msg_offset")
) -> DataFrame:
    """One row per non-empty line of each decoded block.

    ``line_index`` is the line's position among the kept lines of its block,
    from 1. Null and empty blocks give no rows. Header lines stay ordinary lines.
    """
    exploded = df.select(
        *keep, F.posexplode(line_pieces(text)).alias("line_index", "line")
    )
    return exploded.withColumn("line_index", (F.col("line_index") + 1).cast("int"))


def parse_lines(df: DataFrame, line: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse each CSV line into theme, title, artist, year and spotify_url.

    Fields bind by position. ``inline(array(from_csv(...)))`` keeps exactly
    one parser in the optimized plan, however many fields later steps read.
    """
    others = [c for c in df.columns if c != line or keep_line]
    return df.select(*others, F.inline(F.array(parse_csv(F.col(line)))))


def bind_song_columns(df: DataFrame) -> DataFrame:
    """Name the first five columns theme, title, artist, year, spotify_url."""
    rest = df.columns[len(CSV_FIELDS):]
    return df.toDF(*CSV_FIELDS, *rest)


def clean_records(df: DataFrame, year: str = "year") -> DataFrame:
    """Replace the raw year by its cleaned digit string."""
    return df.withColumn(year, clean_year(year))


def filter_required_fields(df: DataFrame) -> DataFrame:
    """Keep records whose title and artist are both non-null."""
    return df.where(F.col("title").isNotNull() & F.col("artist").isNotNull())


def filter_year_range(
    df: DataFrame,
    min_year: int = MIN_YEAR,
    max_year: int | None = None,
    year: str = "year",
    out: str = "year",
) -> DataFrame:
    """Keep records whose cleaned year is an integer in [min_year, max_year].

    ``out`` receives the integer value.
    """
    hi = current_year() if max_year is None else max_year
    value = year_value(clean_year(year))
    return df.withColumn(out, value).where(F.col(out).between(min_year, hi))


def mark_valid(
    df: DataFrame, min_year: int = MIN_YEAR, max_year: int | None = None, out: str = "is_valid"
) -> DataFrame:
    """Add a never-null boolean telling whether the record is valid."""
    return df.withColumn(out, is_valid_record("title", "artist", "year", min_year, max_year))


def mark_rejection(
    df: DataFrame, min_year: int = MIN_YEAR, max_year: int | None = None, out: str = "reason"
) -> DataFrame:
    """Add the first reason a record fails validation, null when valid."""
    return df.withColumn(out, rejection_reason("title", "artist", "year", min_year, max_year))


def valid_records(
    df: DataFrame, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Keep valid records; add ``year_clean`` (digits) and ``year_int``."""
    return (
        df.where(is_valid_record("title", "artist", "year", min_year, max_year))
        .withColumn("year_clean", clean_year("year"))
        .withColumn("year_int", year_value(F.col("year_clean")))
    )


def tsv_line(artist: str = "artist", title: str = "title", year: str = "year_clean") -> Column:
    """artist, title and year joined by tabs; tab, CR and LF in text become spaces.

    Apply to valid records only: ``concat_ws`` skips nulls, which would shift
    the columns of an invalid one.
    """
    return F.concat_ws("\t", tsv_safe(artist), tsv_safe(title), F.col(year))


def format_tsv(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Format valid records (from ``valid_records``) as one TSV line each."""
    return df.select(*keep, tsv_line().alias("line"))


def song_rows_for_table(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records shaped like the song table: artist, title, year (int).

    Text keeps its case, white space and Unicode; only tab, CR and LF become
    spaces, as in the stored TSV line.
    """
    return df.select(
        *keep,
        tsv_safe("artist").alias("artist"),
        tsv_safe("title").alias("title"),
        F.col("year_int").alias("year"),
    )


def topic_records(topic: DataFrame) -> DataFrame:
    """Decode, split and parse a topic's messages into song records.

    Keeps kafka_partition, msg_offset and msg_timestamp, adds line_index and
    the raw line, then the five parsed fields. Works on batch and streaming
    DataFrames alike.
    """
    decoded = decode_payload(topic.select("kafka_partition", "msg_offset", "msg_timestamp", "value"))
    lines = explode_lines(decoded, keep=("kafka_partition", "msg_offset", "msg_timestamp"))
    return parse_lines(lines, keep_line=True)
