"""Streaming aggregates over the topic: songs per year without rescanning the
table, and hourly message and line counts by broker time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR, REPORT_CUTOFF
from tunefeed.functions import decode_utf8, is_valid_record, parse_csv
from tunefeed.functions.years import clean_year, current_year, year_value
from tunefeed.operators.records import line_pieces, topic_records


def year_counts_before(topic: DataFrame, min_year: int = MIN_YEAR, max_year: int | None = None,
                       cutoff: int = REPORT_CUTOFF) -> DataFrame:
    """Running count of valid records per year below ``cutoff``, over the topic.

    Run it in complete or update output mode. Its state holds one row per
    year -- at most ``cutoff - min_year`` rows however long the stream runs.
    Redeliveries count again, and records from before the stream are not
    seen.
    """
    hi = current_year() if max_year is None else max_year
    recs = topic_records(topic)
    valid = recs.where(is_valid_record("title", "artist", "year", min_year, hi))
    years = valid.select(year_value(clean_year("year")).alias("year")).where(F.col("year") < cutoff)
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def line_validity_counts(value: Column | str, min_year: int = MIN_YEAR, max_year: int | None = None) -> tuple[Column, Column]:
    """(valid_lines, invalid_lines) of one message, without exploding it.

    The block's lines are parsed inside the row with higher-order functions,
    so a message stays one row and its counts stay with its timestamp.
    """
    hi = current_year() if max_year is None else max_year
    pieces = line_pieces(decode_utf8(value))
    parsed = F.transform(pieces, lambda line: parse_csv(line))
    valid = F.size(F.filter(parsed, lambda p: is_valid_record(p["title"], p["artist"], p["year"], min_year, hi)))
    total = F.coalesce(F.size(pieces), F.lit(0))
    valid = F.coalesce(valid, F.lit(0))
    return valid, total - valid


def hourly_counts(topic: DataFrame, min_year: int = MIN_YEAR, max_year: int | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Per one-hour window of broker time: messages, valid and invalid lines.

    Without ``watermark`` every window stays open, so a late message still
    counts in its own window (run in update mode). With ``watermark`` (for
    example ``"2 hours"``) a window is emitted once, in append mode, after
    the watermark passes its end, and messages that arrive later than that
    are dropped.
    """
    valid, invalid = line_validity_counts("value", min_year, max_year)
    msgs = topic.select("msg_timestamp", valid.alias("valid"), invalid.alias("invalid"))
    if watermark:
        msgs = msgs.withWatermark("msg_timestamp", watermark)
    return msgs.groupBy(F.window("msg_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("valid").cast("long").alias("valid_lines"),
        F.sum("invalid").cast("long").alias("invalid_lines"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        "valid_lines",
        "invalid_lines",
    )
