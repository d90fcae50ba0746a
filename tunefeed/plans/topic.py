"""Jobs over the topic as the consumer receives it (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR
from tunefeed.functions import csv_structure, parse_csv
from tunefeed.operators import messages as M
from tunefeed.operators import records as R
from tunefeed.sources.tables import read_table


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def decoded_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message's value as text, bad bytes replaced by U+FFFD."""
    return R.decode_payload(topic_messages(spark, root)).select("kafka_partition", "msg_offset", "text")


def topic_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty line of every message."""
    decoded = R.decode_payload(topic_messages(spark, root))
    return R.explode_lines(decoded)


def parsed_topic_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line parsed into the five song fields."""
    return R.parse_lines(topic_lines(spark, root))


def bound_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic lines parsed into five positional fields, then named by position."""
    positional = "_1 STRING, _2 STRING, _3 STRING, _4 STRING, _5 STRING"
    lines = topic_lines(spark, root)
    parsed = lines.select(
        F.inline(F.array(parse_csv(F.col("line"), positional))), "kafka_partition", "msg_offset", "line_index"
    )
    return R.bind_song_columns(parsed)


def quarantined_lines(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Lines that fail validation, with the raw line and the first reason."""
    parsed = R.parse_lines(topic_lines(spark, root), keep_line=True)
    return R.mark_rejection(parsed, min_year, max_year).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "msg_offset", "line_index", "line", "reason"
    )


def repeated_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat the CSV header, wherever they sit in a block."""
    return M.header_lines(parsed_topic_lines(spark, root)).select(
        "kafka_partition", "msg_offset", "line_index"
    )


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without exactly five fields, or with a quote that never closes."""
    lines = topic_lines(spark, root)
    checked = lines.select("*", F.inline(F.array(csv_structure("line"))))
    return checked.where((F.col("field_count") != 5) | F.col("unclosed_quote")).select(
        "kafka_partition", "msg_offset", "line_index", "line", "field_count", "unclosed_quote"
    )


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose value is null, empty, or not well-formed UTF-8."""
    return M.undecodable(topic_messages(spark, root))


def block_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Messages per number of non-empty lines they carry."""
    return M.block_size_histogram(topic_messages(spark, root))


def duplicate_message_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once: same partition, key and value."""
    return M.duplicate_deliveries(topic_messages(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages stamped earlier than a message before them in their partition."""
    return M.late_messages(topic_messages(spark, root))


def partition_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per partition load and skew: messages, bytes, nulls, share, time span."""
    return M.partition_load(topic_messages(spark, root))


def topic_lag_by_partition(spark: SparkSession, root: str, stream_id: str | None = None) -> DataFrame:
    """Per partition, messages a consumer has not yet processed.

    Without ``stream_id``, the consumer with the most recent commit.
    """
    commits = read_table(spark, root, "offset_commits")
    sid = stream_id or M.latest_stream(commits)
    return M.topic_lag(topic_messages(spark, root), commits, sid)


def rejection_reasons_by_partition(
    spark: SparkSession, root: str, min_year: int = MIN_YEAR, max_year: int | None = None
) -> DataFrame:
    """Per topic partition and validation outcome, the lines and their share.

    ``outcome`` is ``valid`` or the first reason a line fails; ``share`` is
    the outcome's lines divided by all lines of the partition. A partition
    whose producer starts sending bad data shows up as a rising share.
    """
    parsed = R.parse_lines(topic_lines(spark, root))
    outcomes = R.mark_rejection(parsed, min_year, max_year).select(
        "kafka_partition", F.coalesce("reason", F.lit("valid")).alias("outcome")
    )
    counts = outcomes.groupBy("kafka_partition", "outcome").agg(F.count(F.lit(1)).alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("kafka_partition"))
    return counts.withColumn("share", share)


def batch_commit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per committed consumer batch: messages covered, oldest broker time,
    commit time and the delay between them, to watch consumer lag in time."""
    return M.batch_commit_latency(topic_messages(spark, root), read_table(spark, root, "offset_commits"))
