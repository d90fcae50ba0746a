"""Operators over topic messages: delivery checks, lateness and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefeed.config import HEADER_FIELDS
from tunefeed.functions import decode_utf8
from tunefeed.operators.ranking import prior_max_in_key
from tunefeed.operators.records import line_pieces

# The columns that identify one message's content within a partition.
COPY_KEY = ("kafka_partition", "msg_key", "value")


def undecodable(topic: DataFrame) -> DataFrame:
    """Messages with no usable text, and why: null, empty or invalid UTF-8."""
    text = F.col("value").cast("string")
    problem = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.length("value") == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
    )
    return topic.select("kafka_partition", "msg_offset", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def lines_per_message(topic: DataFrame) -> DataFrame:
    """Number of non-empty lines of every message (0 for null or empty values)."""
    n = F.coalesce(F.size(line_pieces(decode_utf8("value"))), F.lit(0))
    return topic.select("kafka_partition", "msg_offset", n.cast("int").alias("lines"))


def block_size_histogram(topic: DataFrame) -> DataFrame:
    """Messages per count of non-empty lines."""
    return lines_per_message(topic).groupBy("lines").agg(F.count(F.lit(1)).alias("messages"))


def copy_groups(topic: DataFrame) -> DataFrame:
    """Groups of messages with equal partition, key and value bytes.

    Null keys and values group together. The aggregation combines map-side,
    so a value delivered very many times costs one row per task.
    """
    return topic.groupBy(*COPY_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("msg_timestamp", "msg_offset").alias("first_timestamp"),
    )


def duplicate_deliveries(topic: DataFrame) -> DataFrame:
    """Copy groups with at least two messages."""
    return (
        copy_groups(topic)
        .where(F.col("copies") >= 2)
        .select("kafka_partition", "first_offset", "last_offset", "copies")
    )


def first_deliveries(topic: DataFrame) -> DataFrame:
    """One row per copy group: its lowest offset and that message's timestamp."""
    return copy_groups(topic).select(
        "kafka_partition",
        F.col("first_offset").alias("msg_offset"),
        F.col("first_timestamp").alias("msg_timestamp"),
    )


def late_messages(topic: DataFrame) -> DataFrame:
    """Messages whose timestamp is earlier than that of an earlier offset.

    ``lateness_us`` is the gap to the largest earlier timestamp of the same
    partition, in microseconds.
    """
    scanned = prior_max_in_key(
        topic.select("kafka_partition", "msg_offset", "msg_timestamp"),
        ["kafka_partition"],
        "msg_offset",
        "msg_timestamp",
    )
    lateness = F.unix_micros("prior_max") - F.unix_micros("msg_timestamp")
    return scanned.where(F.col("msg_timestamp") < F.col("prior_max")).select(
        "kafka_partition", "msg_offset", "msg_timestamp", lateness.alias("lateness_us")
    )


def partition_load(topic: DataFrame) -> DataFrame:
    """Per partition: messages, payload bytes, null values, share and time span."""
    per_partition = topic.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0))
        .cast("long")
        .alias("payload_bytes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("msg_timestamp").alias("first_ts"),
        F.max("msg_timestamp").alias("last_ts"),
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy())
    return per_partition.select(
        "kafka_partition", "messages", "payload_bytes", "null_values",
        share.alias("share"), "first_ts", "last_ts",
    )


def latest_stream(commits: DataFrame) -> str | None:
    """The stream_id with the most recent commit (a one-row lookup)."""
    row = commits.orderBy(F.col("committed_at").desc(), F.col("stream_id").desc()).select(
        "stream_id"
    ).first()
    return None if row is None else row[0]


def committed_offsets(commits: DataFrame, stream_id: str | None) -> DataFrame:
    """Per partition, the largest end offset the stream committed, or any stream if None.

    A replayed batch repeats its rows with a later time; the maximum ignores
    the repetition.
    """
    return (
        (commits if stream_id is None else commits.where(F.col("stream_id") == stream_id))
        .groupBy("kafka_partition")
        .agg(F.max("end_offset").alias("committed"))
    )


def partition_extents(topic: DataFrame) -> DataFrame:
    """Per partition, the first offset and the offset after the last one."""
    return topic.groupBy("kafka_partition").agg(
        F.min("msg_offset").alias("log_start"),
        (F.max("msg_offset") + 1).alias("log_end"),
    )


def topic_lag(topic: DataFrame, commits: DataFrame, stream_id: str) -> DataFrame:
    """Per partition: log start and end, committed offset and the lag behind it."""
    joined = partition_extents(topic).join(committed_offsets(commits, stream_id), "kafka_partition", "left")
    lag = F.col("log_end") - F.coalesce(F.col("committed"), F.col("log_start"))
    return joined.select("kafka_partition", "log_start", "log_end", "committed", lag.alias("lag"))


def resume_offsets(topic: DataFrame, commits: DataFrame, stream_id: str | None) -> DataFrame:
    """Per partition, the offset a restarted stream resumes at.

    The largest committed end offset, or the partition's first offset when
    the stream never committed there.
    """
    joined = partition_extents(topic).join(committed_offsets(commits, stream_id), "kafka_partition", "left")
    return joined.select(
        "kafka_partition", F.coalesce("committed", "log_start").alias("resume_offset")
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines that repeat the CSV header (case and outer spaces ignored)."""
    cond = F.lit(True)
    for field, name in zip(("theme", "title", "artist", "year"), HEADER_FIELDS):
        cond = cond & (F.upper(F.trim(F.col(field))) == name)
    return lines.where(F.coalesce(cond, F.lit(False)))


def messages_in_ranges(topic: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every row of ``ranges`` with each message whose offset it covers.

    ``ranges`` covers [start_offset, end_offset) of one partition per row. Offsets
    are cut into buckets at least as wide as the range, by powers of two, so a
    range lies in two buckets at most, however long it is. A message looks into
    one bucket for every width in use.
    """
    bits = F.length(F.bin(F.col("end_offset") - F.col("start_offset") - 1)).alias("bits")
    sized = ranges.where(F.col("end_offset") > F.col("start_offset")).select("*", bits)
    widths = [row["bits"] for row in sized.select("bits").distinct().collect()]
    buckets = F.expr("explode(sequence(shiftright(start_offset, bits), shiftright(end_offset - 1, bits)))")
    places = topic.withColumn("bits", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
    places = places.withColumn("bucket", F.expr("shiftright(msg_offset, bits)"))
    joined = sized.withColumn("bucket", buckets).join(places, ["kafka_partition", "bits", "bucket"])
    covered = (F.col("msg_offset") >= F.col("start_offset")) & (F.col("msg_offset") < F.col("end_offset"))
    return joined.where(covered).drop("bits", "bucket")


def batch_commit_latency(topic: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed micro-batch: messages it covered, the oldest broker
    timestamp among them, the commit time and the delay in seconds.

    Each commit row covers [start_offset, end_offset) of one partition. A
    replayed batch repeats its ranges with a later commit time; ranges are taken
    once and the latest commit counts.
    """
    ranges = commits.groupBy("stream_id", "batch_no", "kafka_partition", "start_offset", "end_offset").agg(
        F.max("committed_at").alias("committed_at")
    )
    stamped = messages_in_ranges(
        topic.select("kafka_partition", "msg_offset", "msg_timestamp"), ranges.drop("committed_at")
    )
    per_batch = stamped.groupBy("stream_id", "batch_no").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_timestamp").alias("oldest_ts")
    )
    committed = ranges.groupBy("stream_id", "batch_no").agg(F.max("committed_at").alias("committed_at"))
    joined = committed.join(per_batch, ["stream_id", "batch_no"], "left")
    delay = (F.unix_micros("committed_at") - F.unix_micros("oldest_ts")) / 1_000_000
    return joined.select(
        "stream_id", "batch_no",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        "oldest_ts", "committed_at", delay.alias("latency_s"),
    )
