"""Topics: Kafka, or a file topic -- a folder of Parquet files holding
messages with Kafka's columns -- for offline runs and tests.

Both give the consumer the same DataFrame: topic, kafka_partition,
msg_offset, msg_timestamp, msg_key, value (and headers when present).
The Kafka connector must be on the class path to use the Kafka side; the
option building below does not need it.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefeed.config import DEFAULT_TOPIC, TOPIC_SCHEMA

# Message headers carried next to key and value, as Kafka stores them.
HEADERS_TYPE = "ARRAY<STRUCT<key: STRING, value: BINARY>>"
FILE_TOPIC_SCHEMA = f"{TOPIC_SCHEMA}, headers {HEADERS_TYPE}"


def kafka_source_options(
    brokers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str | dict | None = "earliest",
    max_offsets_per_trigger: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Reader options for ``readStream.format("kafka")``.

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition map
    ``{partition: offset}``, which is turned into Kafka's JSON form.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "includeHeaders": "true"}
    if isinstance(starting_offsets, dict):
        opts["startingOffsets"] = json.dumps(
            {topic: {str(p): int(o) for p, o in sorted(starting_offsets.items())}}
        )
    elif starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra)
    return opts


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        "value",
        "headers",
    )


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC, **options) -> DataFrame:
    """Subscribe to a Kafka topic as a stream with the consumer's column names."""
    opts = kafka_source_options(brokers, topic, **options)
    return _kafka_columns(spark.readStream.format("kafka").options(**opts).load())


def read_kafka(spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC, since: datetime.datetime | None = None) -> DataFrame:
    """A Kafka topic's messages up to now, from broker time ``since`` on if given."""
    start = {"startingTimestamp": str(int(since.timestamp() * 1000))} if since else {}
    opts = kafka_source_options(brokers, topic, None if since else "earliest", **start)
    return _kafka_columns(spark.read.format("kafka").options(**opts).load())


def read_file_topic_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = DEFAULT_TOPIC,
    max_files_per_trigger: int | None = None,
    schema: str = TOPIC_SCHEMA,
) -> DataFrame:
    """A file topic (a folder of Parquet files) as a stream.

    With a checkpoint each file is read once, so a restart continues with
    the files it has not processed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def read_file_topic(spark: SparkSession, path: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """A file topic as a batch DataFrame."""
    df = spark.read.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def _partition_of_key(partitions: int) -> Column:
    return F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int").alias("kafka_partition")


def key_starts(sizes: DataFrame, partitions: int) -> DataFrame:
    """Per key (and object): ``key_start``, how many messages stand before its first one in its partition.

    ``sizes`` has msg_key, object_id if the messages have one, and messages, their number.
    """
    run = [c for c in sizes.columns if c != "messages"]
    earlier = Window.partitionBy("kafka_partition").orderBy(*run).rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.select(_partition_of_key(partitions), *run, "messages")
    return placed.select(*run, F.coalesce(F.sum("messages").over(earlier), F.lit(0)).alias("key_start"))


def assign_partitions_and_offsets(
    messages: DataFrame,
    partitions: int,
    topic: str = DEFAULT_TOPIC,
    next_offsets: DataFrame | None = None,
    seq: str = "block_no",
    start: str | None = None,
) -> DataFrame:
    """Place keyed messages in partitions and give them consecutive offsets.

    Messages with the same key go to one partition (a hash of the key), and
    within a key they take consecutive offsets in the order of ``seq``, the
    message's 0-based position within its key (a block number). Where messages
    have an ``object_id``, ``seq`` counts within the object, and objects of
    one key (uploads of the same file) follow each other. Offsets are laid out
    key by key: a prefix sum over message counts -- one row per key and object,
    not per message -- gives each its first offset, so no task has to hold a
    whole partition or a whole key. ``next_offsets``
    (kafka_partition, next_offset) continues an existing topic; new
    partitions start at 0. ``start`` names a column that holds the ``key_starts``
    already, which saves counting the messages and joining the counts to them.
    """
    placed = messages
    if start is None:
        run = ["msg_key", *(["object_id"] if "object_id" in messages.columns else [])]
        sizes = messages.groupBy(*run).agg(F.count(F.lit(1)).alias("messages"))
        starts = key_starts(sizes, partitions).withColumnRenamed("key_start", "_key_start")
        placed, start = messages.join(starts, run), "_key_start"
    placed = placed.withColumn("kafka_partition", _partition_of_key(partitions))
    if next_offsets is not None:
        # One row per partition of the topic, however large the topic is.
        placed = placed.join(F.broadcast(next_offsets), "kafka_partition", "left")
    else:
        placed = placed.withColumn("next_offset", F.lit(None).cast("long"))
    offset = F.coalesce("next_offset", F.lit(0)) + F.col(start) + F.col(seq)
    return placed.select(
        F.lit(topic).alias("topic"),
        "kafka_partition",
        offset.cast("long").alias("msg_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        *[c for c in messages.columns],
    )


def write_file_topic(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    partitions: int = 8,
    topic: str = DEFAULT_TOPIC,
    seq: str = "block_no",
    start: str | None = None,
) -> None:
    """Append keyed messages (msg_key, value, headers, ...) to a file topic.

    Offsets continue after the messages already in the topic. One publisher
    at a time may append to a file topic.
    """
    from tunefeed.sources.storage import path_exists

    existing = None
    if path_exists(spark, path):
        existing = (
            spark.read.schema(FILE_TOPIC_SCHEMA).parquet(path)
            .where(F.col("topic") == topic)
            .groupBy("kafka_partition")
            .agg((F.max("msg_offset") + 1).alias("next_offset"))
        )
    placed = assign_partitions_and_offsets(messages, partitions, topic, existing, seq, start)
    out = placed.select(
        "topic", "kafka_partition", "msg_offset", "msg_timestamp",
        F.col("msg_key").cast("binary").alias("msg_key"), F.col("value").cast("binary").alias("value"),
        F.col("headers") if "headers" in messages.columns else F.lit(None).cast(HEADERS_TYPE).alias("headers"),
    )
    # Ranges of offsets, so that write tasks grow with the data and not with the partitions.
    by_offset = out.repartitionByRange("kafka_partition", "msg_offset")
    by_offset.sortWithinPartitions("kafka_partition", "msg_offset").write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC, seq: str = "block_no") -> None:
    """Send keyed messages to Kafka, each key's messages in ``seq`` order.

    Messages of one key are sent from one task, sorted, so Kafka (which
    partitions by key) stores them in that order.
    """
    cols = [F.col("msg_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    ordered = messages.repartition("msg_key").sortWithinPartitions("msg_key", seq)
    ordered.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", brokers).option(
        "topic", topic
    ).save()
