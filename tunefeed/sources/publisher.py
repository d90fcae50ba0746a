"""The publisher: CSV objects -> blocks of CSV lines -> one message per block.

Each block is keyed by its object's key, so all blocks of an object land in
one partition, in block order. Every published object is appended to the
publish log with its etag, which lets a restarted publisher skip objects
that have not changed.

Before anything is sent, the objects are noted as started, under the id of the
run, which every message carries too. Objects that were started but never logged
belong to a publisher that stopped half-way. Their blocks are looked up in the
topic, and only the missing ones are sent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import BLOCK_RECORDS, DEFAULT_TOPIC
from tunefeed.operators.blocks import block_texts, count_blocks, list_blocks
from tunefeed.operators.ranking import position_in_key
from tunefeed.sources import topic as T
from tunefeed.sources.storage import path_exists

# Ids of up to this many objects (under 1 MB) are sent to every task that reads records.
FEW_OBJECTS = 100_000

PUBLISH_LOG_SCHEMA = "object_id BIGINT, etag STRING, published_at TIMESTAMP, run STRING"
STARTED_SCHEMA = "object_id BIGINT, etag STRING, started_at TIMESTAMP, run STRING"


def _header(name: str, value) -> F.Column:
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def _header_of(name: str) -> F.Column:
    """A header's value as text; null where a message lacks it."""
    return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")


def block_messages(
    objects: DataFrame, records: DataFrame, n: int = BLOCK_RECORDS, blocks: DataFrame | None = None
) -> DataFrame:
    """Messages for the records of ``objects``: key, CSV block text, headers.

    ``objects`` has object_id, object_key and run; ``records`` has object_id,
    line_no and the five fields. Headers carry object_id, block_no and run, so a
    reader can tell blocks apart without parsing them.

    ``blocks`` (see ``list_blocks``) limits the messages to some of the blocks;
    its further columns are kept.
    """
    if blocks is None:
        blocks = list_blocks(count_blocks(objects.select("object_id", "object_key", "run"), records, n))
    ids = objects.select("object_id")
    few = ids.limit(FEW_OBJECTS + 1).count() <= FEW_OBJECTS
    if few:  # other objects' records drop out before any shuffle
        records = records.join(F.broadcast(ids), "object_id", "left_semi")
    further = [c for c in blocks.columns if c not in ("object_id", "object_key", "etag", "run", "block_no")]
    # Every listed block has a text. A left join lets Spark skip the texts where only the list is used.
    texts = block_texts(records, n, None if few else ids)
    return blocks.join(texts, ["object_id", "block_no"], "left").select(
        "object_id",
        "block_no",
        "line_count",
        F.col("object_key").alias("msg_key"),
        "value",
        F.array(*[_header(name, F.col(name)) for name in ("object_id", "block_no", "run")]).alias("headers"),
        *further,
    )


class BlockPublisher:
    """Publishes objects' records as blocks to a file topic or to Kafka."""

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        topic_path: str | None = None,
        brokers: str | None = None,
        topic: str = DEFAULT_TOPIC,
        partitions: int = 8,
        block_records: int = BLOCK_RECORDS,
    ):
        if (topic_path is None) == (brokers is None):
            raise ValueError("give exactly one of topic_path (file topic) or brokers (Kafka)")
        self.spark = spark
        self.log_path = log_path
        self.topic_path = topic_path
        self.brokers = brokers
        self.topic = topic
        self.partitions = partitions
        self.block_records = block_records

    def publish(self, objects: DataFrame, records: DataFrame) -> None:
        """Send the blocks of ``objects`` (object_id, object_key, etag), then
        append those objects to the publish log.

        Blocks that an interrupted run already sent are not sent again.
        """
        interrupted = self.interrupted_objects()
        resumed = not interrupted.isEmpty()
        # A fresh run id unless the object has one from the run that stopped.
        objects = objects.join(interrupted.select("object_id", "etag", "run"), ["object_id", "etag"], "left")
        new = F.col("run").isNull()
        fresh = uuid.uuid4().hex
        objects.where(new).select(
            "object_id", "etag", F.current_timestamp().alias("started_at"), F.lit(fresh).alias("run")
        ).write.mode("append").parquet(self.started_path)
        objects = objects.withColumn("run", F.coalesce("run", F.lit(fresh)))
        counted = count_blocks(objects, records, self.block_records)
        blocks, seq = list_blocks(counted), "block_no"
        if resumed:
            sent = self.sent_blocks(interrupted)
            blocks = position_in_key(blocks.join(sent, ["object_id", "block_no"], "left_anti"), ["object_id"], "block_no", out="seq")
            blocks, seq = blocks.withColumn("seq", F.col("seq") - 1), "seq"
        if self.topic_path is not None:  # offsets are worked out before the blocks get their text
            if resumed:
                sizes = blocks.groupBy("object_key", "object_id").agg(F.count(F.lit(1)).alias("blocks"))
                blocks = blocks.join(self.first_offsets(sizes), ["object_key", "object_id"])
            else:
                blocks = list_blocks(counted.join(self.first_offsets(counted), ["object_key", "object_id"]))
            messages = block_messages(objects, records, self.block_records, blocks)
            T.write_file_topic(self.spark, messages, self.topic_path, self.partitions, self.topic, seq, "key_start")
        else:
            T.write_kafka(block_messages(objects, records, self.block_records, blocks), self.brokers, self.topic, seq)
        self.log_objects(objects)

    def first_offsets(self, counted: DataFrame) -> DataFrame:
        """``key_start`` of each object, from its number of blocks: object_key, object_id, blocks."""
        sizes = counted.select(F.col("object_key").alias("msg_key"), "object_id", F.col("blocks").alias("messages"))
        return T.key_starts(sizes, self.partitions).withColumnRenamed("msg_key", "object_key")

    @property
    def started_path(self) -> str:
        return f"{self.log_path}_started"

    def log_objects(self, objects: DataFrame) -> None:
        """Note that all blocks of ``objects`` (object_id, etag, run) are on the topic."""
        log = objects.select("object_id", "etag", F.current_timestamp().alias("published_at"), "run")
        log.write.mode("append").parquet(self.log_path)

    def interrupted_objects(self) -> DataFrame:
        """Objects that a run started to send but never logged: object_id, etag, started_at, run."""
        if not path_exists(self.spark, self.started_path):
            return self.spark.createDataFrame([], STARTED_SCHEMA)
        started = self.spark.read.schema(STARTED_SCHEMA).parquet(self.started_path)
        latest = started.groupBy("object_id", "etag").agg(F.max(F.struct("started_at", "run")).alias("last"))
        latest = latest.select("object_id", "etag", "last.*")
        if not path_exists(self.spark, self.log_path):
            return latest
        return latest.join(self.read_log().select("object_id", "run"), ["object_id", "run"], "left_anti").select(*started.columns)

    def sent_blocks(self, interrupted: DataFrame) -> DataFrame:
        """Blocks of interrupted objects that the topic already holds: object_id, block_no."""
        if self.topic_path is None:
            since = interrupted.agg(F.min("started_at")).first()[0]
            messages = T.read_kafka(self.spark, self.brokers, self.topic, since)
        elif path_exists(self.spark, self.topic_path):
            messages = T.read_file_topic(self.spark, self.topic_path, self.topic)
        else:
            return self.spark.createDataFrame([], "object_id BIGINT, block_no INT")
        found = messages.select(
            _header_of("object_id").cast("long").alias("object_id"), _header_of("block_no").cast("int").alias("block_no"), _header_of("run").alias("run")
        )
        return found.join(interrupted.select("object_id", "run"), ["object_id", "run"], "left_semi").select("object_id", "block_no")

    def read_log(self) -> DataFrame:
        return self.spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(self.log_path)

    def read_back(self) -> DataFrame:
        """The file topic's messages with object_id and block_no from their headers."""
        return T.read_file_topic(self.spark, self.topic_path, self.topic).select(
            "kafka_partition",
            "msg_offset",
            F.col("msg_key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            _header_of("object_id").cast("long").alias("object_id"),
            _header_of("block_no").cast("int").alias("block_no"),
        )
