"""Jobs of the publishing side: the bucket listing, the CSV objects' records,
blocks and the topic they are published to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import BLOCK_RECORDS, CSV_FIELDS
from tunefeed.operators import blocks as B
from tunefeed.session import work_dir
from tunefeed.sources import objects as O
from tunefeed.sources.publisher import BlockPublisher
from tunefeed.sources.storage import path_exists
from tunefeed.sources.tables import read_table


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_objects")


def csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of listed CSV objects, tagged with the object key."""
    return O.records_of_csv_objects(listing(spark, root), read_table(spark, root, "song_rows"))


def listed_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV objects available for publishing, with their sizes."""
    return O.csv_objects(listing(spark, root)).select(
        "object_id", "bucket", "object_key", "size_bytes", "last_modified"
    )


def scanned_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every CSV object, raw, with the object it came from."""
    return csv_records(spark, root).select("object_id", "object_key", "line_no", *CSV_FIELDS)


def latest_object_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket and CSV key, the latest upload to use."""
    return O.latest_versions(listing(spark, root))


def record_blocks(spark: SparkSession, root: str, n: int = BLOCK_RECORDS) -> DataFrame:
    """Each object's records cut, in line order, into blocks of at most n."""
    return B.pack_record_blocks(read_table(spark, root, "song_rows"), n)


def _publisher(spark: SparkSession, job: str) -> BlockPublisher:
    base = work_dir(spark, job)
    return BlockPublisher(spark, log_path=f"{base}/publish_log", topic_path=f"{base}/topic")


def publish_song_files(spark: SparkSession, root: str, publisher: BlockPublisher | None = None) -> DataFrame:
    """Publish every CSV object's records as blocks of ten lines.

    Lists the bucket, keeps CSV objects, packs their records in line order,
    sends one message per block keyed by the object key, logs each object
    with its etag, and returns the published blocks read back from the topic.
    """
    pub = publisher or _publisher(spark, "publish-song-files")
    objects = O.csv_objects(listing(spark, root)).select("object_id", "object_key", "etag")
    pub.publish(objects, read_table(spark, root, "song_rows"))
    back = pub.read_back()
    lines = F.size(F.split("value", "\n")).cast("int")
    return back.select("object_id", "block_no", lines.alias("line_count"), "value")


def publish_blocks(spark: SparkSession, root: str, publisher: BlockPublisher | None = None) -> DataFrame:
    """Publish CSV blocks into an empty topic and read the messages back."""
    pub = publisher or _publisher(spark, "publish-blocks")
    objects = O.csv_objects(listing(spark, root)).select("object_id", "object_key", "etag")
    pub.publish(objects, read_table(spark, root, "song_rows"))
    return pub.read_back().select("msg_key", "value")


def pending_source_objects(spark: SparkSession, root: str, publisher: BlockPublisher | None = None) -> DataFrame:
    """After a publisher restart: objects never published or changed since.

    Publishes just those objects and appends them to the publish log, then
    returns them. The returned rows are computed before publishing and
    stored, so the answer does not change once the log has grown.
    """
    pub = publisher or _publisher(spark, "pending-objects")
    pending = O.pending_objects(listing(spark, root), read_table(spark, root, "published_objects"))
    base = pub.log_path.rsplit("/", 1)[0]
    pending.write.mode("overwrite").parquet(f"{base}/pending")
    pending = spark.read.parquet(f"{base}/pending")
    objects = pending.join(listing(spark, root).select("object_id", "etag"), "object_id")
    pub.publish(objects.select("object_id", "object_key", "etag"), read_table(spark, root, "song_rows"))
    return pending


def resume_interrupted_publish(spark: SparkSession, root: str, publisher: BlockPublisher) -> DataFrame:
    """Publish all pending objects, without the blocks that a stopped run already sent.

    Returns every message that the topic then holds for them.
    """
    pending = O.pending_objects(listing(spark, root), read_table(spark, root, "published_objects"))
    objects = pending.join(listing(spark, root).select("object_id", "etag"), "object_id").select("object_id", "object_key", "etag")
    if path_exists(spark, publisher.log_path):
        objects = objects.join(publisher.read_log().select("object_id", "etag"), ["object_id", "etag"], "left_anti")
    publisher.publish(objects, read_table(spark, root, "song_rows"))
    return publisher.read_back().select("object_id", "block_no", "value", "kafka_partition", "msg_offset")
