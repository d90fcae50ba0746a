"""Command line for the feed's three long-running jobs.

    python -m tunefeed publish --bucket s3a://landing/songs/ --topic-path s3a://feed/topic --log s3a://feed/publish_log
    python -m tunefeed ingest  --topic-path s3a://feed/topic --table songs --location s3a://warehouse/songs \\
                               --checkpoint s3a://warehouse/_checkpoints/main --stream-id main
    python -m tunefeed report  --table songs --location s3a://warehouse/songs

``--brokers`` with ``--topic`` uses Kafka instead of a file topic. ``--hive``,
``--endpoint`` and ``--virtual-host-style`` go before the command and set up the
session. With spark-submit, pass this module as the application.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import BLOCK_RECORDS, DEFAULT_TOPIC, REPORT_CUTOFF
from tunefeed.operators import reports as REP
from tunefeed.operators.records import topic_records
from tunefeed.session import build_session, object_store_settings
from tunefeed.sources import objects as O
from tunefeed.sources.publisher import PUBLISH_LOG_SCHEMA, BlockPublisher
from tunefeed.sources.song_table import SongTable
from tunefeed.sources.storage import path_exists
from tunefeed.sources.topic import read_file_topic_stream, read_kafka_stream
from tunefeed.streaming.ingest import SongIngest, run_to_end


def bucket_objects(spark: SparkSession, bucket: str) -> tuple[DataFrame, DataFrame]:
    """CSV objects of a bucket and their records, keyed by a hash of the path.

    The etag stands in as size and modification time, so a rewritten object
    counts as changed.
    """
    listing = O.csv_objects(O.list_bucket(spark, bucket))
    objects = listing.select(
        F.xxhash64("object_key").alias("object_id"),
        "object_key",
        F.concat_ws("-", F.col("size_bytes").cast("string"), F.unix_micros("last_modified").cast("string")).alias("etag"),
    )
    records = O.read_csv_folder(spark, bucket).select(
        F.xxhash64("object_key").alias("object_id"), F.col("record_no").alias("line_no"),
        "theme", "title", "artist", "year", "spotify_url",
    )
    return objects, records


def publish(spark: SparkSession, args) -> None:
    """Publish the bucket's CSV objects that are new or changed since the log."""
    pub = BlockPublisher(
        spark, log_path=args.log, topic_path=args.topic_path, brokers=args.brokers,
        topic=args.topic, block_records=args.block_records,
    )
    objects, records = bucket_objects(spark, args.bucket)
    if path_exists(spark, args.log):
        done = spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(args.log).select("object_id", "etag")
        objects = objects.join(done, ["object_id", "etag"], "left_anti")
    pub.publish(objects, records)


def ingest(spark: SparkSession, args) -> None:
    """Consume the topic into the song table, printing the report per batch."""
    if args.brokers:
        stream = read_kafka_stream(spark, args.brokers, args.topic, starting_offsets=args.starting_offsets)
    else:
        stream = read_file_topic_stream(spark, args.topic_path, args.topic, max_files_per_trigger=args.files_per_batch)
    table = SongTable(spark, args.table, args.location)
    consumer = SongIngest(spark, table, args.stream_id, cutoff=args.cutoff)
    query = consumer.start(
        topic_records(stream), args.checkpoint, available_now=args.once, processing_time=args.trigger
    )
    run_to_end(query)


def report(spark: SparkSession, args) -> None:
    """Print songs per year below the cutoff over the registered partitions."""
    table = SongTable(spark, args.table, args.location)
    table.open()
    REP.print_lines(REP.report_lines(table.songs_per_year_before(args.cutoff)))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tunefeed", description="Song-records feed jobs on Spark.")
    p.add_argument("--hive", action="store_true", help="keep tables in the Hive metastore that Spark is configured for")
    p.add_argument("--endpoint", help="address of an S3-compatible store")
    p.add_argument("--virtual-host-style", action="store_true", help="name buckets in the host, not in the path")
    sub = p.add_subparsers(dest="command", required=True)

    def topic_args(s):
        s.add_argument("--topic-path", help="folder of a file topic")
        s.add_argument("--brokers", help="Kafka bootstrap servers (instead of a file topic)")
        s.add_argument("--topic", default=os.environ.get("KAFKA_TOPIC", DEFAULT_TOPIC), help="default: $KAFKA_TOPIC")

    s = sub.add_parser("publish", help="publish new or changed CSV objects as blocks")
    s.add_argument("--bucket", required=True)
    s.add_argument("--log", required=True, help="publish log location")
    s.add_argument("--block-records", type=int, default=BLOCK_RECORDS)
    topic_args(s)

    s = sub.add_parser("ingest", help="consume the topic into the song table")
    topic_args(s)
    s.add_argument("--table", required=True)
    s.add_argument("--location", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--stream-id", required=True)
    s.add_argument("--cutoff", type=int, default=REPORT_CUTOFF)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--trigger", default="30 seconds", help="processing-time trigger when running continuously")
    s.add_argument("--files-per-batch", type=int, default=None)
    s.add_argument("--starting-offsets", default="latest", help="for a new Kafka consumer")

    s = sub.add_parser("report", help="print songs per year before the cutoff")
    s.add_argument("--table", required=True)
    s.add_argument("--location", required=True)
    s.add_argument("--cutoff", type=int, default=REPORT_CUTOFF)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command in ("publish", "ingest") and not (args.topic_path or args.brokers):
        raise SystemExit("give --topic-path or --brokers")
    store = object_store_settings(args.endpoint, path_style=not args.virtual_host_style)
    session = spark or build_session(app_name=f"tunefeed-{args.command}", hive=args.hive, **store)
    {"publish": publish, "ingest": ingest, "report": report}[args.command](session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
