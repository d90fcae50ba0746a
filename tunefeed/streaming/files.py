"""Ingesting CSV objects as a file stream.

The bucket listing is read as a stream; CSV objects pass, and the stream
remembers every object id it has processed (in its checkpointed state), so
an object is ingested once even across restarts, while a re-upload under a
new id is a new object. Each micro-batch's valid records become one
partition of the song table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunefeed.config import CSV_FIELDS, MIN_YEAR, RAW_SONG_SCHEMA
from tunefeed.functions.years import current_year
from tunefeed.operators import records as R
from tunefeed.sources.objects import is_csv_key, read_csv_objects
from tunefeed.sources.song_table import SongTable
from tunefeed.sources.storage import file_uri
from tunefeed.sources.tables import literal_path

LISTING_SCHEMA = (
    "object_id BIGINT, bucket STRING, object_key STRING, size_bytes BIGINT, "
    "last_modified TIMESTAMP, etag STRING"
)


def new_csv_objects(listing_stream: DataFrame) -> DataFrame:
    """CSV objects of a listing stream, each object id once for the stream's life."""
    return listing_stream.where(is_csv_key()).dropDuplicates(["object_id"])


class FileIngest:
    """foreachBatch body: the batch's objects -> their valid records -> a partition.

    ``records_for`` maps a DataFrame of objects (object_id, bucket,
    object_key, ...) to their records (object_id, line_no and the five raw
    fields), for example by reading the objects' CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: SongTable,
        stream_id: str,
        records_for: Callable[[DataFrame], DataFrame],
        audit_path: str,
        min_year: int = MIN_YEAR,
        max_year: int | None = None,
    ):
        self.spark = spark
        self.table = table
        self.stream_id = stream_id
        self.records_for = records_for
        self.audit_path = audit_path
        self.min_year = min_year
        self.max_year = max_year

    def process_batch(self, objects: DataFrame, epoch_id: int) -> None:
        bid = f"{self.stream_id}-{epoch_id}"
        hi = current_year() if self.max_year is None else self.max_year
        valid = R.valid_records(self.records_for(objects), self.min_year, hi).persist()
        try:
            self.table.write_batch(R.format_tsv(valid), bid)
            R.song_rows_for_table(valid, keep=("object_id", "line_no")).write.mode("overwrite").parquet(
                f"{self.audit_path}/batch_id={bid}"
            )
            self.table.add_batch(bid)
        finally:
            valid.unpersist()

    def start(self, listing_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        self.table.open()
        writer = new_csv_objects(listing_stream).writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read_ingested(self) -> DataFrame:
        return self.spark.read.parquet(self.audit_path).drop("batch_id")


def records_from_table(records: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A ``records_for`` that takes an object's records from a records table.

    The batch's object ids filter the records with a semi-join; adaptive
    execution broadcasts them when the batch turns out small, and shuffles
    otherwise.
    """

    def lookup(objects: DataFrame) -> DataFrame:
        return records.join(objects.select("object_id"), "object_id", "left_semi")

    return lookup


def records_from_objects(spark: SparkSession, uri_template: str = "s3a://{bucket}/{key}") -> Callable[[DataFrame], DataFrame]:
    """A ``records_for`` that reads the batch's objects themselves.

    Only the files of the micro-batch are read (their paths are one listing
    batch, bounded by the trigger), with the fixed five-field schema; a
    record's ``line_no`` is its position among the object's records. This is
    the path to use against a real bucket: the work per batch grows with the
    batch, not with everything ingested before.
    """

    def read(objects: DataFrame) -> DataFrame:
        rows = objects.select("object_id", "bucket", "object_key").collect()
        if not rows:
            return spark.createDataFrame([], "object_id BIGINT, line_no BIGINT, " + RAW_SONG_SCHEMA)
        paths = [uri_template.format(bucket=r["bucket"], key=r["object_key"]) for r in rows]
        ids = spark.createDataFrame(
            [(file_uri(spark, path), r["object_id"]) for path, r in zip(paths, rows)],
            "object_key STRING, object_id BIGINT",
        )
        records = read_csv_objects(spark, [literal_path(path) for path in sorted(set(paths))])
        return records.join(ids, "object_key").select(
            "object_id", F.col("record_no").alias("line_no"), *CSV_FIELDS
        )

    return read
