"""The landing bucket: object listings and the CSV objects' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import CSV_FIELDS, RAW_SONG_SCHEMA
from tunefeed.functions.csvline import CSV_READ_OPTIONS
from tunefeed.operators.ranking import position_in_key
from tunefeed.sources.tables import literal_path


# Columns of Spark's binary-file source; a stream must be given them.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def is_csv_key(key: str = "object_key"):
    """True for keys ending in .csv, ignoring case."""
    return F.lower(F.col(key)).endswith(".csv")


def csv_objects(listing: DataFrame) -> DataFrame:
    """Listing rows of CSV data objects; folder markers, _SUCCESS, temporary,
    compressed, JSON and text objects drop out. Re-uploads stay separate rows."""
    return listing.where(is_csv_key())


def latest_versions(listing: DataFrame) -> DataFrame:
    """Per bucket and CSV key: the latest upload and how many versions exist.

    Latest means the largest last_modified, ties going to the larger id.
    """
    latest = F.max_by(F.struct("object_id", "etag"), F.struct("last_modified", "object_id"))
    per_key = csv_objects(listing).groupBy("bucket", "object_key").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.select(
        "bucket", "object_key", "latest.object_id", "latest.etag", "versions"
    )


def records_of_csv_objects(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Records of listed CSV objects, tagged with the object's key."""
    keys = csv_objects(listing).select("object_id", "object_key")
    return records.join(keys, "object_id")


def pending_objects(listing: DataFrame, published: DataFrame) -> DataFrame:
    """CSV objects still to publish: never published, or changed since.

    ``reason`` is ``new`` when the log has no row for the object id and
    ``changed`` when it has rows only with other etags.
    """
    candidates = csv_objects(listing).select("object_id", "object_key", "etag")
    log = published.select("object_id", "etag").distinct()
    pending = candidates.join(log, ["object_id", "etag"], "left_anti")
    seen = log.select("object_id").distinct().withColumn("_seen", F.lit(True))
    return pending.join(seen, "object_id", "left").select(
        "object_id",
        "object_key",
        F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("new")).alias("reason"),
    )


def list_bucket(spark: SparkSession, uri: str, pattern: str = "*") -> DataFrame:
    """List the files under ``uri`` (recursively) as a listing DataFrame.

    Reads only file metadata: the binary-file source skips the content
    column when it is not selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(uri)
    )
    return files.select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )


def stream_new_objects(spark: SparkSession, uri: str) -> DataFrame:
    """A stream of CSV files (``.csv`` in any case) as they appear under ``uri``;
    with a checkpoint, a restarted stream lists only files it has not seen."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(uri)
    )
    listing = files.select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
    return csv_objects(listing)


def read_csv_folder(spark: SparkSession, uri: str) -> DataFrame:
    """Read all CSV objects under ``uri`` (``.csv`` in any case), as ``read_csv_objects`` does."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
    return read_csv_objects(spark, literal_path(uri), **options)


def read_csv_objects(
    spark: SparkSession, paths: str | list[str], header: bool = True, multi_line: bool = True, **options: str
) -> DataFrame:
    """Read CSV objects with the fixed five-field string schema.

    Returns ``object_key`` (the file), ``record_no`` (1-based position among
    the file's records) and the five raw fields. The schema is never
    inferred: every field stays a string, empty fields read as null and
    spaces are kept. With ``multi_line`` a quoted field may span lines, which
    makes each file one read task; without it, large files split.
    """
    reader = (
        spark.read.schema(RAW_SONG_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
    )
    df = reader.csv(paths).select(
        "*",
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = position_in_key(df, ["object_key"], "_row", out="record_no", bucket="_split")
    return numbered.select("object_key", "record_no", *CSV_FIELDS)
