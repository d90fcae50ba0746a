"""Defaults of the song feed. Every job takes these as parameters."""

# The five fields of a song record, in the order the CSV lines carry them.
CSV_FIELDS = ("theme", "title", "artist", "year", "spotify_url")

# Spark DDL of a parsed CSV line: five nullable strings, bound by position.
RAW_SONG_SCHEMA = (
    "theme STRING, title STRING, artist STRING, year STRING, spotify_url STRING"
)

# Upper-case header names a repeated header line carries in its first four fields.
HEADER_FIELDS = ("THEME", "TITLE", "ARTIST", "YEAR")

# Validation bounds: the cleaned year must lie in [MIN_YEAR, max_year];
# max_year defaults to the calendar year of the run.
MIN_YEAR = 1000

# The headline report counts songs per year strictly below this year.
REPORT_CUTOFF = 2000

# A published message carries at most this many CSV records.
BLOCK_RECORDS = 10

# Topic the publisher writes to and the consumer subscribes to.
DEFAULT_TOPIC = "song-blocks"

# Where the song table lives in the warehouse; partitions are directories
# under it named batch_id=<id>.
DEFAULT_TABLE_ROOT = "s3a://songs-warehouse/song_table/"

# Schema of a topic as the consumer receives it (Kafka's columns, renamed).
TOPIC_SCHEMA = (
    "topic STRING, kafka_partition INT, msg_offset BIGINT, "
    "msg_timestamp TIMESTAMP, msg_key BINARY, value BINARY"
)

# Schema of the song table's rows.
SONG_TABLE_SCHEMA = "artist STRING, title STRING, year INT"
