"""Dropping redelivered copies from the message stream.

Copies share partition, key and value. The stream keeps, per partition and
content fingerprint, the lowest offset seen and its timestamp. The
fingerprint is SHA-256 over the length-prefixed key and value, so the state
holds 32 bytes per distinct message instead of the value itself. There is
no time limit on how far apart copies may be, so the state grows with the
number of distinct messages, like any unbounded de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _framed(c: Column) -> Column:
    """Length-prefixed bytes of a binary column; null framed apart from empty."""
    prefix = F.concat(F.octet_length(c).cast("string"), F.lit(":")).cast("binary")
    return F.concat(F.coalesce(prefix, F.lit("N:").cast("binary")), F.coalesce(c, F.lit("").cast("binary")))


def content_fingerprint(key: str = "msg_key", value: str = "value") -> Column:
    """SHA-256 of the framed key and value: equal exactly when both are equal."""
    return F.sha2(F.concat(_framed(F.col(key)), _framed(F.col(value))), 256)


def first_delivery_updates(topic: DataFrame) -> DataFrame:
    """Streaming aggregate of first deliveries; run it in update mode.

    Each batch emits the copy groups it touched with their lowest offset so
    far. Offsets of a partition arrive in order, so a group's first emission
    already carries its final offset; later copies re-emit the same row.
    """
    fp = topic.select("kafka_partition", "msg_offset", "msg_timestamp", content_fingerprint().alias("fingerprint"))
    return fp.groupBy("kafka_partition", "fingerprint").agg(
        F.min_by(F.struct("msg_offset", "msg_timestamp"), "msg_offset").alias("first")
    ).select("kafka_partition", "fingerprint", "first.msg_offset", "first.msg_timestamp")


def first_deliveries(updates: DataFrame) -> DataFrame:
    """Final view over all emitted updates: one row per copy group."""
    return updates.groupBy("kafka_partition", "fingerprint").agg(
        F.min_by(F.struct("msg_offset", "msg_timestamp"), "msg_offset").alias("first")
    ).select("kafka_partition", "first.msg_offset", "first.msg_timestamp")
