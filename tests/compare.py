"""Helpers to compare Spark results with expected results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = (
    "source_objects", "song_rows", "topic_messages", "offset_commits",
    "published_objects", "song_table", "table_partitions",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(spark_rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in spark_rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same_bag(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
