"""Sources: CSV objects read with the fixed schema, bucket listings (batch and
stream), Kafka options, file topics and the publisher."""

from __future__ import annotations

import json
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tunefeed.operators import blocks as B
from tunefeed.sources import objects as O
from tunefeed.sources import publisher
from tunefeed.sources import topic as T
from tunefeed.sources.publisher import BlockPublisher, block_messages

# Made-up CSV objects with odd rows: quoted comma, doubled quotes, a quoted
# line break, a repeated header, an empty field, a short row and spaces.
FILES = {
    "a.csv": 'THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\nLove,"One, Two",Ann,1970,\n'
             'Dance,"The ""Q""",Bo,1980,u\nTHEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\n',
    "b.CSV": 'THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\nNight,"Line\nBreak",Cy, 1990 ,\n,,Dee,1991\n',
    "notes.txt": "not a csv object\n",
}


def write_files(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_read_csv_objects_keeps_records_raw(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(folder)
    df = O.read_csv_objects(spark, [f"{folder}/a.csv", f"{folder}/b.CSV"])
    got = sorted(
        (os.path.basename(r["object_key"]), r["record_no"], r["theme"], r["title"], r["artist"], r["year"], r["spotify_url"])
        for r in df.collect()
    )
    assert got == [
        ("a.csv", 1, "Love", "One, Two", "Ann", "1970", None),
        ("a.csv", 2, "Dance", 'The "Q"', "Bo", "1980", "u"),
        ("a.csv", 3, "THEME", "TITLE", "ARTIST", "YEAR", "SPOTIFY_URL"),
        ("b.CSV", 1, "Night", "Line\nBreak", "Cy", " 1990 ", None),
        ("b.CSV", 2, None, None, "Dee", "1991", None),
    ]


def test_bucket_listing_keeps_csv_objects(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(folder)
    listing = O.list_bucket(spark, folder)
    keys = sorted(os.path.basename(r["object_key"]) for r in O.csv_objects(listing).collect())
    assert keys == ["a.csv", "b.CSV"]


def test_kafka_options():
    opts = T.kafka_source_options("broker:9092", "song-blocks", starting_offsets={1: 40, 0: 7})
    assert opts["subscribe"] == "song-blocks"
    assert json.loads(opts["startingOffsets"]) == {"song-blocks": {"0": 7, "1": 40}}
    assert T.kafka_source_options("b", starting_offsets="latest")["startingOffsets"] == "latest"


def test_publisher_orders_blocks_and_continues_offsets(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects = spark.createDataFrame(
        [(1, "k/one.csv", "e1"), (2, "k/two.csv", "e2")], "object_id long, object_key string, etag string"
    )
    rows = [(1, n, "t", f"title {n}", "a", "1990", None) for n in range(2, 25)]
    rows += [(2, n, "t", 'x,"y"', "b", "1991", None) for n in range(5, 8)]
    records = spark.createDataFrame(
        rows, "object_id long, line_no long, theme string, title string, artist string, year string, spotify_url string"
    )
    pub = BlockPublisher(spark, log_path=f"{base}/log", topic_path=f"{base}/topic", partitions=3)
    pub.publish(objects, records)
    pub.publish(objects.where(F.col("object_id") == 2), records)
    back = pub.read_back().collect()
    by_key = {}
    for r in back:
        by_key.setdefault(r["msg_key"], []).append(r)
    one = sorted(by_key["k/one.csv"], key=lambda r: r["msg_offset"])
    assert [r["block_no"] for r in one] == [0, 1, 2]
    assert len({r["kafka_partition"] for r in one}) == 1
    assert one[0]["value"].split("\n")[0] == "t,title 2,a,1990,"
    assert len(one[2]["value"].split("\n")) == 3
    two = sorted(by_key["k/two.csv"], key=lambda r: r["msg_offset"])
    assert len(two) == 2 and two[0]["value"] == two[1]["value"]
    assert two[0]["value"].split("\n")[0] == 't,"x,""y""",b,1991,'
    offsets = {}
    for r in back:
        offsets.setdefault(r["kafka_partition"], []).append(r["msg_offset"])
    for offs in offsets.values():
        assert sorted(offs) == list(range(min(offs), min(offs) + len(offs)))
    assert pub.read_log().count() == 3


def test_stopped_publisher_sends_only_what_is_missing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    objects = spark.createDataFrame([(1, "a.csv", "e1"), (2, "b.csv", "e2")], "object_id long, object_key string, etag string")
    rows = [(i, n, "t", f"title {n}", "a", "1990", None) for i, lines in ((1, 95), (2, 12)) for n in range(lines)]
    records = spark.createDataFrame(
        rows, "object_id long, line_no long, theme string, title string, artist string, year string, spotify_url string"
    )
    pub = BlockPublisher(spark, log_path=f"{base}/log", topic_path=f"{base}/topic", partitions=2)
    write = T.write_file_topic

    def stop_half_way(spark, messages, *args):
        """Made-up crash: some blocks get through, then the publisher is gone."""
        write(spark, messages.where("block_no < 4 AND object_id = 1"), *args[:3])
        raise ConnectionError

    monkeypatch.setattr(T, "write_file_topic", stop_half_way)
    for _ in range(2):  # the second attempt stops before anything gets through
        with pytest.raises(ConnectionError):
            pub.publish(objects, records)
        monkeypatch.setattr(T, "write_file_topic", lambda *args: stop_half_way(*args[:1], args[1].limit(0), *args[2:]))
    monkeypatch.setattr(T, "write_file_topic", write)
    assert sorted((r.object_id, r.etag) for r in pub.interrupted_objects().collect()) == [(1, "e1"), (2, "e2")]
    pub.publish(objects, records)
    back = pub.read_back().collect()
    assert sorted((r.object_id, r.block_no) for r in back) == [(1, n) for n in range(10)] + [(2, 0), (2, 1)]
    for p in {r.kafka_partition for r in back}:
        assert sorted(r.msg_offset for r in back if r.kafka_partition == p) == list(range(sum(r.kafka_partition == p for r in back)))
    assert pub.interrupted_objects().collect() == [] and pub.read_log().count() == 2


def shuffles_above(df, column):
    """Partitioning keys of the shuffles that rows pass between the scan of ``column`` and the result, first one first."""
    found, depth = [], None
    plan = df._jdf.queryExecution().executedPlan().toString()
    for tree, node in reversed(re.findall(r"^([ :]*[+:]- )(.*)", plan, re.M)):
        if depth is None and "FileScan" in node and f"{column}#" in node:
            depth = len(tree)
        elif depth is not None and len(tree) < depth:
            depth = len(tree)
            if node.startswith("Exchange"):
                found.append(re.findall(r"(\w+)#", node))
    return found


@pytest.mark.parametrize("few", [0, 100])
def test_texts_are_shuffled_only_by_line_range_and_by_block(spark, monkeypatch, few):
    monkeypatch.setattr(publisher, "FEW_OBJECTS", few)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    song = "object_id long, line_no long, theme string, title string, artist string, year string, spotify_url string"
    rows = [(o, n, "t", f"title {n}", "a", "1990", None) for o in (1, 2, 3) for n in range(25)]
    spark.createDataFrame(rows, song).write.parquet(f"{base}/songs")
    records = spark.read.parquet(f"{base}/songs")
    # Two uploads share a key, one object has no records, and object 2 is not to be published.
    objects = spark.createDataFrame([(1, "a.csv", "r"), (3, "a.csv", "r"), (4, "empty.csv", "r")], "object_id long, object_key string, run string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        messages = block_messages(objects, records)
        assert shuffles_above(messages, "theme") == [["object_id", "_bucket"], ["object_id", "block_no"]]
        # Blocks are counted without numbering the records.
        assert "Window" not in messages.groupBy("object_id").count()._jdf.queryExecution().optimizedPlan().toString()
        got = sorted((r.object_id, r.block_no, r.msg_key, r.line_count) for r in messages.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(o, b, "a.csv", n) for o in (1, 3) for b, n in ((0, 10), (1, 10), (2, 5))]


def test_published_texts_are_not_shuffled_to_find_their_offsets(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    song = "object_id long, line_no long, theme string, title string, artist string, year string, spotify_url string"
    rows = [(o, n, "t", f"title {n}", "a", "1990", None) for o in (1, 2, 3) for n in range(5 * o)]
    spark.createDataFrame(rows, song).write.parquet(f"{base}/songs")
    # Two objects share a key; one is listed under two keys.
    uploads = [(1, "a.csv", "e1"), (2, "a.csv", "e2"), (3, "b.csv", "e3"), (3, "c.csv", "e3")]
    objects = spark.createDataFrame(uploads, "object_id long, object_key string, etag string")
    place, shuffles, listed = T.assign_partitions_and_offsets, [], []

    def placed(*args):
        out = place(*args)
        shuffles.extend(shuffles_above(out, "theme"))
        listed.extend(re.findall(r"Exchange hashpartitioning\((.*?)\)|(Generate) explode", out._jdf.queryExecution().executedPlan().toString()))
        return out

    monkeypatch.setattr(T, "assign_partitions_and_offsets", placed)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pub = BlockPublisher(spark, log_path=f"{base}/log", topic_path=f"{base}/topic", partitions=2)
        pub.publish(objects, spark.read.parquet(f"{base}/songs"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shuffles == [["object_id", "_bucket"], ["object_id", "block_no"]]
    # Listed blocks are shuffled once, by block; what needs an object's rows together happens before.
    above = listed[: [node for _, node in listed].index("Generate")]
    assert [re.findall(r"(\w+)#", keys) for keys, _ in above] == [["object_id", "block_no"]]
    back = pub.read_back().collect()
    assert sorted((r.msg_key, r.object_id, r.block_no) for r in back) == [
        ("a.csv", 1, 0), ("a.csv", 2, 0), ("b.csv", 3, 0), ("b.csv", 3, 1), ("c.csv", 3, 0), ("c.csv", 3, 1)
    ]
    for p in {r.kafka_partition for r in back}:
        offsets = sorted(r.msg_offset for r in back if r.kafka_partition == p)
        assert offsets == list(range(len(offsets)))


def test_long_objects_list_all_their_blocks(spark, monkeypatch):
    monkeypatch.setattr(B, "LISTED_AT_ONCE", 3)
    counts = {1: 1, 2: 30, 3: 31, 4: 60, 5: 65, 6: 0}
    records = spark.createDataFrame([(o, n) for o, lines in counts.items() for n in range(lines)], "object_id long, line_no long")
    objects = spark.createDataFrame([(o, f"{o}.csv") for o in counts], "object_id long, object_key string")
    got = sorted(tuple(r) for r in B.list_blocks(B.count_blocks(objects, records)).select("object_id", "block_no").collect())
    assert got == [(o, b) for o, lines in counts.items() for b in range(-(-lines // 10))]
