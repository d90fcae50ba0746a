"""Tables stored as folders, awkward paths, restarts in new processes and
uploads that repeat a key."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from tunefeed.sources.objects import stream_new_objects
from tunefeed.sources.topic import assign_partitions_and_offsets

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
HEADER = "THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL\n"


@pytest.fixture(scope="module")
def layouts(spark, data_dir):
    """The smallest tables as single files, and as folders of part files."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables as folders"
    for name in ("topic_messages", "source_objects", "song_rows", "offset_commits"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{base}/{name}.parquet")
    return f"{data_dir}/sf0.001", base


def test_listing_stream_ignores_the_case_of_extensions(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.csv", "B.CSV", "c.txt"):
        with open(f"{base}/{name}", "w", encoding="utf-8") as f:
            f.write(HEADER)
    query = stream_new_objects(spark, base).writeStream.format("memory").queryName("listed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(os.path.basename(r.object_key) for r in spark.table("listed").collect()) == ["B.CSV", "a.csv"]


def test_uploads_of_one_key_share_no_offset(spark):
    blocks = [(o, b, "k" if o < 3 else "other") for o in range(5) for b in range(4)]
    messages = spark.createDataFrame(blocks, "object_id long, block_no long, msg_key string")
    placed = assign_partitions_and_offsets(messages, 2).collect()
    for partition in {r.kafka_partition for r in placed}:
        offsets = sorted(r.msg_offset for r in placed if r.kafka_partition == partition)
        assert offsets == list(range(len(offsets)))


def test_reports_cover_batches_of_earlier_processes():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/bucket")
    where = ["--table", "songs", "--location", f"{base}/table"]
    topic = ["--topic-path", f"{base}/topic"]

    def run(*args: str) -> list[str]:
        env = os.environ | {"PYTHONPATH": ROOT}
        out = subprocess.run([sys.executable, "-m", "tunefeed", *args], cwd=base, env=env, capture_output=True, text=True, timeout=300)
        assert out.returncode == 0, out.stderr[-2000:]
        return [line for line in out.stdout.splitlines() if "->" in line]

    for i, expected in ((1, ["1970 -> 1"]), (2, ["1970 -> 1", "1982 -> 1"])):
        with open(f"{base}/bucket/{i}.csv", "w", encoding="utf-8") as f:
            f.write(f"{HEADER}Love,Song {i},Ann,{1958 + 12 * i},\n")
        run("publish", "--bucket", f"{base}/bucket", "--log", f"{base}/log", *topic)
        assert run("ingest", *topic, *where, "--checkpoint", f"{base}/cp", "--stream-id", "s", "--once")[-i:] == expected
    assert run("report", *where) == expected
