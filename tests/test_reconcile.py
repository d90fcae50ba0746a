"""Comparing, merging and repairing records, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests import brute as B
from tunefeed.operators.messages import messages_in_ranges
from tunefeed.plans import reconcile, topic
from tunefeed.plans.table import song_table_year_gaps
from tunefeed.sources.file_songs import FileSongs

MAX_YEAR = 2024
FIELDS = ("theme", "title", "artist", "year", "spotify_url")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def read(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def valid(r):
    return B.is_valid(r.title, r.artist, r.year, MAX_YEAR)


def song(r):
    return B.norm_name(r.artist), B.norm_name(r.title)


def commonest(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def track_id(url):
    url = (url or "").strip()
    if re.match("https?://", url) and "/track/" in url:
        found = re.split("[?#]", url.rsplit("/track/", 1)[1])[0]
    else:
        found = url.removeprefix("listen:track:") if url.startswith("listen:track:") else ""
    return found if re.fullmatch("[A-Za-z0-9]{22}", found) else None


def test_song_master(spark, tables):
    groups = defaultdict(list)
    for r in read(spark, tables, "song_rows"):
        if valid(r) and all(song(r)):
            groups[song(r)].append(r)
    want = {
        key: (
            commonest(r.artist for r in rows), commonest(r.title for r in rows),
            commonest(B.norm_name(r.theme) or None if r.theme else None for r in rows),
            commonest(B.year_int(r.year) for r in rows), commonest(track_id(r.spotify_url) for r in rows), len(rows),
        )
        for key, rows in groups.items()
    }
    found = reconcile.song_master(spark, tables, MAX_YEAR).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want and len(found) == len(want)


def test_recovered_records(spark, tables):
    rows = read(spark, tables, "song_rows")
    years = defaultdict(Counter)
    for r in rows:
        if valid(r):
            years[song(r)][B.year_int(r.year)] += 1
    want = Counter()
    for r in rows:
        if r.title is not None and r.artist is not None and not valid(r) and all(song(r)) and song(r) in years:
            votes = years[song(r)]
            year = min(votes, key=lambda y: (-votes[y], y))
            want[r.object_id, r.line_no, year, votes[year]] += 1
    assert Counter(map(tuple, reconcile.recovered_records(spark, tables, MAX_YEAR).collect())) == want


def test_files_against_table(spark, tables):
    csv = {r.object_id for r in read(spark, tables, "source_objects") if r.object_key.lower().endswith(".csv")}
    registered = {r.batch_id for r in read(spark, tables, "table_partitions")}
    flat = str.maketrans("\t\r\n", "   ")
    files = Counter(
        (r.artist.translate(flat), r.title.translate(flat), B.year_int(r.year))
        for r in read(spark, tables, "song_rows") if r.object_id in csv and valid(r)
    )
    table = Counter((r.artist, r.title, r.year) for r in read(spark, tables, "song_table") if r.batch_id in registered)
    want = {(*s, files[s], table[s]) for s in files | table if files[s] != table[s]}
    found = reconcile.files_against_table(spark, tables, MAX_YEAR).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_version_drift(spark, tables):
    records, versions = defaultdict(Counter), defaultdict(list)
    for r in read(spark, tables, "version_rows"):
        records[r.version_id][tuple(r[f] for f in FIELDS)] += 1
    for v in read(spark, tables, "object_versions"):
        if v.object_key.lower().endswith(".csv"):
            versions[v.bucket, v.object_key].append(v)
    want = set()
    for key, uploads in versions.items():
        published = [v for v in uploads if v.published_at]
        if len(uploads) > 1 and published:
            old = max(published, key=lambda v: (v.published_at, v.version_id)).version_id
            new = max(uploads, key=lambda v: (v.uploaded_at, v.version_id)).version_id
            songs = [Counter(), Counter()]
            for side, rest in zip(songs, (records[old] - records[new], records[new] - records[old])):
                for r, n in rest.items():
                    side[r[1:3]] += n
            changed = songs[0] & songs[1]
            want.add((*key, old, new, (songs[1] - changed).total(), (songs[0] - changed).total(), changed.total()))
    assert set(map(tuple, reconcile.version_drift(spark, tables).collect())) == want and want


def test_rejections_by_day(spark, tables):
    found = reconcile.rejections_by_day(spark, tables, MAX_YEAR).collect()
    stamps = {(r.kafka_partition, r.msg_offset): r.msg_timestamp.date() for r in read(spark, tables, "topic_messages")}
    lines = Counter(stamps[r.kafka_partition, r.msg_offset] for r in topic.topic_lines(spark, tables).collect())
    want = Counter(
        (stamps[r.kafka_partition, r.msg_offset], r.reason)
        for r in topic.quarantined_lines(spark, tables, max_year=MAX_YEAR).collect()
    )
    assert {(r.day, r.reason): r.lines for r in found} == want
    assert all(r.share == pytest.approx(r.lines / lines[r.day]) for r in found)


def test_reupload_corrections(spark, tables, tmp_path):
    flat = str.maketrans("\t\r\n", "   ")
    songs, uploads = defaultdict(Counter), defaultdict(list)
    for r in read(spark, tables, "version_rows"):
        if valid(r):
            songs[r.version_id][r.artist.translate(flat), r.title.translate(flat), B.year_int(r.year)] += 1
    for v in read(spark, tables, "object_versions"):
        if v.object_key.lower().endswith(".csv"):
            uploads[v.bucket, v.object_key].append(v)
    want, held = set(), set()
    for file, versions in uploads.items():
        latest = songs[max(versions, key=lambda v: (v.uploaded_at, v.version_id)).version_id]
        published = max((v for v in versions if v.published_at), key=lambda v: (v.published_at, v.version_id), default=None)
        before = songs[published.version_id] if published else Counter()
        want |= {(*file, *song, latest[song] - before[song]) for song in latest | before if latest[song] != before[song]}
        held |= {(*file, *song, n) for song, n in latest.items()}
    store = FileSongs(spark, str(tmp_path / "songs"))
    found = reconcile.reupload_corrections(spark, tables, MAX_YEAR, store).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 0
    assert set(map(tuple, store.songs().collect())) == held
    assert reconcile.reupload_corrections(spark, tables, MAX_YEAR, store).collect() == []
    assert set(map(tuple, store.songs().collect())) == held


def test_song_table_year_gaps(spark, tables):
    registered = {r.batch_id for r in read(spark, tables, "table_partitions")}
    years = defaultdict(set)
    for r in read(spark, tables, "song_table"):
        if r.batch_id in registered and r.artist is not None and r.year is not None and B.norm_name(r.artist):
            years[B.norm_name(r.artist)].add(r.year)
    want = {(a, x + 1, y - 1, y - x - 1) for a, own in years.items() for x, y in zip(sorted(own), sorted(own)[1:]) if y > x + 1}
    found = song_table_year_gaps(spark, tables).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 0


def test_ranges_cover_their_messages(spark):
    ranges = [(0, 5, 5), (0, 5, 6), (0, 0, 1000), (0, 990, 1010), (1, 7, 8), (1, 2**40, 2**40 + 3), (2, 0, 9)]
    messages = [(p, o) for p in (0, 1) for o in [*range(0, 1200, 3), 5, 2**40 + 2, 2**40 + 3]]
    found = messages_in_ranges(
        spark.createDataFrame(messages, "kafka_partition INT, msg_offset BIGINT"),
        spark.createDataFrame(ranges, "kafka_partition INT, start_offset BIGINT, end_offset BIGINT"),
    )
    want = Counter((*r, o) for r in ranges for p, o in messages if p == r[0] and r[1] <= o < r[2])
    assert Counter((r.kafka_partition, r.start_offset, r.end_offset, r.msg_offset) for r in found.collect()) == want
