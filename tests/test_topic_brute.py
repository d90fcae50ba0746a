"""Topic jobs checked against plain Python over every message of the test
tables: decoding, line splitting, CSV parsing, header and structure checks,
undecodable messages, block sizes, quarantine and resuming a consumer."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute as B
from tests.compare import assert_same_bag, rows_of
from tunefeed.plans import topic

MAX_YEAR = 2024


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(request, data_dir):
    root = f"{data_dir}/{request.param}"
    msgs = pq.read_table(f"{root}/topic_messages.parquet").to_pylist()
    lines = []
    for m in msgs:
        for i, line in enumerate(B.lines_of(B.decode(m["value"])), start=1):
            lines.append((m["kafka_partition"], m["msg_offset"], i, line))
    return root, msgs, lines


def test_decode(spark, messages):
    root, msgs, _ = messages
    want = [(m["kafka_partition"], m["msg_offset"], B.decode(m["value"])) for m in msgs]
    assert_same_bag(rows_of(topic.decoded_payloads(spark, root).collect()), want, "decode")


def test_lines_and_fields(spark, messages):
    root, _, lines = messages
    assert_same_bag(rows_of(topic.topic_lines(spark, root).collect()), lines, "lines")
    want = [(p, o, i, *B.parse_csv(line)) for p, o, i, line in lines]
    assert_same_bag(rows_of(topic.parsed_topic_lines(spark, root).collect()), want, "parsed")


def test_headers_and_structure(spark, messages):
    root, _, lines = messages
    header = ("THEME", "TITLE", "ARTIST", "YEAR")
    want = []
    for p, o, i, line in lines:
        f = B.parse_csv(line)
        if all(x is not None and x.strip(" ").upper() == h for x, h in zip(f, header)):
            want.append((p, o, i))
    assert_same_bag(rows_of(topic.repeated_header_lines(spark, root).collect()), want, "headers")
    want = []
    for p, o, i, line in lines:
        count, unclosed = B.csv_structure(line)
        if count != 5 or unclosed:
            want.append((p, o, i, line, count, unclosed))
    assert_same_bag(rows_of(topic.malformed_lines(spark, root).collect()), want, "malformed")


def test_undecodable_and_block_sizes(spark, messages):
    root, msgs, _ = messages
    want = []
    for m in msgs:
        v = m["value"]
        if v is None:
            want.append((m["kafka_partition"], m["msg_offset"], "null_value"))
        elif len(v) == 0:
            want.append((m["kafka_partition"], m["msg_offset"], "empty_value"))
        else:
            try:
                bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                want.append((m["kafka_partition"], m["msg_offset"], "invalid_utf8"))
    assert_same_bag(rows_of(topic.undecodable_messages(spark, root).collect()), want, "undecodable")
    sizes = Counter(len(B.lines_of(B.decode(m["value"]))) for m in msgs)
    assert_same_bag(rows_of(topic.block_size_histogram(spark, root).collect()), list(sizes.items()), "sizes")


def _reason(f):
    theme, title, artist, year, _ = f
    if title is None:
        return "missing_title"
    if artist is None:
        return "missing_artist"
    if year is None:
        return "missing_year"
    if B.clean_year(year) == "":
        return "year_no_digits"
    v = B.year_int(year)
    if v is None or not 1000 <= v <= MAX_YEAR:
        return "year_out_of_range"
    return None


def test_rejection_reasons_by_partition(spark, messages):
    root, _, lines = messages
    counts = Counter()
    per_partition = Counter()
    for p, o, i, line in lines:
        counts[(p, _reason(B.parse_csv(line)) or "valid")] += 1
        per_partition[p] += 1
    want = [(p, r, n, n / per_partition[p]) for (p, r), n in counts.items()]
    got = topic.rejection_reasons_by_partition(spark, root, max_year=MAX_YEAR)
    assert_same_bag(rows_of(got.collect()), rows_of(want), "reasons by partition")
