"""Record steps: binding, cleaning, validation, formatting, decoding, line
splitting and CSV parsing, on rows built here (odd rows included)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tunefeed.config import RAW_SONG_SCHEMA
from tunefeed.functions import clean_year, csv_structure, decode_utf8, is_valid_record, rejection_reason
from tunefeed.operators import records as R

MAX_YEAR = 2024


def songs(spark, rows):
    return spark.createDataFrame(rows, RAW_SONG_SCHEMA)


# A made-up record; its year is no number until a test sets one.
BASE = ("Rain", "Paper Boats", "The Attic Owls", "unknown", "listen:track:0000000000000000000042")


def one(spark, **change):
    row = dict(zip(("theme", "title", "artist", "year", "spotify_url"), BASE))
    row.update(change)
    return songs(spark, [tuple(row.values())])


def test_bind_takes_fields_by_position(spark):
    df = spark.createDataFrame([BASE], "a string, b string, c string, d string, e string")
    row = R.bind_song_columns(df).first()
    assert tuple(row) == BASE
    assert R.bind_song_columns(df).columns == ["theme", "title", "artist", "year", "spotify_url"]


def test_clean_joins_all_digit_runs(spark):
    row = R.clean_records(one(spark, year="a 19-c38~")).first()
    assert row["year"] == "1938" and row["title"] == "Paper Boats" and row["theme"] == "Rain"


@pytest.mark.parametrize(
    "change, valid",
    [
        ({"year": "1000"}, True),
        ({"title": None, "year": "1000"}, False),
        ({"artist": None, "year": "1000"}, False),
        ({"year": "999"}, False),
        ({"year": str(datetime.date.today().year + 1)}, False),
    ],
)
def test_validation_cases(spark, change, valid):
    # The default upper bound is the current year.
    df = R.mark_valid(one(spark, **change))
    assert df.first()["is_valid"] is valid


def test_format_joins_artist_title_year_with_tabs(spark):
    df = one(spark).withColumn("year_clean", F.col("year"))
    assert R.format_tsv(df).first()["line"] == "The Attic Owls\tPaper Boats\tunknown"


YEAR_CASES = [
    ("1999", "1999", True), ("2000", "2000", True), ("2024", "2024", True), ("2025", "2025", False),
    ("1,977", "1977", True), ("-1984", "1984", True), ("01984", "01984", True), ("1984.0", "19840", False),
    ("1965/66", "196566", False), ("99999999999", "99999999999", False), ("n/a", "", False),
    ("١٩٨٤", "", False), (None, None, False), ("c. 1965", "1965", True), ("'67", "67", False),
    (" 1971 ", "1971", True), ("1960s", "1960", True), ("YEAR", "", False),
]


@pytest.mark.parametrize("raw, cleaned, valid", YEAR_CASES)
def test_year_edge_cases(spark, raw, cleaned, valid):
    df = one(spark, year=raw).select(
        clean_year("year").alias("c"), is_valid_record("title", "artist", "year", 1000, MAX_YEAR).alias("v")
    )
    row = df.first()
    assert row["c"] == cleaned and row["v"] is valid


def test_cleaning_is_idempotent_and_digits_only(spark):
    df = songs(spark, [("t", "a", "b", raw, None) for raw, _, _ in YEAR_CASES])
    once = df.select(clean_year("year").alias("y"))
    twice = once.select(clean_year("y").alias("y2"), "y")
    for r in twice.collect():
        assert r["y"] == r["y2"]
        assert r["y"] is None or r["y"] == "" or r["y"].isdigit()


def test_rejection_reasons_in_order(spark):
    rows = [
        (None, None, None, None, None),  # every field missing: the title is checked first
        ("t", "x", None, None, None),
        ("t", "x", "a", None, None),
        ("t", "x", "a", "n/a", None),
        ("t", "x", "a", "99999999999", None),
        ("t", "x", "a", "999", None),
        ("t", " ", "a", "1999", None),
    ]
    got = [r[0] for r in songs(spark, rows).select(rejection_reason(max_year=MAX_YEAR)).collect()]
    assert got == [
        "missing_title", "missing_artist", "missing_year", "year_no_digits",
        "year_out_of_range", "year_out_of_range", None,
    ]


CSV_CASES = [
    ('t,"a, x",b,1990,u', ("t", "a, x", "b", "1990", "u")),
    ('t,"a ""q"" x",b,1990,u', ("t", 'a "q" x', "b", "1990", "u")),
    ("t,a\\x,b,1990,u", ("t", "a\\x", "b", "1990", "u")),
    ("t, ,b,1990,u", ("t", " ", "b", "1990", "u")),
    ("t,,b,1990,u", ("t", None, "b", "1990", "u")),
    ('t,"",b,1990,u', ("t", None, "b", "1990", "u")),
    ("t,a,b,1990", ("t", "a", "b", "1990", None)),
    ("t,a,b,1990,u,extra", ("t", "a", "b", "1990", "u")),
    ("#t,a,b,1990,u", ("#t", "a", "b", "1990", "u")),
    ('t,"a,b,1990,u', ("t", "a,b,1990,u", None, None, None)),
    ("THEME,TITLE,ARTIST,YEAR,SPOTIFY_URL", ("THEME", "TITLE", "ARTIST", "YEAR", "SPOTIFY_URL")),
    ('t,a"b,c,1990,u', ("t", 'a"b', "c", "1990", "u")),
    ("a\tb,c,d,1,2", ("a\tb", "c", "d", "1", "2")),
    (",,,,", (None, None, None, None, None)),
]


def test_csv_lines_parse_by_the_rules(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV_CASES], "line string")
    got = [tuple(r)[1:] for r in R.parse_lines(df, keep_line=True).collect()]
    assert got == [want for _, want in CSV_CASES]


def test_parse_keeps_one_csv_parser_in_the_plan(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV_CASES], "line string")
    parsed = R.valid_records(R.parse_lines(df), max_year=MAX_YEAR).select("artist", "title", "year_int")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
    physical = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_csv_structure(spark):
    cases = [
        ("a,b,c,d,e", 5, False), ("a,b,c,d,e,f", 6, False), ("a,b,c,d", 4, False),
        ('a,"b,c",d,e,f', 5, False), ('a,"b,c,d,e', 2, True), ('a,"b"",c",d,e,f', 5, False),
        ('a,b"c,d,e,f', 5, False), ('"",b,c,d,e', 5, False), ('a,"b""', 2, True), ("", 1, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    got = [(r["s"]["field_count"], r["s"]["unclosed_quote"]) for r in df.select(csv_structure("line").alias("s")).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_decode_replaces_each_bad_sequence(spark):
    raw = [b"ok", b"a\xffb", b"\xe2\x82", b"\xed\xa0\x80", b"", None, b"line\r\nnext"]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "value binary")
    got = [r[0] for r in df.select(decode_utf8("value")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_explode_lines_numbers_kept_lines(spark):
    texts = [
        (1, "a\r\n\r\nb\n  \nc\r"),
        (2, None),
        (3, ""),
        (4, "\n\n"),
        (5, "x\r\r"),
    ]
    df = spark.createDataFrame(texts, "msg_offset long, text string").withColumn("kafka_partition", F.lit(0))
    got = [(r["msg_offset"], r["line_index"], r["line"]) for r in R.explode_lines(df).orderBy("msg_offset", "line_index").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "  "), (1, 4, "c"), (5, 1, "x\r")]


def test_tsv_line_replaces_breaks_in_text(spark):
    df = songs(spark, [("t", "Tab\there\r\nx", "Ar\ttist", "01984", None)])
    line = R.format_tsv(R.valid_records(df, max_year=MAX_YEAR)).first()["line"]
    assert line == "Ar tist\tTab here  x\t01984"
    assert len(line.split("\t")) == 3


def test_topic_to_lines_has_no_shuffle_and_no_python(spark, small):
    from tunefeed.plans.topic import topic_messages

    lines = R.format_tsv(R.valid_records(R.topic_records(topic_messages(spark, small)), max_year=MAX_YEAR))
    physical = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical
    assert "EvalPython" not in physical
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


def test_report_pushes_year_filter_and_prunes_columns(spark, small):
    from tunefeed.plans.table import songs_per_year_before_2000

    plan = songs_per_year_before_2000(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(year,2000)" in plan
    assert "ReadSchema: struct<batch_id:string,year:int>" in plan
