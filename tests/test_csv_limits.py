"""CSV lines that Spark's reader alone refuses or misreads, and track ids with a line break."""

from __future__ import annotations

import pytest

from tunefeed.functions.csvline import parse_csv
from tunefeed.functions.urls import track_link

# Made-up lines and the five fields they hold.
LINES = {
    "a,b,c,1970,u" + "," * 100_000: ("a", "b", "c", "1970", "u"),
    '"x,y",b,c,1970,' + '"z,' * 50_000: ("x,y", "b", "c", "1970", '"z,"z'),
    'a,"': ("a", None, None, None, None),
    '"': (None, None, None, None, None),
    '"a,"': ("a,", None, None, None, None),
    'a,b,c,d,"': ("a", "b", "c", "d", None),
    '"say ""hi""",b': ('say "hi"', "b", None, None, None),
    'a,"never closed, b': ("a", "never closed, b", None, None, None),
    "": None,
    ",,": (None, None, None, None, None),
    'a"b,c': ('a"b', "c", None, None, None),
}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_five_fields(spark, i):
    line, fields = list(LINES.items())[i]
    if fields is None:
        return
    found = spark.createDataFrame([(line,)], "line string").selectExpr("line").select(parse_csv("line").alias("f")).first()
    assert tuple(found.f) == fields


def test_track_id_with_a_line_break(spark):
    urls = ["https://l.example.com/track/" + "a" * 22 + end for end in ("", "?x", "\n?x")]
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(track_link("u").form.alias("f")).collect()
    assert [r.f for r in found] == ["web", "web", "invalid"]
