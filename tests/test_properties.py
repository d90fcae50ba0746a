"""Properties: CSV write/parse round trips, skew-safe scans equal plain
windows at any range width, and the report does not depend on block size."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunefeed.config import CSV_FIELDS, RAW_SONG_SCHEMA
from tunefeed.functions import csv_record
from tunefeed.operators import records as R
from tunefeed.operators.blocks import pack_record_blocks
from tunefeed.operators.ranking import position_in_key, prior_max_in_key

# Field text without line breaks: commas, quotes, spaces, tabs and non-ASCII.
field = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\t\\#Éé夢Ω x1')), max_size=12),
)
record = st.tuples(field, field, field, field, field)


@settings(max_examples=8, deadline=None)
@given(st.lists(record, min_size=1, max_size=60))
def test_csv_round_trip(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"id int, {RAW_SONG_SCHEMA}")
    lines = df.select("id", csv_record(*CSV_FIELDS).alias("line"))
    back = R.parse_lines(lines).orderBy("id").collect()
    for r, got in zip(rows, back):
        assert tuple(got)[1:] == tuple(None if v in (None, "") else v for v in r)


def test_position_and_prior_max_at_any_width(spark):
    rng = random.Random(5)
    rows = []
    for key in range(4):
        n = [1, 7, 40, 300][key]
        for pos in rng.sample(range(1, 5000), n):
            rows.append((key, pos, rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k int, o long, v int")
    plain = df.select(
        "k", "o",
        F.row_number().over(Window.partitionBy("k").orderBy("o")).alias("p"),
        F.max("v").over(Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
    )
    want = sorted(tuple(r) for r in plain.collect())
    for width in (1, 3, 64, 1 << 16):
        pos = position_in_key(df, ["k"], "o", out="p", bucket_width=width)
        mx = prior_max_in_key(df, ["k"], "o", "v", out="m", bucket_width=width)
        got = pos.join(mx.select("k", "o", "m"), ["k", "o"]).select("k", "o", "p", "m")
        assert sorted(tuple(r) for r in got.collect()) == want, width


def test_blocks_cut_in_line_order(spark):
    rng = random.Random(9)
    rows = [(obj, ln) for obj in range(5) for ln in rng.sample(range(1, 400), rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "object_id long, line_no long")
    for n in (1, 3, 10):
        got = sorted(tuple(r) for r in pack_record_blocks(df, n).collect())
        want = []
        for obj in range(5):
            lines = sorted(ln for o, ln in rows if o == obj)
            for b in range(0, len(lines), n):
                chunk = lines[b:b + n]
                want.append((obj, b // n, chunk[0], chunk[-1], len(chunk)))
        assert got == sorted(want)
