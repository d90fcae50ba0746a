"""Jobs whose answer needs Unicode normal forms, graphs, sketches, sampling
or a model, checked against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute as B
from tests.compare import assert_same_bag, rows_of
from tunefeed.plans import analytics, songs, warehouse

MAX_YEAR = 2024


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    root = f"{data_dir}/{request.param}"
    rows = load(root, "song_rows")
    valid = [r for r in rows if B.is_valid(r["title"], r["artist"], r["year"], MAX_YEAR)]
    for r in valid:
        r["y"] = B.year_int(r["year"])
        r["na"] = B.norm_name(r["artist"])
    return root, rows, valid


def test_normalize_artist_names(spark, folder):
    root, rows, _ = folder
    per = defaultdict(Counter)
    for r in rows:
        if r["artist"] is not None and B.norm_name(r["artist"]):
            per[B.norm_name(r["artist"])][r["artist"]] += 1
    want = []
    for norm, spellings in per.items():
        display = min(spellings, key=lambda s: (-spellings[s], s.encode("utf-8")))
        want.append((norm, len(spellings), sum(spellings.values()), display))
    assert_same_bag(rows_of(songs.normalize_artist_names(spark, root).collect()), want, "normalize")


def test_normal_form_laws(spark):
    import unicodedata

    from pyspark.sql import functions as F

    from tunefeed.functions import norm_name

    names = ["Mérren Dexis", "THE  Marrow Lanterns ", "zero​width", "ﬁre", "Ǆemal"]
    variants = [(n, v) for n in names for v in (n, n.upper(), unicodedata.normalize("NFD", n), n.lower())]
    df = spark.createDataFrame(variants, "name string, variant string")
    got = df.select("name", norm_name("variant").alias("f")).groupBy("name").agg(F.countDistinct("f")).collect()
    assert all(r[1] == 1 for r in got)


def test_top_artists_and_spans(spark, folder):
    root, _, valid = folder
    per = Counter(r["na"] for r in valid if r["na"])
    counts = sorted(per.values(), reverse=True)
    want = [(1 + sum(1 for c in per.values() if c > n), a, n) for a, n in per.items()]
    want = [w for w in want if w[0] <= 10]
    assert_same_bag(rows_of(songs.top_artists_by_song_count(spark, root, max_year=MAX_YEAR).collect()), want, "top")
    assert len(want) >= min(10, len(counts))

    per_dec = defaultdict(Counter)
    for r in valid:
        if r["na"]:
            per_dec[r["y"] // 10 * 10][r["na"]] += 1
    want = []
    for d, c in per_dec.items():
        for a, n in c.items():
            rank = 1 + sum(1 for m in c.values() if m > n)
            if rank <= 3:
                want.append((d, rank, a, n))
    assert_same_bag(rows_of(songs.top_artists_per_decade(spark, root, max_year=MAX_YEAR).collect()), want, "decade")

    spans = defaultdict(list)
    for r in valid:
        if r["na"]:
            spans[r["na"]].append(r)
    want = []
    for a, rs in spans.items():
        ys = [r["y"] for r in rs]
        want.append((a, min(ys), max(ys), max(ys) - min(ys), len(rs), len({r["title"] for r in rs})))
    assert_same_bag(rows_of(songs.artist_active_span(spark, root, max_year=MAX_YEAR).collect()), want, "span")


def test_approx_distinct_artists(spark, folder):
    root, _, valid = folder
    exact = defaultdict(set)
    records = Counter()
    for r in valid:
        records[r["y"]] += 1
        if r["na"]:
            exact[r["y"]].add(r["na"])
    got = {r["year"]: r for r in analytics.approx_distinct_artists_per_year(spark, root, max_year=MAX_YEAR).collect()}
    assert set(got) == set(records)
    for y, n in records.items():
        assert got[y]["records"] == n
        e = len(exact[y])
        est = got[y]["artists_est"]
        if e < 100:
            assert est == e
        else:
            assert abs(est - e) <= 0.05 * e


def test_approx_quartiles(spark, folder):
    root, _, valid = folder
    years = defaultdict(list)
    for r in valid:
        years[B.norm_theme(r["theme"])].append(r["y"])
    got = analytics.approx_year_quantiles_by_theme(spark, root, max_year=MAX_YEAR).collect()
    assert {r["theme"] for r in got} == set(years)
    for r in got:
        ys = sorted(years[r["theme"]])
        n = len(ys)
        assert r["records"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            positions = [i + 1 for i, y in enumerate(ys) if y == v]
            assert positions, (r["theme"], q, v)
            assert min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n)


def test_approx_top_artists(spark, folder):
    root, _, valid = folder
    per = Counter(r["na"] for r in valid if r["na"])
    n = sum(per.values())
    got = {r["norm_artist"]: r["records_est"] for r in analytics.approx_top_artists(spark, root, max_year=MAX_YEAR).collect()}
    for a, c in per.items():
        if c >= 0.01 * n:
            assert a in got and abs(got[a] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert a not in got


def test_sample_is_stratified_and_reproducible(spark, folder):
    root, _, valid = folder
    f = 0.1
    a = analytics.sample_songs_by_theme(spark, root, fraction=f, seed=11, max_year=MAX_YEAR).collect()
    b = analytics.sample_songs_by_theme(spark, root, fraction=f, seed=11, max_year=MAX_YEAR).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = [(r["object_id"], r["line_no"]) for r in a]
    assert len(keys) == len(set(keys))
    per = Counter(B.norm_theme(r["theme"]) for r in valid)
    kept = Counter(r["theme"] for r in a)
    for theme, n in per.items():
        assert abs(kept[theme] - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_credit_components(spark, folder):
    import re

    root, _, valid = folder
    credits = set()
    for r in valid:
        parts = [B.norm_name(p) for p in re.split(r" feat\. | x ", r["artist"])]
        parts = tuple(sorted({p for p in parts if p}))
        if parts:
            credits.add(parts)
    nodes = {p for c in credits for p in c}
    edges = [(c[0], p) for c in credits for p in c[1:]]
    comp = B.components(nodes, edges)
    want = [(n, m, s) for n, (m, s) in comp.items()]
    assert_same_bag(rows_of(analytics.artist_credit_components(spark, root, max_year=MAX_YEAR).collect()), want, "cc")


def test_near_duplicate_titles(spark, folder):
    root, _, valid = folder
    forms = defaultdict(set)
    for r in valid:
        if r["na"]:
            f = B.title_form(r["title"])
            if f:
                forms[r["na"]].add(f)
    want = []
    for artist, fs in forms.items():
        fs = sorted(fs)
        by_len = defaultdict(list)
        for f in fs:
            by_len[len(f)].append(f)
        edges = []
        for f in fs:
            for g in by_len[len(f)] + by_len[len(f) + 1]:
                if f < g or len(g) > len(f):
                    if B.within_one_edit(f, g):
                        edges.append((f, g))
        comp = B.components(fs, edges)
        want += [(artist, f, m, s) for f, (m, s) in comp.items()]
    got = rows_of(analytics.near_duplicate_title_groups(spark, root, max_year=MAX_YEAR).collect())
    assert_same_bag(got, want, "near duplicates")


def test_near_duplicate_edges_on_made_up_titles(spark):
    from tunefeed.operators.similarity import one_edit_edges

    long_a = "x" * 150 + "tail"
    titles = [
        "abc", "abd", "ab", "abcd", "xabc", "bac", "cab", "zzz", "zz", "a",
        long_a, long_a[:-1], long_a + "s", "y" + long_a[1:], long_a[:70] + long_a[71:],
        "é", "e", "ée",
    ]
    forms = spark.createDataFrame([("g", t) for t in titles], "grp string, form string")
    edges = one_edit_edges(forms, "grp", "form").collect()
    got = B.components(titles, [(r["src"], r["dst"]) for r in edges])
    want = B.components(titles, [(a, b) for a in titles for b in titles if a < b and B.within_one_edit(a, b)])
    assert got == want


def test_theme_prediction(spark, folder):
    root, rows, _ = folder
    reports = []
    out = analytics.predict_missing_theme(spark, root, report=reports.append).collect()
    missing = {(r["object_id"], r["line_no"]) for r in rows if B.norm_theme(r["theme"]) is None}
    assert {(r["object_id"], r["line_no"]) for r in out} == missing
    assert all(r["theme"] for r in out)
    acc, base = [float(x.strip(",")) for x in reports[0].split() if x.strip(",").replace(".", "").isdigit()]
    assert acc >= base + 0.1


def test_catalogue_merge_is_idempotent_and_order_free(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from tunefeed.operators.catalogue import SongCatalogue
    from tunefeed.plans.table import catalog_partitions, stored_rows

    root, _, _ = folder
    catalog = catalog_partitions(spark, root).select("batch_id", "added_at")
    rows = stored_rows(spark, root).join(catalog, "batch_id")
    all_at_once = SongCatalogue(spark, str(tmp_path / "a"))
    all_at_once.merge(rows)
    assert all_at_once.merge(rows) is False
    one_by_one = SongCatalogue(spark, str(tmp_path / "b"))
    for (bid,) in sorted(catalog.select("batch_id").collect(), reverse=True):
        one_by_one.merge(rows.where(F.col("batch_id") == bid))
    one_by_one.merge(rows.where(F.col("batch_id") == bid))
    a = rows_of(all_at_once.read().collect())
    assert_same_bag(rows_of(one_by_one.read().collect()), a, "order")

    tables = {r["batch_id"]: r["added_at"] for r in load(root, "table_partitions")}
    per = defaultdict(list)
    for r in load(root, "song_table"):
        if r["batch_id"] in tables and r["artist"] is not None and r["title"] is not None:
            na, nt = B.norm_name(r["artist"]), B.norm_name(r["title"])
            if na and nt:
                per[(na, nt)].append(r)
    want = []
    for (na, nt), rs in per.items():
        years = [r["year"] for r in rs if r["year"] is not None]
        bids = {r["batch_id"] for r in rs}
        last = max(bids, key=lambda b: (tables[b], b))
        want.append((na, nt, min(years) if years else None, len(bids), last))
    assert_same_bag(a, want, "catalogue")
    assert_same_bag(rows_of(warehouse.merge_songs_into_catalog(spark, root).collect()), want, "job")
