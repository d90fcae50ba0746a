"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Made-up documents in two languages with a copy, a near copy, junk and an address."""
    rng = random.Random(4)
    words = {"en": "the house and water with many small things from there".split(), "de": "das haus und wasser mit vielen kleinen dingen von dort".split()}
    texts = {i: (" ".join(rng.choices(words[lang], k=60)) + f" {i}", lang) for i, lang in enumerate(["en", "de"] * 20)}
    texts |= {50: (texts[0][0].upper(), "en"), 51: (texts[1][0] + " extra", "de"), 52: ("12345 ?!", None), 53: (None, None)}
    texts[54] = (texts[2][0][::-1] + " ann.07@mail.example.com", None)
    rows = [(i, t, lang, "s", len(t or "")) for i, (t, lang) in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def run_stages(spark, docs) -> dict[str, list]:
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name != "packing":
            assert [f.name for f in docs.schema] == [c.split()[0] for c in COLUMNS.split(", ")]
        rows = docs.collect()
        docs = spark.createDataFrame(rows, docs.schema)
        kept[name] = rows
    return kept


def test_each_stage_takes_effect(spark, documents):
    kept = run_stages(spark, documents)
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert {52, 53} & ids["language"] == set() and set(range(40)) | {50, 51} <= ids["language"]
    assert ids["language"] - ids["exact duplicates"] == {50}
    assert ids["exact duplicates"] - ids["near duplicates"] == {51}
    assert ids["private data"] == ids["near duplicates"] == ids["packing"]
    assert not any("ann.07@" in r.text for r in kept["private data"])
    assert all(r.n_chars == len(r.text) for r in kept["private data"])
    assert sum(r.length for r in kept["packing"]) > 0


def test_a_corpus_without_languages_keeps_its_documents(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == documents.count()
