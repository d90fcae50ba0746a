"""Vector search, lexical search and token alignment on small made-up rows,
against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunefeed.llm.ranked_search import best_documents, shared_plan
from tunefeed.llm.token_alignment import Tokenizers, aligned_documents, encoded_documents, token_pairs
from tunefeed.llm.vector_search import Shard, best_inner_products

VECTORS = "vec_id long, vector array<long>, score string"


def nearest(queries: dict, rows: dict, k: int) -> list[tuple]:
    found = []
    for query, weights in queries.items():
        scored = sorted((-sum(a * b for a, b in zip(weights, v)), i) for i, v in rows.items() if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [3, 60, 10**6, 10**9], ids=["many ties", "small", "wide", "huge"])
def test_vector_search_finds_what_all_pairs_give(spark, largest):
    rng = random.Random(largest)
    rows = {i: [rng.randrange(-largest, largest + 1) for _ in range(6)] for i in range(300)}
    table = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], VECTORS)
    found = best_inner_products(table.where("vec_id % 20 = 0"), table, 7)
    assert sorted(map(tuple, found.collect())) == nearest({i: v for i, v in rows.items() if i % 20 == 0}, rows, 7)


def test_vector_search_skips_terms_without_losing_rows():
    """Large shards, where most terms of most rows are never looked at."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30_000, 32))
    vectors = np.floor(64 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    vectors[5000:9000] = vectors[5000]
    best = Shard(np.arange(30_000), vectors).search(np.arange(4990, 5010), vectors[4990:5010], 10)
    scores = vectors[4990:5010] @ vectors.T
    scores[np.arange(20), np.arange(4990, 5010)] = -(10**9)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert np.array_equal(best.row.reshape(20, 10), expected)


def test_vector_search_on_odd_rows(spark):
    rows = [(1, [1, 2], ""), (2, [3], ""), (3, None, ""), (4, [1, None], ""), (None, [9, 9], ""), (5, [], ""), (2, [3], "")]
    table = spark.createDataFrame(rows, VECTORS)
    found = best_inner_products(table, table, 5).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 5, 0), (2, 1, 1, 3), (2, 2, 5, 0), (5, 1, 1, 0), (5, 2, 2, 0), (5, 3, 2, 0),
    ]
    assert best_inner_products(table, table.limit(0), 5).collect() == []
    assert best_inner_products(table.limit(0), table, 5).collect() == []


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def matches(items: dict, docs: dict, k: int) -> list[tuple]:
    counts = {i: Counter(terms(t)) for i, t in docs.items() if terms(t)}
    total, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items.items():
        scored = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("terms_at_a_time", [30, 10**6], ids=["in blocks", "at once"])
def test_lexical_search_ranks_as_one_by_one(spark, terms_at_a_time):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["É", "é", "Zug", "zug", "x-y", "_"]

    def text(size: int) -> str:
        return " ".join(rng.choices(words, k=size))

    docs: dict[int, str | None] = {i: text(rng.randrange(1, 60)) for i in range(200)}
    docs |= {200: None, 201: "", 202: "?!", 203: docs[3], 204: text(20_000)}
    items: dict[int, str | None] = {i: text(12) for i in range(25)} | {30: None, 31: "nowhere", 32: docs[3]}
    found = best_documents(
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
        spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("score", F.lit("x")),
        5,
        terms_at_a_time=terms_at_a_time,
    )
    assert sorted(map(tuple, found.collect())) == matches(items, docs, 5)


def test_lexical_search_on_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "b"), (None, "a")], "item_id long, text string")
    found = best_documents(items, docs, 5).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 1), (7, 2, 1)]
    assert best_documents(items.limit(0), docs, 5).collect() == []
    assert best_documents(items, docs.limit(0), 5).collect() == []


def test_shared_plan_adds_up_each_item_from_fewer_parts():
    rng = random.Random(2)
    items = {i: {b"%d" % int(rng.paretovariate(0.5)) for _ in range(30)} for i in range(40)}
    plan = shared_plan(items)
    spelled = {}
    for term, group in plan.groups.items():
        spelled.setdefault(group, []).append(term)
    first = len(spelled)
    for node, (a, b) in enumerate(plan.pairs, first):
        spelled[node] = spelled[a] + spelled[b]
    for item, held in items.items():
        parts = [term for node in plan.items[item] for term in spelled[node]]
        assert len(parts) == len(held) and set(parts) == held
    assert len(plan.pairs) + sum(map(len, plan.items.values())) < sum(map(len, items.values())) / 2


A_FILE, B_FILE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = {
    1: "The quick brown fox", 2: None, 3: "", 4: "the the  the\n\n the\t the", 5: " leading and trailing ", 6: "naïve café 東京 🎵 'tis we'll",
    7: "<|endoftext|> and <s> are plain text </s>", 8: "x" * 30_000, 9: "a\x1c b\x85 c  d e", 10: " " * 200_000 + "end", 11: "▁ under",
    12: "antidisestablishmentarianism, 12345678 3.14159!", 13: "The quick brown fox", 14: "a\0b",
}


def test_token_alignment_against_both_tokenizers(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    plain, pieces, own = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE), Tokenizers(A_FILE, B_FILE)
    plain.encode_special_tokens = True
    links, groups = {}, {}
    for i, text in TEXTS.items():
        a, b = (plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [own.a_bytes[x] for x in a], [own.b_bytes[x] for x in b]
        links[i], groups[i] = [], []
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            continue
        at_a = at_b = 0
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes))
        group = ([a[0]], [b[0]])
        while True:
            links[i].append((a[at_a], b[at_b]))
            end_a, end_b = ends_a[at_a], ends_b[at_b]
            at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
            if end_a == end_b:
                groups[i].append(group)
                group = ([], [])
            if at_a == len(a):
                break
            group[0].extend([a[at_a]] * (end_a <= end_b))
            group[1].extend([b[at_b]] * (end_b <= end_a))
    counts = Counter(link for found in links.values() for link in set(found))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}

    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").withColumn("a_ids", F.lit(0))
    encoded = encoded_documents(docs, A_FILE, B_FILE)
    pairs = token_pairs(encoded, A_FILE, B_FILE)
    assert {(r.a_id, r.b_id): (r.docs, r.best) for r in pairs.collect()} == {p: (n, n == best[p[0]]) for p, n in counts.items()}
    for at_a_time in (10**6, 60):
        for row in aligned_documents(encoded, pairs, A_FILE, B_FILE, pairs_at_a_time=at_a_time).collect():
            own_links, own_groups = links[row.doc_id], groups[row.doc_id]
            assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in own_groups)
            assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in own_groups) for side in (0, 1))
            assert (row.n_groups, row.n_links) == (len(own_groups), len(own_links))
            assert row.n_best == sum(counts[link] == best[link[0]] for link in own_links)
            assert row.count_sum == sum(counts[link] for link in own_links)
    assert token_pairs(encoded.limit(0), A_FILE, B_FILE).collect() == []
