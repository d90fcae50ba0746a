"""Sharding, exact duplicates, quality rules and packing on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunefeed.llm.common import number_within
from tunefeed.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tunefeed.llm.packing import fullest_combination, pack_pieces, plan_bins
from tunefeed.llm.quality import assess_documents
from tunefeed.llm.sharding import assign_shards, jump_shard
from tunefeed.llm.tokens import letters_encoder, token_pieces, word_encoder

DOCS = "doc_id long, text string"


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    placed = assign_shards(rows, "doc_id", 7).collect()
    assert all(r.grown_shard in (r.shard, 7) for r in placed)
    assert 250 < sum(r.grown_shard == 7 for r in placed) < 500
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and min(sizes.values()) > 330
    for shard, n in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    fewer = rows.select(jump_shard(F.col("doc_id"), 1).alias("s")).distinct().collect()
    assert [r.s for r in fewer] == [0]


def test_shards_of_null_and_repeated_keys_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (5,)], "doc_id long")
    placed = assign_shards(rows, "doc_id", 3).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 4
    assert len({r.shard for r in placed if r.doc_id is None}) == 1
    assert assign_shards(rows.limit(0), "doc_id", 3).collect() == []


def test_numbering_is_gapless_over_many_chunks(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") < 400, 1).otherwise(2).alias("g"))
    numbered = number_within(rows, "g", ["id"], "n", rows_per_chunk=20).collect()
    assert sorted(r.n for r in numbered if r.g == 1) == list(range(400))
    assert sorted(r.n for r in numbered if r.g == 2) == list(range(100))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hash_fn", [None, lambda text: F.length(text)], ids=["md5", "colliding"])
def test_exact_duplicates(spark, keep, hash_fn):
    texts = {1: "Abc", 2: "aBC", 3: "abd", 4: None, 5: "", 6: "É", 7: "é", 8: "abc", 9: "x" * 50_000, 10: "X" * 50_000}
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("keep_id", F.lit(0))
    found = exact_duplicates(docs, keep=keep, **({"hash_fn": hash_fn} if hash_fn else {})).collect()
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    assert len(found) == len(texts)
    for r in found:
        group = [i for i in texts if lower[i] == lower[r.doc_id]]
        best = min(group) if keep == "smallest" else max(group)
        digest = hashlib.sha256(lower[r.doc_id].encode()).hexdigest()
        assert tuple(r) == (r.doc_id, best, len(group), r.doc_id == best, digest)


def test_dropping_exact_duplicates_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (None, "b"), (3, None)], DOCS)
    assert sorted(drop_exact_duplicates(docs).collect(), key=str) == sorted([(1, "a"), (None, "b"), (3, None)], key=str)


def counted(text):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdict(spark):
    # Made-up words, so that no window repeats.
    prose = "\n".join(" ".join(f"word{chr(97 + n)}{chr(97 + k)}" for k in range(9)) + "." for n in range(12))
    texts = {
        1: prose,
        2: prose + "\n" + "Home | News | About | Contact\n" * 60,
        3: "one two three one two three",
        4: None,
        5: " \n\t",
        6: "a b a b a b c\n\na b a b a b c\nÉé x #1",
        7: prose.replace(" ", " *** "),
        8: "word " * 20_000,
    }
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("kept", F.lit("old"))
    found = {r.doc_id: r for r in assess_documents(docs).collect()}
    for i, text in texts.items():
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text or ""), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [i for i in texts if found[i].kept] == [1]
    assert found[2].clean_text == prose
    assert assess_documents(docs.limit(0)).collect() == []


def test_quality_of_scripts_without_case(spark):
    lines = ["هذا الكتاب جديد وجميل جدا.", "هل قرأت هذا الكتاب الجديد اليوم؟", "यह किताब नई और बहुत सुंदर है।", "הספר הזה חדש ויפה מאוד מאוד."]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate([*lines, "THIS IS A LINE OF SHOUTING."])], DOCS)
    found = {r.doc_id: r.clean_text for r in assess_documents(docs).collect()}
    assert found == {**dict(enumerate(lines)), 4: ""}


def test_fullest_combination_against_all_subsets():
    rng = np.random.default_rng(3)
    for _ in range(60):
        items, room = rng.integers(1, 30, 8).tolist(), int(rng.integers(1, 90))
        best = max(s for m in range(256) if (s := sum(x for k, x in enumerate(items) if m >> k & 1)) <= room)
        chosen = fullest_combination(Counter(items), room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(items)


def test_bins_use_every_piece_once():
    histogram = {1: 7, 3: 500, 5: 20, 8: 31, 10: 4}
    runs = plan_bins(histogram, 10)
    assert plan_bins({}, 10) == []
    for length, n in histogram.items():
        assert sum(1 for r in runs if r.length == length) and max(r.first for r in runs if r.length == length) < n
    with pytest.raises(ValueError):
        plan_bins({11: 1}, 10)


def test_packed_pieces_lie_gapless(spark):
    rng = np.random.default_rng(4)
    lengths = [*rng.integers(1, 65, 300).tolist(), *[40] * 200]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece long, length int")
    bins: dict[int, list] = {}
    for r in pack_pieces(pieces, ["piece"], 64).collect():
        assert r.length == lengths[r.piece]
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(map(len, bins.values())) == 500
    assert pack_pieces(pieces.limit(0), ["piece"], 64).collect() == []


def test_token_pieces_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up text with odd letters, contractions and a special token's name.
    texts = {
        1: "It's THE ŠTRASSE's éX ΑΣ. İx <|endoftext|> a\tb\r\nd 12.5% don't!'s (q)'s",
        2: None,
        3: "",
        4: "many words " * 400,
        5: "ab cd ef 日本語 ² x².",
    }
    found: dict[int, list] = {}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    for r in token_pieces(docs, path, 100).withColumn("crc", F.crc32("ids")).orderBy("doc_id", "piece").collect():
        assert r.crc == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        assert (r.piece, r.start) == (len(found.get(r.doc_id, [])) // 100, len(found.get(r.doc_id, [])))
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert word_encoder(path)("") == b""


def test_new_words_are_merged_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, merged = Tokenizer.from_file(path), letters_encoder(path, "</w>")
    rng = np.random.default_rng(9)
    # Made-up words.
    alphabets = ["a", "ab", "aeiounrstl", "абвеост", "éèßao", "日本語の", "ABÇdéΣσ", "e\u0301o"]
    words = ["".join(rng.choice(list(letters), rng.integers(1, 14))) for letters in alphabets for _ in range(1000)]
    ids = [encoding.ids for encoding in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [np.frombuffer(word_encoder(path)(word), "<u4").tolist() for word in words] == ids
    plain = [(word, i) for word, i in zip(words, ids) if word.isalpha() and word == tokenizer.normalizer.normalize_str(word)]
    assert len(plain) > 5000 and all(np.frombuffer(merged(word), "<u4").tolist() == i for word, i in plain)


def test_rows_with_a_repeated_id_go_by_their_own_text(spark):
    docs = spark.createDataFrame([(3, "a"), (5, "A"), (5, "unique text"), (None, "b"), (6, "B")], DOCS)
    assert {(r.doc_id, r.text) for r in drop_exact_duplicates(docs).collect()} == {(3, "a"), (5, "unique text"), (6, "B")}
