"""Ready jobs over a tables folder: ``job(spark, tables) -> DataFrame``.

Each job reads a whole table, runs one operator with production settings and
returns one row per document (or piece), with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.llm.common import stored
from tunefeed.llm.exact_dedup import exact_duplicates
from tunefeed.llm.html_text import render_pages
from tunefeed.llm.language import language_of, train_language_model
from tunefeed.llm.near_dedup import near_duplicates
from tunefeed.llm.packing import pack_pieces
from tunefeed.llm.pii import replace_private_data
from tunefeed.llm.quality import assess_documents
from tunefeed.llm.ranked_search import best_documents
from tunefeed.llm.segmentation import piece_log_probabilities, segmentations, spelled_text
from tunefeed.llm.sharding import assign_shards
from tunefeed.llm.token_alignment import aligned_documents, encoded_documents, token_pairs
from tunefeed.llm.tokens import token_pieces
from tunefeed.llm.vector_search import best_inner_products
from tunefeed.sources.tables import read_table


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents dealt to 16 shards by their id, with size and checksum of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def documents_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, told by a checksum of their id, is held out of
    learning, so that accuracy can be measured on it.
    """
    docs = read_table(spark, tables, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def documents_with_surrogates(spark: SparkSession, tables: str, key: str = "corpus") -> DataFrame:
    """Every document with its private data replaced by surrogates.

    Pass a secret ``key`` when the result leaves your hands.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return replace_private_data(docs, key)


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with equal texts; the largest id of each group stays."""
    return exact_duplicates(read_table(spark, tables, "documents"), keep="largest")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-text counts and the line-first verdict for every document."""
    return assess_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by three quarters or more."""
    return near_duplicates(read_table(spark, tables, "documents"))


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Documents as token pieces, packed into sequences of ``capacity`` ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Ids
    are kept as a checksum only.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), ["doc_id", "piece"], capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_sequences(read_table(spark, tables, "documents"))


def segmented_documents(spark: SparkSession, tables: str, model_path: str | None = None, n: int = 3) -> DataFrame:
    """The ``n`` best ways to spell every document with a model's pieces.

    Per document: the number of ids and their checksum for each way, best
    first, the scores, and whether the best ids spell the text again. Scores
    are log probabilities, learned from the same documents. The model defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.withColumn("best", segmentations(F.col("text"), path, n, piece_log_probabilities(docs, path)))
    return found.select(
        "doc_id",
        F.transform("best", lambda s: (F.octet_length(s["ids"]) / 4).cast("long")).alias("n_ids"),
        F.transform("best", lambda s: F.crc32(s["ids"])).alias("ids_crc32"),
        F.col("best.score").alias("scores"),
        (spelled_text(F.get("best", F.lit(0))["ids"], path) == F.col("text")).alias("round_trip"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page."""
    return render_pages(read_table(spark, tables, "pages")).select("page_id", "url", "text")


def nearest_vectors(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` best neighbours of every twentieth vector among all others.

    Components are scaled by 64 and rounded down, so that scores are exact
    integers. Vectors with a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = read_table(spark, tables, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector")
    )
    return best_inner_products(rows.where(F.col("vec_id") % 20 == 0), rows, k)


def matching_documents(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return best_documents(read_table(spark, tables, "benchmark"), read_table(spark, tables, "documents"), k)


def aligned_tokens(spark: SparkSession, tables: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document.

    The tokenizers default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``. The groups are kept as a checksum only.
    """
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = stored(encoded_documents(read_table(spark, tables, "documents"), a_path, b_path), "encoded-documents", compression="zstd")
    pairs = stored(token_pairs(encoded, a_path, b_path), "token-pairs")
    return aligned_documents(encoded, pairs, a_path, b_path).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
