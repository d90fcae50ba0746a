"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group closes; inside a group, tokens that overlap are linked. Counted over all
documents, the links tell which id of one vocabulary stands for which of the other.

Most groups are one token against one with the same bytes. Which id that is
can be read from a table made once from the vocabularies, so these links are
counted in one vector as long as the vocabulary. Only links of irregular groups
are counted pair by pair and shuffled, added up within each task before.

Texts are tokenized once, and their ids stored. Documents then look up the counts
of their links in slices of the pair table, so no task holds more than one slice.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefeed.llm.common import stored

# How texts are cut before merging, for vocabularies of the byte-level kind.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# A single space between other characters: both tokenizers start a token there.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

WORDS_AT_A_TIME = 64
TEXTS_AT_A_TIME = 256
PAIRS_IN_MEMORY = 2**22


def byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """The bytes of every mergeable token in a tokenizer file of the byte-level kind.

    Such files write each byte as one letter: visible Latin-1 characters stand for
    themselves, the other bytes in order for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = visible + [b for b in range(256) if b not in visible]
    byte_of = {chr(b if i < len(visible) else 256 + i - len(visible)): b for i, b in enumerate(letters)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["id"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.get, token)): i for token, i in content["model"]["vocab"].items() if i not in special}


def as_string(text: bytes | None) -> str:
    """A text's characters; none for null and for bytes that are no UTF-8."""
    try:
        return (text or b"").decode()
    except UnicodeDecodeError:
        return ""


class Tokenizers:
    """A byte-level tokenizer file (A) and a SentencePiece model (B), with the bytes of their tokens.

    Words repeat a lot, so up to ``remembered`` of them are kept with their ids.
    New words of a batch are tokenized in one go.
    """

    def __init__(self, a_path: str, b_path: str, remembered: int = 150_000):
        import regex
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        vocabulary = byte_level_vocabulary(a_path)
        self.split = regex.compile(BYTE_LEVEL_SPLIT).findall
        self.a = Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        # For parts that are cut already.
        self.merge = Encoding("a", pat_str="(?s:.+)", mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # The B id with the same bytes as each A id, or -1. Pieces go before single bytes.
        ids = sorted(range(len(pieces)), key=self.b.is_byte, reverse=True)
        same = {self.b_bytes[i]: i for i in ids}
        self.same = np.array([same.get(token, -1) for token in self.a_bytes])
        self.words = (lambda text: [text]) if any(re.search("[^▁]▁", piece) for piece in pieces) else BETWEEN_WORDS.split
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.remembered = remembered

    def spell(self, a: list[int], b: list[int], text: bytes) -> bool:
        return b"".join([self.a_bytes[i] for i in a]) == text == b"".join([self.b_bytes[i] for i in b])

    def learn(self, words: list[str]) -> None:
        """Tokenize new words, most of them together as one text with single spaces between them."""
        plain = [word for word in words if word and len(word) < 1000 and word == word.strip()]
        texts = [" ".join(plain[at : at + WORDS_AT_A_TIME]) for at in range(0, len(plain), WORDS_AT_A_TIME)]
        text = " " + " ".join(texts)
        a, b = self.a(text), [i for ids in self.b.encode(texts, num_threads=1) for i in ids]
        if plain and self.spell(a, b, text.encode()):
            ends = np.cumsum([len(word.encode()) + 1 for word in plain])
            parts = []
            for ids, lengths in ((a, self.a_lengths), (b, self.b_lengths)):
                ids = np.array(ids, "<u4")
                cuts = 4 * (np.searchsorted(np.cumsum(lengths[ids]), ends) + 1)
                own = ids.tobytes()
                parts.append([own[begin:end] for begin, end in pairwise([0, *cuts.tolist()])])
            self.known.update(zip(plain, zip(*parts)))
        for word in words:
            if word not in self.known:
                a, b = [i for part in self.split(" " + word) for i in self.merge(part)], self.b.encode(word)
                spelled = self.spell(a, b, (" " + word).encode())
                self.known[word] = (np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()) if spelled else None

    def encode(self, texts: list[bytes | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both tokenizers as unsigned 32-bit integers; none where either does not spell the text."""
        split = [self.words(string) if string else [] for string in map(as_string, texts)]
        if len(self.known) > self.remembered:
            self.known.clear()
        self.learn(list({word for words in split for word in words} - self.known.keys()))
        found = []
        for words in split:
            ids = [self.known[word] for word in words]
            a, b = zip(*ids) if ids and None not in ids else ((), ())
            found.append((b"".join(a), b"".join(b)))
        return found


@lru_cache(maxsize=1)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """One pair of tokenizers per worker, which keeps the words it knows from task to task."""
    return Tokenizers(a_path, b_path)


class Links(NamedTuple):
    """The links of some documents, in text order."""

    document: np.ndarray
    pair: np.ndarray  # A id * size of vocabulary B + B id
    a_group: np.ndarray  # the group of every A token
    b_group: np.ndarray


def links_of(own: Tokenizers, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray) -> Links:
    """Links between ids ``a`` and ``b`` of documents with ``a_counts`` A tokens each.

    Every byte where a token ends closes one link: that of the two tokens around it.
    """
    a_ends, b_ends = np.cumsum(own.a_lengths[a]), np.cumsum(own.b_lengths[b])
    size = int(a_ends[-1]) if len(a_ends) else 0
    ends_a, ends_b = np.zeros((2, size + 1), bool)
    ends_a[a_ends], ends_b[b_ends] = True, True
    ends = np.flatnonzero(ends_a | ends_b)
    ends_a, ends_b = ends_a[ends], ends_b[ends]
    both = ends_a & ends_b
    group = np.cumsum(both) - both
    document_ends = np.concatenate([[0], a_ends])[np.cumsum(a_counts)]
    per_document = np.diff(np.searchsorted(ends, document_ends, "right"), prepend=0)
    pair = a[np.cumsum(ends_a) - ends_a] * len(own.b_bytes) + b[np.cumsum(ends_b) - ends_b]
    return Links(np.repeat(np.arange(len(a_counts)), per_document), pair, group[ends_a], group[ends_b])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values))


def encoded_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column with ``a_ids`` and ``b_ids``, unsigned 32-bit integers.

    A text that is null or empty, or that a tokenizer changes, has no ids. Strings
    of special tokens in a text are plain text. Tokenizer files are read on the
    executors, so their paths must be valid there.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(a_path, b_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(at, TEXTS_AT_A_TIME)
                ids = own.encode(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(x, pa.binary()) for x in zip(*ids))], [id_col, "a_ids", "b_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(encode, f"`{id_col}` {kind}, a_ids binary, b_ids binary")


class Tokens(NamedTuple):
    """The ids of some documents in a row, and how many each document has."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_A_TIME):
            batch = whole.slice(at, TEXTS_AT_A_TIME)
            columns = [batch[name].to_pylist() for name in ("a_ids", "b_ids")]
            ids = [np.frombuffer(b"".join(values), "<u4").astype(np.int64) for values in columns]
            yield batch, Tokens(*ids, *(np.array([len(v) // 4 for v in values]) for values in columns))


def token_pairs(encoded: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every linked pair of ids: ``a_id``, ``b_id``, ``docs`` (documents that hold it linked) and ``best``.

    ``best`` marks the pairs with the highest count of their A id, ties included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(a_path, b_path)
        width, every = len(own.b_bytes), len(own.a_bytes) * len(own.b_bytes)
        regular, irregular = np.zeros(len(own.a_bytes), np.int64), []

        def rows(a: np.ndarray, b: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(docs, pa.int64())], ["a_id", "b_id", "docs"])

        for _, tokens in _parts(batches):
            links = links_of(own, tokens.a, tokens.b, tokens.a_counts)
            pairs = runs(links.document * every + links.pair)[0] % every
            same = own.same[pairs // width] == pairs % width
            regular += np.bincount(pairs[same] // width, minlength=len(regular))
            irregular.append(pairs[~same])
            if sum(map(len, irregular)) > PAIRS_IN_MEMORY:
                pairs, docs = runs(np.concatenate(irregular))
                yield rows(pairs // width, pairs % width, docs)
                irregular.clear()
        if irregular:
            pairs, docs = runs(np.concatenate(irregular))
            yield rows(pairs // width, pairs % width, docs)
        held = np.flatnonzero(regular)
        yield rows(held, own.same[held], regular[held])

    counted = encoded.select("a_ids", "b_ids").mapInArrow(count, "a_id int, b_id int, docs long")
    totals = counted.groupBy("a_id", "b_id").agg(F.sum("docs").alias("docs"))
    return totals.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a_id")))


def aligned_documents(
    encoded: DataFrame, pairs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", pairs_at_a_time: int = PAIRS_IN_MEMORY
) -> DataFrame:
    """How each document's tokens align: the id column, and

    ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links;
    ``n_best``: links that are the best of their A id; ``count_sum``: the counts of
    all links added up; ``groups``: the ids of every group, as ``a1,a2|b1;a3|b2``.

    ``encoded`` and ``pairs`` (from ``encoded_documents`` and ``token_pairs``) are
    read several times, so pass stored tables. A document without ids has zeros
    and an empty ``groups``.
    """
    slices = max(1, math.ceil(pairs.count() / pairs_at_a_time))
    sliced = pairs.withColumn("slice", F.pmod(F.xxhash64("a_id", "b_id"), F.lit(slices)))
    zero = F.lit(0).cast("long")
    found = encoded.select(id_col, "a_ids", "b_ids", zero.alias("n_best"), zero.alias("count_sum"))
    for number in range(slices):
        if number:
            found = stored(found, "aligned-documents", compression="zstd")
        found = _add_counts(found, sliced.where(F.col("slice") == number), a_path, b_path, last=number == slices - 1)
    return found


def _add_counts(found: DataFrame, pairs: DataFrame, a_path: str, b_path: str, last: bool) -> DataFrame:
    """Add what one slice of the pair table knows; the ``last`` one turns ids into groups."""
    table = pairs.select("a_id", "b_id", "docs", "best").toArrow()
    a_id, b_id, docs, best = (table[name].to_numpy() for name in ("a_id", "b_id", "docs", "best"))
    key = a_id.astype(np.int64) << 32 | b_id
    order = np.argsort(key)
    # The last entry is no pair, so that a search always ends at an entry.
    values = (np.append(x[order], np.array(end, x.dtype)) for x, end in ((key, 2**62), (docs, 0), (best, False)))
    known = found.sparkSession.sparkContext.broadcast(tuple(values))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(a_path, b_path)
        width, every = len(own.b_bytes), len(own.a_bytes) * len(own.b_bytes)
        keys, docs, best = known.value
        write = GroupWriter(own) if last else None
        for batch, tokens in _parts(batches):
            links = links_of(own, tokens.a, tokens.b, tokens.a_counts)
            pairs, times = runs(links.document * every + links.pair)
            document, pairs = np.divmod(pairs, every)
            wanted = (pairs // width) << 32 | pairs % width
            at = np.searchsorted(keys, wanted)
            here = keys[at] == wanted
            document, times, at = document[here], times[here], at[here]
            sums = [
                batch[name].to_numpy() + np.bincount(document, times * values[at], batch.num_rows).astype(np.int64)
                for name, values in (("n_best", best), ("count_sum", docs))
            ]
            columns = {batch.schema.names[0]: batch.column(0)}
            if last:
                columns |= write(tokens, links)
            else:
                columns |= {"a_ids": batch["a_ids"], "b_ids": batch["b_ids"]}
            yield pa.RecordBatch.from_pydict(columns | {"n_best": sums[0], "count_sum": sums[1]})

    id_field = f"`{found.columns[0]}` {found.dtypes[0][1]}"
    own = "n_a long, n_b long, n_groups long, n_links long, groups string" if last else "a_ids binary, b_ids binary"
    return found.mapInArrow(add, f"{id_field}, {own}, n_best long, count_sum long")


class GroupWriter:
    """Writes the groups of documents as text, and counts what they hold."""

    def __init__(self, own: Tokenizers):
        # Every id with the marks that can follow it.
        self.a_names = np.array([[f"{i}{mark}" for mark in ",|"] for i in range(len(own.a_bytes))], object)
        self.b_names = np.array([[f"{i}{mark}" for mark in ",;"] for i in range(len(own.b_bytes))], object)

    def __call__(self, tokens: Tokens, links: Links) -> dict[str, pa.Array]:
        a_last, b_last = (np.diff(group, append=-1) != 0 for group in (links.a_group, links.b_group))
        # A group's A tokens come first, so each token's place counts those of the other kind before it.
        names = np.empty(len(tokens.a) + len(tokens.b), object)
        names[np.arange(len(tokens.a)) + np.searchsorted(links.b_group, links.a_group)] = self.a_names[tokens.a, a_last.astype(int)]
        names[np.arange(len(tokens.b)) + np.searchsorted(links.a_group, links.b_group, "right")] = self.b_names[tokens.b, b_last.astype(int)]
        ends = np.cumsum(tokens.a_counts + tokens.b_counts).tolist()
        names = names.tolist()
        texts = ["".join(names[begin:end])[:-1] for begin, end in zip([0, *ends], ends)]
        n_links = np.bincount(links.document, minlength=len(ends))
        n_groups = tokens.a_counts + tokens.b_counts - n_links
        numbers = {"n_a": tokens.a_counts, "n_b": tokens.b_counts, "n_groups": n_groups, "n_links": n_links}
        return {name: pa.array(values, pa.int64()) for name, values in numbers.items()} | {"groups": pa.array(texts, pa.string())}
