"""Tokenising texts into pieces of bounded length, in batches on the executors."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tunefeed.llm.token_alignment import byte_level_vocabulary

# Marks that often close a word; a tokenizer with word splitting cuts them off.
CLOSING_MARKS = '.,;:!?"#$%&*)]}|'

PIECES_PER_BATCH = 512


class Remembered(dict):
    """Results of ``find`` by key. Starts anew when it holds ``most`` of them, which bounds its memory."""

    def __init__(self, find: Callable, most: int):
        self.find, self.most = find, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = found = self.find(key)
        return found


def letters_encoder(tokenizer_path: str, word_end: str) -> Callable[[str], bytes] | None:
    """A fast way to the ids of a lower-case word of letters, if the tokenizer file allows it.

    It does if it merges bytes and numbers its tokens in the order of their
    merges: then the pair to merge next is the one whose token has the lowest
    id. Tokens that end a word carry ``word_end`` in the file. Here their last
    byte stands for that: it is turned into one that no lower-case letter has.
    """
    from tiktoken import Encoding

    with open(tokenizer_path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    order = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model.get("merges", [])]
    if not word_end or not order or order != sorted(order) or "ByteLevel" not in str(content["pre_tokenizer"]):
        return None
    closing = {b: b - 32 for b in range(97, 123)} | {b: b - 128 for b in range(128, 192)}
    inner, suffix, ranks = {*closing, *range(192, 256)}, word_end.encode(), {}
    for token, i in byte_level_vocabulary(tokenizer_path).items():
        stem = token.removesuffix(suffix)
        if stem and inner.issuperset(stem):
            if stem != token:
                if stem[-1] not in closing:
                    continue
                stem = stem[:-1] + bytes([closing[stem[-1]]])
            ranks[stem] = i
    merged = Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def encode(word: str) -> bytes:
        data = bytearray(word, "utf-8")
        data[-1] = closing[data[-1]]
        return array("I", merged(bytes(data))).tobytes()

    return encode


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str, remembered: int = 150_000) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    The tokenizer must drop white space, keep a run of letters in one piece
    and rewrite letters one by one; a text's ids are then its words' ids in a
    row. Words repeat a lot, so the ids of up to ``remembered`` ones are kept from
    task to task, and a word of letters goes straight to the merges of the tokenizer's model. A
    text that may hold a special token goes to the tokenizer as a whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    normalized, split, tokenized = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    special = re.compile("|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()) or "(?!)", re.IGNORECASE)
    first = {token.content[:1] for token in tokenizer.get_added_tokens_decoder().values()}
    folds_case = normalized("A") == "a"

    def whole_ids(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    # How the tokenizer writes each letter for its model.
    spelling = Remembered(lambda code: "".join(piece for piece, _ in split(chr(code))), 2**16)
    # What the normalizer makes of each letter.
    rewriting = Remembered(lambda code: normalized(chr(code)), 2**16)
    other_ids = Remembered(whole_ids, 4096)

    def model_ids(letters: str) -> bytes:
        return array("I", [token.id for token in tokenized(letters.translate(spelling))]).tobytes()

    merged_ids = (folds_case and letters_encoder(tokenizer_path, getattr(tokenizer.model, "end_of_word_suffix", ""))) or model_ids
    letters_ids = Remembered(merged_ids, remembered)

    def ids_of(word: str) -> bytes:
        stem = word.rstrip(CLOSING_MARKS)
        if folds_case and stem.isascii():
            plain = stem.lower()
        else:
            plain = stem.translate(rewriting) if is_normalized("NFC", stem) else normalized(stem)
        if not plain.isalpha():
            return other_ids[word]
        return letters_ids[plain] + (other_ids[word[len(stem) :]] if len(stem) < len(word) else b"")

    word_ids = Remembered(ids_of, remembered)

    def encode(text: str) -> bytes:
        if any(mark in text for mark in first) and special.search(text):
            return whole_ids(text)
        return b"".join(map(word_ids.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
) -> DataFrame:
    """Every document as ids ending in ``end_id``, cut into pieces of ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only
    the last piece of a document is shorter than ``capacity``. A null or empty
    text is the end id alone. The tokenizer file is read on the executors, so
    its path must be valid there.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            schema = pa.schema(
                [batch.schema.field(0), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
            )

            def flushed() -> pa.RecordBatch:
                out = pa.RecordBatch.from_arrays(
                    [pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema
                )
                rows.clear()
                return out

            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, part))
                    if len(rows) == PIECES_PER_BATCH:
                        yield flushed()
            if rows:
                yield flushed()

    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(cut, schema)
