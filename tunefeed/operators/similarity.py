"""Near-duplicate title spellings: pairs within one edit, found without
comparing all pairs.

Two distinct strings are within Levenshtein distance 1 exactly when one is
the other with one character removed, or both become the same string when
the character at the same position is removed (a substitution). So every
string is listed with its one-deletion variants, keyed by a hash of the
variant, its length and the deleted position:

* strings sharing a (variant, position) key are pairwise one substitution
  apart; each such key links its strings to the smallest of them;
* a string whose variant equals another string (position 0 stands for the
  string itself) is that string plus one character; such keys link the
  longer strings to the shorter one.

Each key links its members through one of them, so edges grow with the
number of keys, never with pairs. Building every variant would cost the square
of a string's length, so a vectorized pandas UDF derives all variant hashes
from prefix and suffix sums of a polynomial hash in linear time.

Every candidate edge is re-checked with an exact edit distance, so a hash
collision can only drop an edge, never add a wrong one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tunefeed.session import checkpointed


def _linked(keys: DataFrame, group: str, ident: str = "_id") -> DataFrame:
    """Edges (group, src, dst) of form ids from their deletion keys.

    Substitutions: rows sharing (variant, position) link to the smallest id
    among them. Insertions: rows whose variant is another whole form link to
    it. Both come from windows over one shuffle by (group, variant): the
    finer (variant, position) window reuses that partitioning.
    """
    by_variant = Window.partitionBy(group, "h1", "h2")
    by_position = Window.partitionBy(group, "h1", "h2", "pos")
    marked = (
        keys.withColumn("short", F.max(F.when(F.col("pos") == 0, F.col(ident))).over(by_variant))
        .withColumn("hub", F.min(ident).over(by_position))
        .where(F.col("pos") > 0)
    )
    me = F.col(ident)
    candidates = F.array(
        F.when(me != F.col("hub"), F.struct(F.col("hub").alias("src"), me.alias("dst"))),
        F.when(F.col("short").isNotNull() & (F.col("short") != me), F.struct(F.col("short").alias("src"), me.alias("dst"))),
    )
    edges = marked.select(group, F.explode(F.filter(candidates, lambda e: e.isNotNull())).alias("e"))
    return edges.select(group, "e.src", "e.dst")


# Two polynomial hashes modulo primes below 2^31 (with their bases) make
# one 62-bit key per variant; products of two residues fit in 64 bits.
_HASHES = ((2147483647, 911382323), (2147483629, 972663749))


def make_variant_hasher():
    """A function text -> int64 array: the hash of ``text`` (index 0) and of
    ``text`` without its i-th character (index i, 1-based), computed from
    prefix and suffix sums in O(len) time.

    Everything it needs lives in this closure, so Spark ships it to Python
    workers by value; the workers need only numpy.
    """
    hashes = _HASHES
    tables: dict = {}

    def powers(p: int, b: int, size: int):
        table = tables.get((p, b))
        if table is None or len(table) < size:
            values = [1]
            for _ in range(max(size, 1024) - 1):
                values.append(values[-1] * b % p)
            table = np.array(values, dtype=np.int64)
            tables[(p, b)] = table
        return table

    def variant_hashes(text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64) + 1
        n = len(codes)
        out = np.zeros(n + 1, dtype=np.int64)
        for shift, (p, b) in zip((31, 0), hashes):
            terms = codes * powers(p, b, n + 1)[n - 1 - np.arange(n)] % p
            csum = np.cumsum(terms)
            total = int(csum[-1]) % p if n else 0
            before = np.concatenate(([0], csum[:-1])) % p
            after = (csum[-1] - csum) % p if n else csum
            variants = (before * pow(b, p - 2, p) % p + after) % p
            out[0] |= total << shift
            out[1:] |= variants << shift
        return out

    return variant_hashes


def _variant_hash_udf():
    hasher = make_variant_hasher()

    def hash_all(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hasher(t).tolist())

    return F.pandas_udf(hash_all, ArrayType(LongType()))


def deletion_keys(forms: DataFrame, group: str, form: str, ident: str = "_id") -> DataFrame:
    """(group, id, pos, h1, h2): one row per one-deletion variant of each form.

    Only hashes of a variant are kept, so key rows stay small however long the
    form. ``pos`` is the deleted character, 0 for the whole form; h1 carries the variant's length so that the key spaces of different
    lengths never meet; h2 is the 62-bit polynomial hash.
    """
    hashed = forms.select(
        group, ident, F.length(form).alias("_len"),
        F.posexplode(_variant_hash_udf()(F.col(form))).alias("pos", "h2"),
    )
    length = F.col("_len") - F.when(F.col("pos") > 0, 1).otherwise(0)
    return hashed.select(group, ident, F.col("pos").cast("int").alias("pos"), length.cast("long").alias("h1"), "h2")


def one_edit_edges(forms: DataFrame, group: str, form: str) -> DataFrame:
    """Edges (group, src, dst) between forms of a group at edit distance one.

    Not every such pair becomes an edge, but every pair is connected through
    edges, which is what grouping by connected components needs. Forms are
    distinct within a group and are referred to by a 64-bit hash of
    (group, form) while keys are matched.
    """
    ided = forms.select(group, form, F.xxhash64(group, form).alias("_id"))
    # Stored once, so that the joins below are planned from their measured size.
    ids = checkpointed(_linked(deletion_keys(ided, group, form), group).distinct())
    src = ided.select(group, F.col("_id").alias("src"), F.col(form).alias("src_form"))
    dst = ided.select(group, F.col("_id").alias("dst"), F.col(form).alias("dst_form"))
    edges = ids.join(src, [group, "src"]).join(dst, [group, "dst"]).select(
        group, F.col("src_form").alias("src"), F.col("dst_form").alias("dst")
    )
    close = F.levenshtein("src", "dst", 1).between(0, 1)
    return edges.where((F.col("src") != F.col("dst")) & close).distinct()
