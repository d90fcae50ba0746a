"""Near duplicates by min-max hashing of word shingles.

1. Every text becomes the set of its 5-word shingles, hashed to 64 bits. Texts
   with equal sets form one class, and only the classes go on.
2. Each class is signed: under every permutation of the hash values both the
   smallest and the largest value are kept, which halves the hashing a
   signature of this length needs. Groups of values (bands) become keys;
   classes that share a key are candidates.
3. Within a key, every class is first paired with the few classes that share
   most keys with others (hubs). The original of a family of edited copies
   resembles all of them while they may differ from each other, so this links
   most families with few pairs.
4. Pairs are confirmed on the full shingle sets, and confirmed links are closed
   into components.
5. Where a key still holds several components, the classes not yet compared are
   paired across components. A pair is left out only if it cannot reach the
   threshold: by its sizes, or because the rarest shingles of the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefeed.llm.common import stored
from tunefeed.llm.hashing import mixed, random_odd, word_hashes
from tunefeed.operators.graph import connected_components

SHINGLE_WORDS = 5

# Values hashed at a time, so that the permuted block stays in the CPU's cache.
BLOCK = 4096

_PLACE = random_odd(SHINGLE_WORDS, 2)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles of ``text``, A-Z lower-cased.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(words):
        return words
    width = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : k + len(total)] * _PLACE[k]
    return np.unique(mixed(total))


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """``bands`` keys of a shingle set, each from ``rows`` signature values.

    Half of the bands hold smallest values, the other half largest ones.
    """
    multiplier, shift = random_odd(bands * rows, 4).astype(np.uint32).reshape(2, -1)
    multiplier |= np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(shift), 2**32 - 1, np.uint32), np.zeros(len(shift), np.uint32)
    for at in range(0, len(values), BLOCK):
        permuted = np.multiply.outer(multiplier, values[at : at + BLOCK]) + shift[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    signature = np.concatenate([low, high]).astype(np.uint64).reshape(bands, rows)
    return mixed((signature * random_odd(rows, 5)).sum(axis=1, dtype=np.uint64) + random_odd(bands, 6)).view(np.int64)


def signed_documents(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_hash`` (128 bits, equal for equal sets) and ``keys``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                halves = [shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)]
                hashes.append(np.array(halves, np.uint64).tobytes())
                keys.append(band_keys(shingles, bands, rows) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_hash", "keys"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {kind}, n_shingles long, set_hash binary, keys array<long>"
    )


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The rows (id, key) whose key has several ids, with the ``size`` of the key."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return stored(keyed.join(sizes, "key"), "shared-keys")


def key_hubs(shared: DataFrame, partners: int) -> DataFrame:
    """(key, hub): the ``partners`` best connected ids of every key."""
    reach = shared.groupBy("id").agg(F.sum("size").alias("reach"))
    best_first = Window.partitionBy("key").orderBy(F.desc("reach"), "id")
    ranked = shared.join(reach, "id").withColumn("rank", F.row_number().over(best_first))
    return stored(ranked.where(F.col("rank") <= partners).select("key", F.col("id").alias("hub")), "hubs")


def hub_pairs(shared: DataFrame, hubs: DataFrame) -> DataFrame:
    """(a, b) with a < b: every id with the hubs of its keys."""
    return (
        shared.join(hubs, "key")
        .where(F.col("id") != F.col("hub"))
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
    )


def uncompared(shared: DataFrame, hubs: DataFrame, components: DataFrame) -> DataFrame:
    """(id, component) of the ids that share a key with an id of another
    component while neither is a hub of that key."""
    others = (
        shared.join(hubs.withColumnRenamed("hub", "id").hint("merge"), ["key", "id"], "left_anti")
        .join(components.withColumnRenamed("node", "id").hint("merge"), "id")
        .select("key", "id", "component")
    )
    split = others.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    split = split.where(F.col("least") != F.col("most")).select("key")
    return others.join(split.hint("merge"), "key", "left_semi").select("id", "component").distinct()


def pairs_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) with a < b: all pairs of ``members`` (id, component) from different
    components that can overlap by ``percent`` of their union, and some that do not.

    A set of n shingles must share ``percent`` of n with its partner. So if its
    shingles are put in an order that all sets follow, two partners meet in what
    comes before the last ``percent``. Shingles that only one component has come
    first, then the rare ones: they bring the fewest pairs. Where two partners
    first meet, enough shingles must follow in both to reach the threshold.
    """

    @F.pandas_udf("array<long>")
    def hashes(shingles: pd.Series) -> pd.Series:
        return shingles.map(lambda s: np.frombuffer(s, np.int64))

    held = members.join(sets.hint("merge"), "id").select(
        "id", "component", (F.octet_length("shingles") / 8).cast("long").alias("n"), F.explode(hashes("shingles")).alias("shingle")
    )
    crossing = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("sets"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    crossing = crossing.where(F.col("least") != F.col("most")).select("shingle", "sets")
    of_id = Window.partitionBy("id")
    needed = F.ceil(F.col("n") * percent / 100)
    early = stored(
        held.join(crossing.hint("merge"), "shingle")
        .withColumn("rank", F.row_number().over(of_id.orderBy("sets", "shingle")))
        .withColumn("crossing", F.count(F.lit(1)).over(of_id))
        .where(F.col("rank") <= F.col("crossing") - needed + 1)
        .select("shingle", "id", "component", "n", (F.col("crossing") - F.col("rank") + 1).alias("ahead")),
        "rare-shingles",
    )
    # Pairs have a side outside the shingle's largest component, so that component is never set against itself.
    by_component = early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("ids"))
    largest = by_component.groupBy("shingle").agg(F.max_by("component", F.struct("ids", "component")).alias("largest"))
    left = (
        early.join(largest.hint("merge"), "shingle")
        .where(F.col("component") != F.col("largest"))
        .select("shingle", F.col("id").alias("x"), F.col("component").alias("of_x"), F.col("n").alias("n_x"), F.col("ahead").alias("ahead_x"))
    )
    reachable = (100 + percent) * F.least("ahead", "ahead_x") >= percent * (F.col("n") + F.col("n_x"))
    return (
        left.join(early.hint("merge"), "shingle")
        .where(reachable & (F.col("component") != F.col("of_x")))
        .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))
        .distinct()
    )


def shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, shingles) of the documents in ``ids``."""

    @F.pandas_udf("binary")
    def full_set(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingle_set(t).tobytes())

    return stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(ids.hint("merge"), "id", "left_semi")
        .select("id", full_set("text").alias("shingles")),
        "shingle-sets",
    )


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): the pairs whose full shingle sets overlap by ``percent`` of their union or more."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    linked = pairs.join(left, "a").join(right, "b").where(similar("left", "right"))
    return stored(linked.select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    bands: int = 32,
    rows: int = 5,
    partners: int = 4,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id it is linked with, directly or through others) and ``kept``
    (whether that is itself).

    Two documents are linked when their shingle sets overlap by ``percent`` of
    their union or more. With the default bands, a pair right at 75 % shares a
    key with probability 0.9998, and all pairs that share a key count, however many
    do. ``partners`` sets how many hubs a key has, which changes the work but not
    the result. Texts without words are linked with nothing.
    Rows without an id are left out; ids must be unique. Other columns of
    ``docs`` are not read.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    signed = stored(signed_documents(docs, id_col, text_col, bands, rows), "signatures")
    worded = signed.where(F.col("n_shingles") > 0)
    classes = stored(
        worded.groupBy("set_hash").agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")), "classes"
    )
    nodes = classes.select(F.col("id").alias("node"))
    shared = shared_keys(classes.select("id", F.explode("keys").alias("key")))
    hubs = key_hubs(shared, partners)
    pairs = stored(hub_pairs(shared, hubs), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = confirmed_links(pairs, shingle_sets(docs, paired, id_col, text_col), percent)
    components = connected_components(nodes, links)
    members = stored(uncompared(shared, hubs, components), "uncompared")
    if not members.isEmpty():
        sets = shingle_sets(docs, members, id_col, text_col)
        more = confirmed_links(stored(pairs_across(members, sets, percent), "pairs"), sets, percent)
        if not more.isEmpty():
            components = connected_components(nodes, links.unionByName(more))
    by_class = classes.select("set_hash", "id").join(components.withColumnRenamed("node", "id"), "id")
    found = signed.select("id", "n_shingles", "set_hash").join(
        by_class.select("set_hash", F.col("component").alias("linked")), "set_hash", "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.col("linked")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    gone = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_gone"))
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")
