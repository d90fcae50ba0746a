"""Ranked lexical search for many items at once, sharing the work between them.

Items that look for the same words repeat each other's sums. So the items' term
sets are mined for what they share:

1. Terms that always occur together in the items form one group.
2. The pair of groups that most items hold becomes a node of its own, which takes
   the place of both in these items. This repeats until no two items share a pair.

The nodes form a graph from term groups to items. For a block of documents, the
partial scores of every node are added up once; each item then adds up the few nodes
it has left, instead of all its terms.

Documents are read for their words once. What is stored for the search are the
counts of the items' terms alone.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.common import stored
from tunefeed.llm.leaders import Leaders, ranked

# Letters and digits stay, with A-Z lower-cased, as do all bytes of other characters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

DOCUMENTS_AT_A_TIME = 1024


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(TERM_BYTES).split()


class Plan(NamedTuple):
    """How to add up the scores of some items."""

    groups: dict[bytes, int]  # the node that each term adds to
    pairs: list[tuple[int, int]]  # further nodes, numbered on, each the sum of two earlier ones
    items: dict[int, list[int]]  # the nodes that make up each item's score


def shared_plan(items: dict[int, set[bytes]]) -> Plan:
    """A plan that adds up once what several items share."""
    holders = defaultdict(list)
    for item, terms in items.items():
        for term in terms:
            holders[term].append(item)
    numbers: dict[tuple, int] = {}
    groups = {term: numbers.setdefault(tuple(held_by), len(numbers)) for term, held_by in sorted(holders.items())}
    items_of = {number: set(held_by) for held_by, number in numbers.items()}
    nodes = {item: {groups[term] for term in terms} for item, terms in items.items()}

    shared = Counter(
        pair for own in nodes.values() for pair in combinations(sorted(n for n in own if len(items_of[n]) > 1), 2)
    )
    waiting = [(-count, pair) for pair, count in shared.items() if count > 1]
    heapify(waiting)
    pairs = []
    while waiting:
        count, pair = heappop(waiting)
        if -count != shared[pair]:  # other pairs took some of its items in the meantime
            if shared[pair] > 1:
                heappush(waiting, (-shared[pair], pair))
            continue
        joined, (a, b) = len(numbers) + len(pairs), pair
        pairs.append(pair)
        items_of[joined] = items_of[a] & items_of[b]
        fresh = set()
        for item in items_of[joined]:
            nodes[item] -= {a, b}
            for other in nodes[item]:
                shared[min(a, other), max(a, other)] -= 1
                shared[min(b, other), max(b, other)] -= 1
                if len(items_of[other]) > 1:
                    shared[other, joined] += 1
                    fresh.add((other, joined))
            nodes[item].add(joined)
        items_of[a] -= items_of[joined]
        items_of[b] -= items_of[joined]
        shared[pair] = 0
        for new in fresh:
            if shared[new] > 1:
                heappush(waiting, (-shared[new], new))
    return Plan(groups, pairs, {item: sorted(own) for item, own in nodes.items()})


def item_blocks(items: DataFrame, id_col: str, text_col: str, terms_at_a_time: int) -> Iterator[dict[int, set[bytes]]]:
    """The items' term sets, in blocks of bounded size."""
    block: dict[int, set[bytes]] = {}
    size = 0
    rows = items.where(F.col(id_col).isNotNull()).select(id_col, F.col(text_col).cast("binary")).orderBy(id_col)
    for item, text in rows.toLocalIterator():
        if size >= terms_at_a_time and item not in block:
            yield block
            block, size = {}, 0
        terms = set(terms_of(text))
        size += len(terms)
        block.setdefault(item, set()).update(terms)
    if block:
        yield block


def best_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    item_id: str = "item_id",
    doc_id: str = "doc_id",
    text_col: str = "text",
    length_weight: int = 90,
    terms_at_a_time: int = 2**18,
) -> DataFrame:
    """The ``k`` documents that match each item best: item id, ``rank`` (from 1), document id, ``score``.

    A term weighs ``w = floor(1000 ln((2N+2) / (2df+1)))``, where N counts the
    documents with a term and df those with this one. A document's length norm is
    ``m = 100 - length_weight + length_weight * length / average length``, and its
    score adds up ``w * (10**9 tf div (1000 tf + 8 m))`` over the item's terms in
    64-bit integers. Equal scores rank by document id.

    Only documents with a score above 0 are returned, so an item may have fewer
    than ``k`` rows, or none. A null text has no terms. Items without an id are
    left out; rows that repeat an item's id count as one item with the terms of
    all. Documents without an id count for the statistics but are never found;
    rows that repeat a document's id are ranked row by row. Ids are whole
    numbers.

    Items go through the driver in blocks of about ``terms_at_a_time`` terms,
    and every block reads the documents once.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    parts = [
        _search(block, texts, k, length_weight).withColumnsRenamed({"item": item_id, "doc": doc_id})
        for block in item_blocks(items, item_id, text_col, terms_at_a_time)
    ]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"`{item_id}` long, rank int, `{doc_id}` long, score long")
    return reduce(DataFrame.union, parts).select(item_id, "rank", doc_id, "score")


def _search(items: dict[int, set[bytes]], texts: DataFrame, k: int, length_weight: int) -> DataFrame:
    plan = shared_plan(items)
    term_numbers = {term: i for i, term in enumerate(plan.groups)}
    group_of = np.array(list(plan.groups.values()), np.int64)
    item_ids = np.array(list(plan.items), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(term_numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc", "length", "terms", "counts"],
            )

    counted = stored(texts.mapInArrow(count, "doc long, length long, terms array<int>, counts array<long>"), "term-counts")
    total, length = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = np.zeros(len(group_of))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in frequencies], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(len(item_ids), k, bar=1)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_A_TIME):
                batch = whole.slice(at, DOCUMENTS_AT_A_TIME)
                norms = np.array([100 - length_weight + length_weight * n * total // length if n else 0 for n in batch["length"].to_pylist()], np.int64)
                terms, tf = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy(zero_copy_only=False))
                parts = weights[terms] * (10**9 * tf // (1000 * tf + 8 * norms[row]))
                groups = int(group_of.max(initial=-1)) + 1
                sums = np.zeros((groups + len(plan.pairs), batch.num_rows), np.int64)
                np.add.at(sums, (group_of[terms], row), parts)
                for node, (a, b) in enumerate(plan.pairs, groups):
                    np.add(sums[a], sums[b], out=sums[node])
                scores = np.array([sums[nodes].sum(0) for nodes in plan.items.values()])
                known = batch["doc"].is_valid().to_numpy(zero_copy_only=False)
                item, row = np.nonzero((scores >= leaders.bar[:, None]) & known)
                leaders.offer(item, scores[item, row], batch["doc"].fill_null(0).to_numpy()[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (item_ids[leaders.query], leaders.row, leaders.score)], ["item", "doc", "score"]
        )

    return ranked(counted.mapInArrow(score, "item long, doc long, score long"), "item", "doc", k)
