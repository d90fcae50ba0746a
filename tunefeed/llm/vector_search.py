"""Exact top-k search by inner product over whole-number vectors, with MaxScore.

A vector's components are its terms, their values its postings. Every shard of
the table keeps one posting list per term. A query's terms are split by how much
they can add to a score: while the weakest ones together cannot lift a row to the
query's current k-th best score, they are non-essential. The essential lists are
traversed for all rows; the others are probed, strongest first, only for rows that
can still get among the best. The best of all shards are merged at the end.

The bound on what some terms can add is the product of the norms of query and row
over these terms, which is much tighter than a sum of single maxima when every
vector has a value for nearly every term.

A shard is read before its queries, which then stream past it in batches. So a
task holds one shard and one batch, however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.leaders import Leaders, ranked

QUERIES_AT_A_TIME = 512
ROWS_AT_A_TIME = 8192
TERMS_PER_PROBE = 4


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


class Shard:
    """Posting lists of some rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.reach = np.abs(self.postings).max(1, initial=0).astype(float)

    def search(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> Leaders:
        """The ``k`` best rows for each query, its own row aside."""
        terms = min(weights.shape[1], len(self.postings))
        weights, leaders = weights[:, :terms], Leaders(len(weights), k)
        highest = np.abs(weights).max(0, initial=0).astype(float) @ self.reach[:terms]
        # The smallest type that holds every sum exactly.
        exact = np.float32 if highest < 2**24 else np.float64 if highest < 2**53 else np.int64
        weakest_first = np.argsort(np.abs(weights).sum(0) * self.reach[:terms], kind="stable")
        weights = weights[:, weakest_first].astype(exact)
        query_norms = norms_from_weakest(weights.T)
        start, size = 0, 2 * k
        while start < len(self.ids):
            rows = self.postings[weakest_first, start : start + size].astype(exact)
            row_norms = norms_from_weakest(rows) * (1 + 1e-5)
            # One less than the bar, so that rounded sums never rule a row out. Floats can't
            # hold scores past 2**53 exactly, so all rows stay in the race there.
            bar = np.full(len(weights), -np.inf) if exact is np.int64 else leaders.bar - 1
            most = query_norms * row_norms.max(1)[:, None]
            non_essential = int((most < bar).all(1).sum()) - 1 if bar.min() > 0 else 0
            scores = weights[:, non_essential:] @ rows[non_essential:]
            if non_essential:
                can_add = np.outer(query_norms[non_essential], row_norms[non_essential]).astype(exact)
                query, row = np.nonzero(scores + can_add >= bar[:, None].astype(exact))
            else:
                query, row = np.nonzero(scores >= bar[:, None])
            score = scores[query, row]
            for end in range(non_essential, 0, -TERMS_PER_PROBE):
                begin = max(0, end - TERMS_PER_PROBE)
                for term in range(begin, end):
                    score += weights[query, term] * rows[term, row]
                competitive = score + query_norms[begin, query] * row_norms[begin, row] >= bar[query]
                query, row, score = query[competitive], row[competitive], score[competitive]
            ids = self.ids[start + row]
            others = (ids != query_ids[query]) & (score >= bar[query])
            leaders.offer(query[others], score[others].astype(np.int64), ids[others])
            start, size = start + size, min(2 * size, ROWS_AT_A_TIME)
        return leaders


def norms_from_weakest(by_term: np.ndarray) -> np.ndarray:
    """Row i: the norm of every column over its first i terms."""
    squares = np.zeros((len(by_term) + 1, by_term.shape[1]))
    np.cumsum(np.square(by_term.astype(float)), 0, out=squares[1:])
    return np.sqrt(squares)


def best_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector", rows_per_shard: int = 2**18
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables hold an id (a whole number) and a vector (an array of whole
    numbers); other columns are not read. Returns ``query_id``, ``rank`` (from
    1), the id column and ``score``. Equal scores rank by id. A query finds
    every row but those with its own id, and fewer than ``k`` if there are fewer.

    Rows without an id or vector, or with a null component, take no part. Shorter
    vectors count as ending in zeros. A query id on several rows is searched once,
    with its smallest vector; a row id on several rows can be found several
    times. Scores are 64-bit integers, so a sum beyond that wraps around.
    """

    def whole(table: DataFrame) -> DataFrame:
        parts = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return parts.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))

    rows = whole(rows)
    shards = max(16, math.ceil(rows.count() / rows_per_shard))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "*")
    asked = whole(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, shard = None, [], None
        for batch in batches:
            key = 2 * batch["shard"].to_numpy().astype(np.int64) + batch["asks"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                ids, vectors = batch["id"][begin:end].to_numpy(), as_matrix(batch["vector"][begin:end])
                if key[begin] // 2 != current:
                    current, parts, shard = key[begin] // 2, [], None
                if not key[begin] % 2:
                    parts.append((ids, vectors))
                    continue
                if parts:
                    width = max(v.shape[1] for _, v in parts)
                    padded = [np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in parts]
                    shard, parts = Shard(np.concatenate([i for i, _ in parts]), np.concatenate(padded)), []
                if shard is None:
                    continue
                for at in range(0, len(ids), QUERIES_AT_A_TIME):
                    some = ids[at : at + QUERIES_AT_A_TIME]
                    best = shard.search(some, vectors[at : at + QUERIES_AT_A_TIME], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in (some[best.query], best.row, best.score)], ["query_id", id_col, "score"]
                    )

    # Four partitions a shard, so that few shards meet in one.
    together = dealt.union(asked).repartition(4 * shards, "shard").sortWithinPartitions("shard", "asks")
    found = together.mapInArrow(search, f"query_id long, `{id_col}` long, score long")
    return ranked(found, "query_id", id_col, k).select("query_id", "rank", id_col, "score")
