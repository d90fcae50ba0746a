"""Keeping the best rows of many queries at once, for searches that run in batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Leaders:
    """The ``k`` best rows found so far for each of ``queries`` queries.

    Higher scores lead; of equal scores, the smaller row id. ``bar`` holds the
    score that a row needs at least to get among a query's best; it starts at ``bar``.
    """

    def __init__(self, queries: int, k: int, bar: float = -np.inf):
        self.k = k
        self.query, self.score, self.row = np.empty((3, 0), np.int64)
        self.bar = np.full(queries, float(bar))

    def offer(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Take in rows, given as equally long arrays."""
        query, score, row = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, query))
        sorted_query = query[order]
        place = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
        best = order[place < self.k]
        self.query, self.score, self.row = query[best], score[best], row[best]
        last = order[place == self.k - 1]
        self.bar[query[last]] = score[last]


def ranked(found: DataFrame, query_col: str, row_col: str, k: int) -> DataFrame:
    """The ``k`` best of each query over all parts of a search, with ``rank`` from 1."""
    best_first = Window.partitionBy(query_col).orderBy(F.desc("score"), row_col)
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
