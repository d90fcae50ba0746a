"""Packing pieces into sequences of fixed capacity by minimum bin slack.

For each bin, the longest piece left goes in first; a subset-sum over the
remaining lengths, held as the bits of one integer, then finds the fullest
way to use the room left, and those pieces are taken away.

Which pieces fill a bin depends on their lengths alone, so the search runs on
the histogram of lengths, which has at most ``capacity`` entries however large
the table is. A combination found once is repeated for as long as its lengths
last. Spark then numbers the pieces of each length, and a piece's number tells
its bin and its place there.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefeed.llm.common import number_within


class Run(NamedTuple):
    """Pieces of one length, numbered from ``first``, that fill bins from
    ``bin`` on: ``per_bin`` in each, side by side from ``offset``."""

    length: int
    first: int
    bin: int
    per_bin: int
    offset: int


def fullest_combination(counts: dict[int, int], room: int) -> list[int]:
    """Lengths (each at most ``counts`` times) with the largest sum up to ``room``."""
    reachable, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & within
            if reachable >> room:
                break
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Fill bins until no piece of ``histogram`` (length to count) is left."""
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left, used, runs, bins = dict(histogram), Counter(), [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        combination = Counter([longest, *fullest_combination(rest, capacity - longest)])
        times = min(left[n] // k for n, k in combination.items())
        offset = 0
        for n, k in combination.items():
            runs.append(Run(n, used[n], bins, k, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
            if not left[n]:
                del left[n]
        bins += times
    return runs


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    The pieces of a sequence lie gapless from offset 0 and hold at most
    ``capacity`` together. ``order`` names the columns that tell pieces apart.
    ``pieces`` is read three times, so pass a stored table, not a costly plan.
    An empty table gives an empty result; a length that is null, below 1 or
    above ``capacity`` is an error.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    if None in histogram:
        raise ValueError("every piece needs a length")
    runs = np.array(sorted(plan_bins(histogram, capacity)) or np.empty((0, 5)), dtype=np.int64)
    # (length, number) as one sortable integer; a length has under 2**48 pieces.
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, i = length.to_numpy(np.int64), number.to_numpy(np.int64)
        _, first, first_bin, per_bin, offset = runs[np.searchsorted(starts, (n << 48) + i, side="right") - 1].T
        return pd.DataFrame(
            {"sequence_id": first_bin + (i - first) // per_bin, "offset": offset + (i - first) % per_bin * n}
        )

    numbered = number_within(pieces.drop("sequence_id", "offset"), length_col, order, "__number")
    return (
        numbered.withColumn("__place", place(length_col, "__number"))
        .select("*", "__place.sequence_id", "__place.offset")
        .drop("__number", "__place")
    )
