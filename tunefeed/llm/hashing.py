"""64-bit hashes of words, computed for a whole text at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = random_odd(256, 1)
_BASE = random_odd(1, 3)[0]
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))


class HashedWords(NamedTuple):
    """Words in order: where each starts and ends, and its hash."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def hashed_words(text: bytes) -> HashedWords:
    """Every word of ``text`` with a 64-bit hash.

    Words are runs of bytes other than ASCII blanks. A word's hash is a
    polynomial of its bytes, taken from running sums over the whole text.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return HashedWords(starts, ends, np.empty(0, np.uint64))
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    powers *= _BYTE_VALUES[data]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers, dtype=np.uint64)])
    back = powers
    back[:] = _UNBASE
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return HashedWords(starts, ends, mixed((sums[ends] - sums[starts]) * back[starts]))


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of ``hashed_words`` alone."""
    return hashed_words(text).hashes
