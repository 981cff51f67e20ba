"""64-bit hashes of all words of a text at once, without a Python step per word.

A word's hash is a polynomial of its bytes modulo 2 to the 64th power. Running sums over a block of
text give the polynomials of all its words; equal words have equal hashes in every text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BLOCK = 1 << 18
#: Longer words are hashed one by one, so that a block stays short.
_LONG = 1 << 12
_BASE = 0x9E3779B97F4A7C15 | 5


def _powers(base: int) -> np.ndarray:
    """The powers of an odd number from 0 up, as many as the longest block has bytes."""
    powers = np.full(_BLOCK + _LONG + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def word_bounds(gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end, given which bytes lie between words."""
    edges = np.flatnonzero(np.diff(gaps, prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word of some bytes."""
    result = np.zeros(len(starts), np.uint64)
    long = ends - starts > _LONG
    short_ends = np.where(long, starts, ends)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = int(np.searchsorted(starts, begin + _BLOCK))
        block = data[begin : short_ends[stop - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * _UP[: len(block)], out=sums[1:])
        first = starts[at:stop] - begin
        result[at:stop] = (sums[short_ends[at:stop] - begin] - sums[first]) * _DOWN[first]
        at = stop
    result ^= result >> np.uint64(31)
    for i in np.flatnonzero(long).tolist():
        result[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return result
