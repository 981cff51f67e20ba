"""64-bit SimHash fingerprints of texts, computed a batch at a time inside Spark tasks.

A text's words are its runs of characters other than ASCII white space, with
A-Z in lower case. Its features are all shingles of consecutive words joined by
one space, repeats included; a text of fewer words has one shingle of all its
words, and a text without words (or no text) has fingerprint 0. Every shingle is
hashed with XXH64; a bit of the fingerprint is 1 where it is set in more than
half of the hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text needs little memory.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        ones += _count_bits(hashes[at : at + _BLOCK])
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first.

    One bit of every byte is taken at a time and summed byte by byte within one
    64-bit number, for up to 255 hashes before a byte could overflow.
    """
    rows = -(-len(hashes) // 255)
    padded = np.zeros(rows * 255, "<u8")
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((padded >> np.uint64(bit)) & np.uint64(0x0101010101010101)).reshape(rows, 255).sum(axis=1, dtype="<u8")
        counts[:, bit] = sums.view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed ``bigint`` holding the same 64 bits."""

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return signed(text)
