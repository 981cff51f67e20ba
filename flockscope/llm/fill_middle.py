"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random places between its tokens, and its middle moves to the end, behind marks.
One pattern match of the whole text keeps the end of every repetition of a token, which gives
the number of tokens and both cuts at once.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Words with the white space before them; white space at the end of a text is a token of its own.
TOKENS = regex.compile(r"(?:([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++))*+")

_SCHEMA = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rearrange(text: str, key: str, rate: int, spm_rate: int, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Tokens, form, length of prefix and middle, and the rearranged text.

    The draws come from a digest of ``seed:key``, so that reruns agree.
    """
    ends = [0, *TOKENS.fullmatch(text).ends(1)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, whether, which = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or whether % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if which % 100 < spm_rate:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(text: Column, key: Column, rate: int = 50, spm_rate: int = 80, seed: int = 42) -> Column:
    """A struct ``(n, form, prefix_chars, middle_chars, output)`` for each text.

    Of 100 texts, about ``rate`` are rearranged, and of 100 of these ``spm_rate`` have the suffix first (``spm``)
    instead of the prefix (``psm``). All others are ``plain``: the text as it is, with null lengths. So are
    empty texts, null ones, which count as empty, and texts that hold one of the marks. ``key`` decides the draws
    of a row; rows with equal keys draw alike, and a null key counts as an empty one.
    """

    @F.pandas_udf(_SCHEMA)
    def rearranged(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t or "", k or "", rate, spm_rate, seed) for t, k in zip(texts, keys, strict=True)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearranged(text, key.cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that a rearranged ``output`` of the given form was made from."""
    part = lambda i: F.split(output, "<[PSM]>", -1)[i]
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
