"""MinHash fingerprints of texts, and near-duplicate texts found by bands of them.

A text's words are its runs of characters other than ASCII white space, with A-Z in
lower case; its features are all shingles of five consecutive words (a text of fewer
words has one shingle of all its words). A fingerprint holds, for each of
``HASHES`` universal hash functions, the lowest hash of any shingle, cut to 16 bits.
Two fingerprints agree in about as many places as the texts share shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.text_batch import groups
from flockscope.llm.word_hashes import word_bounds, word_hashes
from flockscope.operators.components import connected_components
from flockscope.operators.skew import skew_split_join
from flockscope.session import fresh_dir

HASHES = 128
SHINGLE_WORDS = 5
#: Texts that share 0.8 of their shingles agree in a whole band of six with a chance of 0.998.
BANDS, BAND_HASHES = 21, 6
#: Characters hashed together, so that the arrays stay in the processor's cache.
_GROUP_CHARS = 1 << 19

_random = np.random.default_rng(42)
_FACTORS = _random.integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(1 << 63, size=HASHES, dtype=np.uint64)
_PLACES = _random.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(texts: list[str], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of all texts, one text after the other, and how many each text has."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded).lower(), np.uint8)
    begin, end = word_bounds((data == 32) | ((data >= 9) & (data <= 13)))
    hashes = word_hashes(data, begin, end)
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in encoded]), begin, "right")
    words = np.bincount(owner, minlength=len(texts))
    # Short texts are filled up to one shingle with zeros.
    room = np.where(words > 0, np.maximum(words, width), 0)
    first = np.cumsum(room) - room
    flat = np.zeros(int(room.sum()) + width, np.uint64)
    flat[np.arange(len(owner)) + (first - (np.cumsum(words) - words))[owner]] = hashes
    mixed = np.zeros(len(flat) - width, np.uint64)
    for k in range(width):
        mixed += flat[k : len(mixed) + k] * _PLACES[k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _PLACES[-1]
    counts = np.maximum(room - width + 1, 0)
    starts = np.ones(len(mixed), bool)
    for k in range(1, width):
        starts[(first + room - k)[room > 0]] = False  # the last words of a text start no shingle
    return mixed[starts], counts


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``HASHES`` 16-bit numbers per text; all ones for texts without words."""
    result = np.full((len(texts), HASHES), 0xFFFF, "<u2")
    shingles, counts = shingle_hashes(texts)
    if len(shingles):
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        keys = shingles >> np.uint64(32)
        hashed = np.empty_like(keys)
        for i in range(HASHES):
            np.multiply(keys, _FACTORS[i], out=hashed)
            hashed += _OFFSETS[i]
            hashed >>= np.uint64(32)
            result[some, i] = np.minimum.reduceat(hashed, starts).astype("<u2")  # the low bits of the lowest hash
    return result


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as ``binary``; a null text counts as an empty one."""

    @F.pandas_udf("binary")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for group in groups(texts, _GROUP_CHARS) for row in fingerprints(group)], dtype=object)

    return printed(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1; null if either is null."""

    @F.pandas_udf("double")
    def agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, a.index, dtype="Float64").mask(lambda s: s.isna())
        both = (a.notna() & b.notna()).to_numpy()
        if both.any():
            table = lambda values: np.frombuffer(b"".join(values[both]), "<u2").reshape(-1, HASHES)
            found[both] = (table(a) == table(b)).mean(axis=1)
        return found

    return agreeing(left, right)


def shingle_similarity(left: Column, right: Column) -> Column:
    """The share of two texts' different shingles that both have (Jaccard similarity); 1 if neither has any."""

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype="float64")

    return similarity(left, right)


def similar(a: str, b: str) -> float:
    """Jaccard similarity of the shingles of two texts."""
    first, second = (np.unique(shingle_hashes([text])[0]) for text in (a, b))
    shared = len(np.intersect1d(first, second, assume_unique=True))
    every = len(first) + len(second) - shared
    return shared / every if every else 1.0


def near_duplicates(documents: DataFrame, row_id: str, text: str, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``row_id`` and ``component_id``, the smallest id that links reach from it, its own included.

    Different texts are linked if their fingerprints agree in a whole band and their shingles have at
    least the given similarity; equal texts always are, all null and empty ones among them. Repeated rows
    are returned as often as they occur, rows with a null id take part, and other columns are ignored.

    Every text of a band is first compared with the band's first text. In a group of near copies, however
    large, this links nearly all; only texts of one band that are still apart are compared with the rest of it.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "text-fingerprints")
    content = F.coalesce(F.col(text), F.lit(""))
    documents.select(
        F.monotonically_increasing_id().alias("number"),
        F.col(row_id).alias("id"),
        content.alias("text"),
        F.unhex(F.md5(content)).alias("digest"),
        fingerprint(F.col(text)).alias("print"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    distinct = rows.groupBy("digest").agg(F.min(F.struct("number", "print")).alias("first"), F.min("id").alias("first_id"))
    path = fresh_dir(spark, "text-bands")
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("first.print", 2 * BAND_HASHES * b + 1, 2 * BAND_HASHES)) for b in range(BANDS)])
    distinct.select(F.col("first.number").alias("node"), F.explode(keys).alias("band")).write.parquet(path)
    bands = spark.read.parquet(path)

    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    with_leader = bands.join(leaders.select("band", "leader"), "band").where("node <> leader")
    texts = rows.select(F.col("number"), "text")
    links = _verified(with_leader.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), texts, threshold)

    # Pairs of one band that these links leave in different components.
    found = connected_components(links, "a", "b")
    grouped = bands.join(leaders.select("band"), "band").join(found, "node", "left")
    grouped = grouped.select("band", "node", F.coalesce("component", "node").alias("component")).checkpoint()
    lowest = grouped.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main <> last")
    mixed = grouped.join(lowest.select("band", "main"), "band")
    apart = mixed.where("component <> main").select(F.col("band").alias("_band"), F.col("node").alias("_node"), F.col("component").alias("_component"))
    pairs = skew_split_join(mixed, apart, "band", "_band").where("component < _component").select(F.col("_node").alias("a"), F.col("node").alias("b"))
    links = links.unionByName(_verified(pairs.distinct(), texts, threshold))

    found = connected_components(links, "a", "b")
    nodes = distinct.select("digest", F.col("first.number").alias("node"), "first_id").join(found, "node", "left")
    nodes = nodes.select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(smallest, "component").select(F.col("digest").alias("_digest"), "component_id")
    return skew_split_join(rows.select("id", "digest"), named, "digest", "_digest").select(F.col("id").alias(row_id), "component_id")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of numbered texts that have the similarity, stored for later use."""
    spark = pairs.sparkSession
    path = fresh_dir(spark, "text-links")
    pairs = pairs.checkpoint()
    first = texts.join(pairs, F.col("number") == F.col("a")).select("a", "b", F.col("text").alias("text_a"))
    leaders = texts.join(pairs.select("b").distinct(), F.col("number") == F.col("b"), "left_semi").select("number", F.col("text").alias("text_b"))
    both = skew_split_join(first, leaders, "b", "number")
    both.where(shingle_similarity(F.col("text_a"), F.col("text_b")) >= threshold).select("a", "b").write.parquet(path)
    return spark.read.parquet(path)
