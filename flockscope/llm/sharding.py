"""Cut documents into shards of nearly equal bytes while equal texts stay together.

Texts are put in the order of a hash, in ``BUNDLES`` bundles of neighbours; equal
texts share a bundle. The shards are contiguous runs of bundles. A binary search
finds the smallest capacity for which filling shard after shard needs no more
shards than asked for. Within that capacity, the cuts are made where they leave the shards most even. Only the bundles'
total sizes reach the driver, a table of fixed length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.operators.ranking import rank_within_groups
from flockscope.session import fresh_dir

BUNDLES = 1 << 16
#: Bytes that a document takes beside its text.
OVERHEAD = 8


def cuts_at(sizes: list[int], capacity: int) -> list[int]:
    """First items of the runs after the first one, if each run takes as many items as the capacity allows."""
    cuts, filled = [], 0
    for i, size in enumerate(sizes):
        if filled and filled + size > capacity:
            cuts.append(i)
            filled = 0
        filled += size
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which the items, in order, fill no more than ``shards`` runs."""
    low = max([1, *sizes, -(-sum(sizes) // shards)])
    high = max(low, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(cuts_at(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """First items of the runs after the first one: none holds more than the smallest capacity, and all come near their share.

    Each run ends as close as it can to an equal share of what is left, provided that the rest still fits.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = list(accumulate(sizes, initial=0))
    # Runs that the items from each one on need at least.
    needed = [0] * (len(sizes) + 1)
    for i in range(len(sizes) - 1, -1, -1):
        needed[i] = 1 + needed[bisect_right(ends, ends[i] + capacity) - 1]
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        share = ends[start] + (ends[-1] - ends[start]) / left
        last = bisect_right(ends, ends[start] + capacity) - 1
        near = min(bisect_left(ends, share), last)
        if near - 1 > start and share - ends[near - 1] < ends[near] - share:
            near -= 1
        while needed[near] > left - 1:
            near += 1
        if near >= len(sizes):
            break
        cuts.append(near)
        start = near
    return cuts


def shard_documents(documents: DataFrame, row_id: str, text: str, shards: int) -> DataFrame:
    """One row per document: ``row_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``. A null text counts as an empty one.
    A text whose copies exceed a shard's fair share fills a shard of its own, and others may
    then stay empty. Repeated rows get a slot each; other columns are ignored.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    path = fresh_dir(spark, "shard-sizes")
    documents.select(
        F.col(row_id).alias("id"),
        (F.octet_length(content) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(BUNDLES)).cast("int").alias("bundle"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = sorted(rows.groupBy("bundle").agg(F.sum("size")).collect())
    sizes = [size for _, size in totals]
    cuts = [totals[i][0] for i in even_cuts(sizes, shards)]
    shard = sum(((F.col("bundle") >= cut).cast("int") for cut in cuts), F.lit(0))
    ranked = rank_within_groups(rows.withColumn("shard", shard).drop("bundle"), ["shard"], [F.xxhash64("id"), "id", "text_crc32"], "slot")
    return ranked.select(F.col("id").alias(row_id), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
