"""Ranks within groups that stay distributed when one group is huge.

``rank_within_groups`` numbers every row of every group without sending a
group to one task: a range-partitioned sort spreads even a single giant group
over many partitions, each partition counts its rows per group, and a small
table of per-partition offsets turns local positions into global ranks.

``top_n_per_group`` is for the first few rows only: Spark's window group
limit keeps at most ``n`` rows per group in each partition before the
shuffle, so a hot group moves ``n`` rows per partition, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockscope.session import work_root


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    orders: Sequence[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank_col``: each row's position within its group.

    Rows equal in every ordering column get distinct, arbitrary ranks. The
    sorted rows are checkpointed once so that both uses below see the same
    partition contents, even if an executor is lost and work is redone.

    With ``few_groups``, for at most some thousands of groups, the rows keep the partitions and
    order they were ranked in, so that they can be written as sorted files right away.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _as_cols(groups) + _as_cols(orders)
    indexed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = indexed.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid")
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        (F.sum("_n").over(before) - F.col("_n")).alias("_offset"),
        "_first",
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_pid") == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups],
    )
    # There are at most as many offsets as partitions and groups together.
    ranked = indexed.join(F.broadcast(offsets) if few_groups else offsets, cond, "inner")
    ranked = ranked.withColumn(rank_col, F.col("_offset") + (F.col("_row") - F.col("_first")) + 1)
    return ranked.drop("_pid", "_row", "_o_pid", "_offset", "_first", *[f"_o_{g}" for g in groups])


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    orders: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in the given order, with their rank."""
    w = Window.partitionBy(*groups).orderBy(*_as_cols(orders))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
