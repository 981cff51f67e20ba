"""Identities for rows whose own ids may be null or repeated, and neighbours of rows in an order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockscope.session import fresh_dir


def free_name(table: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of the table has that name in any case."""
    taken = {c.lower() for c in table.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(table: DataFrame) -> tuple[DataFrame, str]:
    """The table with a unique ``bigint`` for each row, and that column's name.

    The numbered rows are stored in the folder that all executors share, so every later read sees the same numbers.
    """
    name = free_name(table, "row_number")
    path = fresh_dir(table.sparkSession, "numbered-rows")
    table.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return table.sparkSession.read.parquet(path), name


def with_next(table: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """The rows, with the values that ``columns`` have in the next row by ascending ``order`` as ``next_<name>``.

    The row after the last is the first. ``order`` is a column of whole numbers; null comes first, and equal
    numbers follow each other in any order. Every row goes through one shuffle: rows are dealt to ranges
    that start at evenly spread rows, and the first row of each range is also copied to the range before it.
    """
    spark = table.sparkSession
    place, ranges, copied = (free_name(table, name) for name in ("place", "range", "copied"))
    rows = table.withColumn(place, F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 63))))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbers = rows.select(place)
    # Some 16 numbers for each range, the first by a hash, make the ranges even; their number doesn't grow with the table.
    some = [r[0] for r in numbers.orderBy(F.xxhash64(place), place).limit(16 * count).collect()]
    lowest = numbers.agg(F.min(place)).first()[0]
    starts = np.unique(np.array([*sorted(some)[8::16], *([] if lowest is None else [lowest])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(values: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, values.to_numpy(), "right") - 1
        first = starts[own] == values.to_numpy()
        return pd.Series([[i, (i - 1) % len(starts)] if f else [i] for i, f in zip(own.tolist(), first.tolist(), strict=True)])

    dealt = rows.select("*", F.posexplode(ranges_of(F.col(place))).alias(copied, ranges))
    following = Window.partitionBy(ranges).orderBy(copied, place)
    paired = dealt.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return paired.where(F.col(copied) == 0).drop(place, ranges, copied)
