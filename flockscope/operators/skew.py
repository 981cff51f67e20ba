"""An inner equi-join that spreads hot keys over many tasks.

A celebrity account can receive a tenth of all follow edges. Joining edges to
profiles on the followed id would send all of that account's edges to one
task. Every key with more rows than a task's fair share (all rows / shuffle
partitions) is therefore split: its rows get a salt, and the matching rows of the
other side are copied once per salt. Every other key joins as usual with salt 0.
The output is exactly the plain join's. Spark may still broadcast either side by
its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.session import work_root


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``(hot_key, splits)`` for keys with more than one in ``partitions`` of the rows.

    There are fewer than ``partitions`` such keys by construction. ``splits`` is how many
    fair shares a key's rows fill. The table is checkpointed, so both sides of a join see the same one.
    """
    work_root(df.sparkSession)
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    share = counts.agg((F.sum("_n") / F.lit(partitions)).alias("_share"))
    hot = counts.join(F.broadcast(share), F.col("_n") > F.col("_share"))
    return hot.select("hot_key", F.ceil(F.col("_n") / F.col("_share")).cast("int").alias("splits")).checkpoint()


def skew_split_join(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: DataFrame | None = None, broadcast: bool = True
) -> DataFrame:
    """``big JOIN small ON big[big_key] = small[small_key]``, hot keys split.

    ``hot`` is the result of ``hot_keys`` where it is known already, for instance from
    the table that ``big`` was joined from. ``broadcast=False`` is for a table whose rows were multiplied: Spark judges
    it by its size before that and might send far more through its driver than it can hold.
    """
    if hot is None:
        hot = hot_keys(big, big_key, int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Fewer hot keys than shuffle partitions exist, so this table is small at any scale.
    hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.coalesce(F.col("splits"), F.lit(1)))
    salted_big = big.join(hot, big[big_key] == hot["hot_key"], "left").withColumn("_salt", salt).drop("hot_key", "splits")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("splits"), F.lit(1)) - 1))
    salted_small = small.join(hot, small[small_key] == hot["hot_key"], "left").withColumn("_copy", copies).drop("hot_key", "splits")
    same = (salted_big[big_key] == salted_small[small_key]) & (F.col("_salt") == F.col("_copy"))
    return salted_big.join(salted_small if broadcast else salted_small.hint("merge"), same).drop("_salt", "_copy")
