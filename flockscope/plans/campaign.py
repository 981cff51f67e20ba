"""Choosing accounts for a campaign so that together they reach the most people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.operators.skew import skew_split_join
from flockscope.plans.network import follow_edges
from flockscope.session import stored


def _audiences(edges: DataFrame, followers: DataFrame, least: int) -> DataFrame:
    """``(follower_id, follows)``: which of the accounts with ``least`` or more followers each account follows."""
    wanted = followers.where(F.col("followers") >= least).select("user_id")
    kept = skew_split_join(edges, wanted, "followee_id", "user_id")
    return stored(kept.groupBy("follower_id").agg(F.collect_list("followee_id").alias("follows")), "audiences")


def campaign_accounts(follows: DataFrame, picks: int = 50, at_first: int = 1000) -> DataFrame:
    """``(pick, user_id, followers, new_followers, reached)``: accounts picked one by one for the most followers not yet reached.

    Nobody can add more followers than they have. So the search covers the ``at_first`` accounts with the most followers, and
    more of them only once a pick would add fewer than an account left out might. A pick reads
    each follower's list of those accounts once and brings a single row to the driver.
    """
    spark = follows.sparkSession
    edges = follow_edges(follows)
    followers = stored(edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("followers")), "followers")

    def least_of_top(n: int) -> int:
        top = followers.orderBy(F.desc("followers")).limit(n).agg(F.min("followers"), F.count(F.lit(1))).first()
        return top[0] if top[1] == n else 1

    wide = at_first
    least = least_of_top(wide)
    audiences = _audiences(edges, followers, least)
    picked: list[tuple] = []
    while len(picked) < picks:
        unreached = audiences
        if picked:
            unreached = audiences.where(~F.arrays_overlap("follows", F.array(*[F.lit(row[1]) for row in picked])))
        gains = unreached.select(F.explode("follows").alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("gain"))
        best = gains.agg(F.min(F.struct((-F.col("gain")).alias("less"), "user_id")).alias("best")).first().best
        gain = -best.less if best else 0
        if gain < least and least > 1:
            wide *= 8
            least = least_of_top(wide)
            audiences = _audiences(edges, followers, least)
            continue
        if not gain:
            break
        reached = gain + (picked[-1][3] if picked else 0)
        picked.append((len(picked) + 1, best.user_id, gain, reached))
    chosen = spark.createDataFrame(picked, "pick int, user_id string, new_followers bigint, reached bigint")
    return followers.join(F.broadcast(chosen), "user_id").select("pick", "user_id", "followers", "new_followers", "reached")
