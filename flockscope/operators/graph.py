"""Operators on the follow graph, stored as an edge list ``(follower_id, followee_id)``.

Degrees are plain grouped counts: Spark counts partially in every map task
before the shuffle, so an account with a tenth of all edges still sends one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import trim_ctl
from flockscope.operators.profiles import reach_profiles
from flockscope.operators.ranking import rank_within_groups
from flockscope.operators.skew import hot_keys, skew_split_join
from flockscope.session import stored


def in_degree(follows: DataFrame, trim: bool = False) -> DataFrame:
    """``(user_id, in_degree)``: edges per followed id, repeats and self-follows counted."""
    key = trim_ctl(F.col("followee_id")) if trim else F.col("followee_id")
    return follows.groupBy(key.alias("user_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degree(follows: DataFrame) -> DataFrame:
    """``(user_id, out_degree)``: edges per following id."""
    return follows.groupBy(F.col("follower_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )


def degree_distribution(follows: DataFrame) -> DataFrame:
    """``(in_degree, accounts)``: how many followed ids have each in-degree."""
    return in_degree(follows).groupBy("in_degree").agg(F.count(F.lit(1)).alias("accounts"))


def user_degrees(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """One record per id seen as a kept profile or as a (trimmed) followee.

    A full outer join of the chosen profile per id with the counted
    in-degree: ``city`` defaults to ``''``, counts to 0. Both sides hold one
    row per id, so the join is free of skew whatever the degree spread.
    """
    prof = reach_profiles(profiles)
    deg = in_degree(follows, trim=True)
    joined = prof.join(deg, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("friend_count", F.lit(0)).alias("friend_count"),
        F.coalesce("status_count", F.lit(0)).alias("status_count"),
    )


def mutual_pairs(follows: DataFrame) -> DataFrame:
    """Unordered pairs of different ids that follow each other.

    Each edge is keyed by its unordered pair and tagged with its direction;
    a pair qualifies when both directions occur. One shuffle on the pair,
    no self-join.
    """
    a, b = F.col("follower_id"), F.col("followee_id")
    keyed = follows.where(a != b).select(
        F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b"), (a < b).alias("_fwd")
    )
    both = keyed.groupBy("user_a", "user_b").agg(
        F.max("_fwd").alias("_any_fwd"), F.min("_fwd").alias("_all_fwd")
    )
    return both.where(F.col("_any_fwd") & ~F.col("_all_fwd")).select("user_a", "user_b")


def numbered_accounts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts at either end as ``(number, user_id)``, and the edges as ``(follower, followee)`` between numbers.

    Numbers are ints from 1 in the order of the ids, so they sort as the ids do and take a fraction of their space.
    """
    ids = edges.select(F.explode(F.array("follower_id", "followee_id")).alias("user_id")).distinct()
    ranked = rank_within_groups(ids, [], ["user_id"], "number", few_groups=True)
    accounts = stored(ranked.select(F.col("number").cast("int").alias("number"), "user_id"), "numbered-accounts")
    named = lambda end: accounts.select(F.col("user_id").alias(f"_{end}"), F.col("number").alias(end))
    numbered = skew_split_join(edges, named("follower"), "follower_id", "_follower").select("follower", "followee_id")
    numbered = skew_split_join(numbered, named("followee"), "followee_id", "_followee", hot_keys(edges, "followee_id", _partitions(edges)))
    return accounts, stored(numbered.select("follower", "followee"), "numbered-edges")


def neighbour_lists(links: DataFrame, key: str, other: str, name: str) -> DataFrame:
    """``(key, others)``: the accounts linked to each account, by number, stored for repeated use.

    A list holds at most 16 million accounts; one that is longer is continued in further rows.
    """
    lists = links.groupBy(key, F.shiftright(other, 24)).agg(F.collect_list(other).alias("others"))
    return stored(lists.select(key, "others"), name)


def _partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def edges_between_profiles(profiles: DataFrame, follows: DataFrame, label, name: str) -> DataFrame:
    """Trimmed edges whose two ends both have a profile with a non-null ``label``.

    Each trimmed id has one profile (``one_profile_per_user``); ``label`` maps
    that profile to a column. Each end of every edge is joined to the labels
    by the skew-splitting join: celebrities concentrate edges at the followed end,
    automated accounts at the other. Edges are not pre-grouped by id pair: repeats are
    few, and grouping would cost a shuffle of the whole edge list. Returns
    ``follower_id, followee_id, follower_<name>, followee_<name>, _edges``
    with ``_edges`` = 1 per edge.
    """
    from flockscope.operators.profiles import one_profile_per_user

    chosen = one_profile_per_user(profiles)
    labels = chosen.select(F.col("user_id").alias("_id"), label(chosen).alias("_label")).where(
        F.col("_label").isNotNull()
    )
    pairs = follows.select(
        trim_ctl(F.col("follower_id")).alias("follower_id"),
        trim_ctl(F.col("followee_id")).alias("followee_id"),
        F.lit(1).cast("bigint").alias("_edges"),
    )
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_followees = hot_keys(pairs, "followee_id", partitions)
    follower_labels = labels.select(F.col("_id").alias("_follower_key"), F.col("_label").alias(f"follower_{name}"))
    by_follower = skew_split_join(pairs, follower_labels, "follower_id", "_follower_key").drop("_follower_key")
    followee_labels = labels.select(
        F.col("_id").alias("_followee_key"), F.col("_label").alias(f"followee_{name}")
    )
    joined = skew_split_join(by_follower, followee_labels, "followee_id", "_followee_key", hot_followees)
    return joined.select("follower_id", "followee_id", f"follower_{name}", f"followee_{name}", "_edges")
