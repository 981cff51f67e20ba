"""Collapse repeated account profiles to one per account id.

Re-crawls leave some ids with several differing profiles. Picking one is a
``max`` over a struct of the columns in priority order: Spark compares
structs field by field, nulls lowest and NaN above every number, and the
aggregate combines map-side, so an id with many rows costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import null_to_empty, trim_ctl
from flockscope.sources.schemas import USER_FIELDS

# Columns deciding which profile wins, in priority order.
PROFILE_PRIORITY = (
    "city", "friend_count", "status_count", "user_name", "follower_count",
    "favorite_count", "account_age", "state", "longitude", "latitude",
)


def one_profile_per_user(profiles: DataFrame) -> DataFrame:
    """One profile per trimmed user id: the greatest by ``PROFILE_PRIORITY``.

    Every column is returned as stored except ``user_id``, which is trimmed.
    """
    best = F.max(F.struct(*[F.col(c) for c in PROFILE_PRIORITY])).alias("_p")
    picked = profiles.groupBy(trim_ctl(F.col("user_id")).alias("user_id")).agg(best)
    return picked.select(
        "user_id", *[F.col(f"_p.{c}").alias(c) for c in USER_FIELDS if c != "user_id"]
    )


def reach_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles as the by-user city report reads them: one per trimmed id.

    Ids and city are trimmed and a null city reads as ``''``; profiles
    without a friend or status count are dropped; among the rest the
    greatest ``(city, friend_count, status_count)`` wins, remaining columns
    breaking ties so the choice is deterministic.
    """
    cleaned = profiles.where(
        F.col("friend_count").isNotNull() & F.col("status_count").isNotNull()
    ).select(
        trim_ctl(F.col("user_id")).alias("user_id"),
        trim_ctl(null_to_empty(F.col("city"))).alias("city"),
        "friend_count",
        "status_count",
        *[c for c in PROFILE_PRIORITY[3:]],
    )
    best = F.max(F.struct(*[F.col(c) for c in PROFILE_PRIORITY])).alias("_p")
    return cleaned.groupBy("user_id").agg(best).select(
        "user_id",
        F.col("_p.city").alias("city"),
        F.col("_p.friend_count").alias("friend_count"),
        F.col("_p.status_count").alias("status_count"),
    )
