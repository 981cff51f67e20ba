"""Fixed positional schemas of the input files, in file order."""

from __future__ import annotations

from pyspark.sql import types as T

USER_FIELDS = (
    "user_id", "user_name", "friend_count", "follower_count", "status_count",
    "favorite_count", "account_age", "city", "state", "longitude", "latitude",
)
USER_COUNTS = ("friend_count", "follower_count", "status_count", "favorite_count")
USER_COORDS = ("longitude", "latitude")

FOLLOW_FIELDS = ("follower_id", "followee_id")

TWEET_FIELDS = (
    "user_id", "status", "original_text", "copy_text", "link", "tweet_id", "time",
    "retweet_count", "favorite", "mentioned_user_id", "hashtags",
)

MEMBER_FIELDS = ("cluster", "latitude", "longitude", "follower_count", "name_length", "user_name")


def _struct(fields, types):
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in fields])


USERS = _struct(USER_FIELDS, {
    **{c: T.IntegerType() for c in USER_COUNTS},
    **{c: T.DoubleType() for c in USER_COORDS},
})
# User files as the table over them shows them: coordinates keep their text, the age is a number.
USER_FILES = _struct(USER_FIELDS, {c: T.IntegerType() for c in (*USER_COUNTS, "account_age")})
FOLLOWS = _struct(FOLLOW_FIELDS, {})
TWEETS = _struct(TWEET_FIELDS, {"retweet_count": T.IntegerType()})
MEMBERS = _struct(MEMBER_FIELDS, {
    "cluster": T.IntegerType(),
    **{c: T.DoubleType() for c in MEMBER_FIELDS[1:5]},
})
CENTROIDS = T.StructType([
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])


def ddl(schema: T.StructType) -> str:
    """Column list for a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
