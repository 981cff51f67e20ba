"""What accounts get to see through those they follow: home timelines, and hashtags taken up from others.

Every tweet counts once, as its latest delivery, and its text is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import trim_ctl
from flockscope.operators.ranking import top_n_per_group
from flockscope.operators.skew import hot_keys, skew_split_join
from flockscope.plans.network import follow_edges
from flockscope.plans.sql_parts import trim_sql
from flockscope.plans.tweets import TWEET_LATEST_VERSION_SQL, latest_delivery
from flockscope.session import stored


def home_timelines(follows: DataFrame, tweets: DataFrame, n: int = 20) -> DataFrame:
    """``(user_id, rank, tweet_id, author_id, created_at)``: the ``n`` newest tweets of all that an account follows.

    An account's ``n`` newest tweets come from the ``n`` followed authors who tweeted last. So every edge first
    carries only its author's last tweet, and just the edges to those authors then bring up to ``n`` tweets each.
    """
    newest = [F.desc("created_at"), F.desc("tweet_id")]
    posted = latest_delivery(tweets, "user_id", "created_at").select(trim_ctl(F.col("user_id")).alias("author"), "tweet_id", "created_at")
    recent = stored(top_n_per_group(posted.where("author <> '' AND tweet_id IS NOT NULL"), ["author"], newest, n, "place"), "recent-tweets")

    edges = follow_edges(follows)
    last = recent.where("place = 1").select("author", "created_at", "tweet_id")
    followed = skew_split_join(edges, last, "followee_id", "author").select("follower_id", "author", "created_at", "tweet_id")
    chosen = stored(top_n_per_group(followed, ["follower_id"], newest, n).select("follower_id", F.col("author").alias("followed")), "authors-to-read")
    lists = recent.groupBy("author").agg(F.collect_list(F.struct("created_at", "tweet_id")).alias("posts"))
    read = skew_split_join(chosen, lists, "followed", "author").select("follower_id", "author", F.inline("posts"))
    ranked = top_n_per_group(read, ["follower_id"], newest, n)
    return ranked.select(F.col("follower_id").alias("user_id"), F.col("rank").cast("int").alias("rank"), "tweet_id", F.col("author").alias("author_id"), "created_at")


def hashtag_spread(tweets: DataFrame, follows: DataFrame) -> DataFrame:
    """``(hashtag, users, after_followed, first_used_at)``: how many accounts used a tag, and how many after one they follow.

    A follow edge matters for the tags that both its accounts used. Each edge is looked up from
    the account with fewer tags, so one that uses thousands of tags doesn't bring them to all its followers.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("hashtags"), " ")))
    posted = latest_delivery(tweets, "user_id", "hashtags", "created_at").select(trim_ctl(F.col("user_id")).alias("user"), words.alias("hashtag"), "created_at")
    uses = posted.where("user <> '' AND hashtag LIKE '#_%'").groupBy("user", "hashtag").agg(F.min("created_at").alias("used_at"))
    uses = stored(uses, "first-uses")

    edges = follow_edges(follows)
    hot = hot_keys(edges, "followee_id", int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tags = uses.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    follower, followee = [tags.select(F.col("user").alias(f"{end}_key"), F.col("n").alias(f"{end}_tags")) for end in ("follower", "followee")]
    both = skew_split_join(skew_split_join(edges, follower, "follower_id", "follower_key"), followee, "followee_id", "followee_key", hot)
    fewer = F.col("follower_tags") <= F.col("followee_tags")
    ends = both.select(
        F.when(fewer, F.col("follower_id")).otherwise(F.col("followee_id")).alias("near"),
        F.when(fewer, F.col("followee_id")).otherwise(F.col("follower_id")).alias("far"),
        fewer.alias("near_follows"),
    )
    ends = stored(ends, "edges-with-tags")
    listed = uses.groupBy("user").agg(F.collect_list(F.struct("hashtag", "used_at")).alias("uses"))
    carried = skew_split_join(ends, listed, "near", "user").select("near", "far", "near_follows", F.inline("uses"))
    # A tag holds no space, so the last space tells it from the account.
    use = lambda account: F.concat_ws(" ", account, "hashtag")
    carried = stored(carried.withColumn("use", use("far")).withColumnRenamed("used_at", "near_at").drop("far"), "carried-tags")
    met = skew_split_join(carried, uses.select(use("user").alias("far_use"), F.col("user").alias("far"), F.col("used_at").alias("far_at")), "use", "far_use")
    later = F.when(F.col("near_follows"), F.col("near_at") > F.col("far_at")).otherwise(F.col("far_at") > F.col("near_at"))
    taken = met.where(later).select("hashtag", F.when(F.col("near_follows"), F.col("near")).otherwise(F.col("far")).alias("user")).distinct()

    used = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("users"), F.min("used_at").alias("first_used_at"))
    after = taken.groupBy("hashtag").agg(F.count(F.lit(1)).alias("after_followed"))
    counted = used.join(after, "hashtag", "left")
    return counted.select("hashtag", "users", F.coalesce("after_followed", F.lit(0).cast("bigint")).alias("after_followed"), "first_used_at")


_EDGES = f"""
e as (
  select distinct {trim_sql('follower_id')} as a, {trim_sql('followee_id')} as b from follows
  where {trim_sql('follower_id')} <> '' and {trim_sql('followee_id')} <> '' and {trim_sql('follower_id')} <> {trim_sql('followee_id')})
"""

# Row-by-row SQL (DuckDB dialect): every tweet of every followed account is ranked.
HOME_TIMELINES_SQL = f"""
with {_EDGES},
t as (select {trim_sql('user_id')} as author_id, tweet_id, created_at from ({TWEET_LATEST_VERSION_SQL})),
r as (
  select a as user_id, cast(row_number() over (partition by a order by created_at desc, tweet_id desc) as integer) as rank, tweet_id, author_id, created_at
  from e join t on author_id = b)
select * from r where rank <= 20
"""

HASHTAG_SPREAD_SQL = f"""
with {_EDGES},
t as (
  select {trim_sql('user_id')} as u, unnest(string_split(lower(hashtags), ' ')) as hashtag, created_at
  from ({TWEET_LATEST_VERSION_SQL})),
f as (select u, hashtag, min(created_at) as used_at from t where u <> '' and hashtag like '#_%' group by all),
late as (select distinct f.u, f.hashtag from f join e on e.a = f.u join f g on g.u = e.b and g.hashtag = f.hashtag and g.used_at < f.used_at)
select f.hashtag, count(*) as users, count(late.u) as after_followed, min(f.used_at) as first_used_at
from f left join late on late.u = f.u and late.hashtag = f.hashtag group by f.hashtag
"""
