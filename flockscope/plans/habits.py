"""Reports on how accounts tweet: whom they mention, when they post, which tags rise.

Every tweet counts once, as its latest delivery. Of that delivery only the
columns a report needs travel through the shuffle, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockscope.functions.text import trim_ctl
from flockscope.operators.ranking import top_n_per_group
from flockscope.plans.tweets import TWEET_LATEST_VERSION_SQL, latest_delivery


def mention_graph(tweets: DataFrame, mentions: DataFrame, follows: DataFrame) -> DataFrame:
    """Who mentions whom, in how many tweets and since when, and whether they follow or are mentioned back.

    Mentions, follow edges and mentions in the other direction meet in one grouping by pair of
    accounts, so a celebrity's edges never gather in one task.
    """
    authors = latest_delivery(tweets, "user_id", "created_at").select("tweet_id", trim_ctl(F.col("user_id")).alias("author_id"), "created_at")
    named = mentions.select("tweet_id", trim_ctl(F.col("mentioned_user_id")).alias("mentioned_id")).distinct()
    pair = ["author_id", "mentioned_id"]
    made = named.join(authors, "tweet_id").where("author_id <> '' and mentioned_id <> ''").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("tweets"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    yes, no = F.lit(True), F.lit(False)
    back = made.select(F.col("mentioned_id").alias("author_id"), F.col("author_id").alias("mentioned_id"), no.alias("follows"), yes.alias("mentioned_back"))
    edges = follows.select(
        trim_ctl(F.col("follower_id")).alias("author_id"), trim_ctl(F.col("followee_id")).alias("mentioned_id"), yes.alias("follows"), no.alias("mentioned_back")
    )
    facts = made.select("*", no.alias("follows"), no.alias("mentioned_back"))
    facts = facts.unionByName(back, allowMissingColumns=True).unionByName(edges, allowMissingColumns=True)
    found = facts.groupBy(*pair).agg(*[F.max(c).alias(c) for c in ("tweets", "first_at", "last_at", "follows", "mentioned_back")])
    return found.where("tweets is not null")


def posting_sessions(tweets: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each account's runs of tweets without a pause of more than ``pause_minutes``.

    Tweets within one stretch of the clock as long as the pause always share a session. They
    are combined first, so an account's tweets reach the ordered step as one row per
    stretch, however many it posts.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("created_at")
    stretches = (
        latest_delivery(tweets, "user_id", "created_at")
        .groupBy(trim_ctl(F.col("user_id")).alias("user_id"), F.floor(at / F.lit(pause)).alias("_stretch"))
        .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("_tweets"))
    )
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    marked = stretches.withColumn("_new", F.coalesce(gap > pause, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_tweets").alias("tweets")
    ).drop("_session")


def trending_hashtags(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` hashtags used most above their average over the seven days before.

    The ordered step sees one row per tag and day.
    """
    day = F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int")
    words = F.array_distinct(F.split(F.lower("hashtags"), " "))
    tags = latest_delivery(tweets, "hashtags", "created_at").select(day.alias("_day"), F.explode(words).alias("hashtag"))
    daily = tags.where("hashtag like '#_%'").groupBy("_day", "hashtag").agg(F.count(F.lit(1)).alias("tweets"))
    week = Window.partitionBy("hashtag").orderBy("_day").rangeBetween(-7, -1)
    compared = daily.withColumn("previous_week", F.coalesce(F.sum("tweets").over(week), F.lit(0).cast("bigint")))
    rising = compared.withColumn("_rise", 7 * F.col("tweets") - F.col("previous_week")).where("_rise > 0")
    top = top_n_per_group(rising, ["_day"], [F.desc("_rise"), F.asc("hashtag")], n)
    return top.select(F.date_from_unix_date("_day").alias("day"), F.col("rank").cast("int").alias("rank"), "hashtag", "tweets", "previous_week")


def first_tweet_after_mention(tweets: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each mention of another account, with the first tweet that account posts later, null if there is none.

    An account's tweets and mentions are merged in order of time within stretches of six hours; a mention after the
    stretch's last tweet takes the first tweet of the next stretch with any. So neither a celebrity's mentions nor an
    automated account's tweets are ever ordered as a whole.
    """
    posted = latest_delivery(tweets, "user_id", "created_at").select("tweet_id", trim_ctl(F.col("user_id")).alias("author_id"), F.unix_micros("created_at").alias("at"))
    named = mentions.select("tweet_id", trim_ctl(F.col("mentioned_user_id")).alias("account")).distinct()
    made = named.join(posted, "tweet_id").where("account <> '' AND account <> author_id")
    tweet = F.struct(F.col("at").alias("next_at"), F.col("tweet_id").alias("next_id"))
    events = made.select("account", "at", "tweet_id", F.lit(None).cast("struct<next_at:bigint,next_id:string>").alias("tweet")).unionByName(
        posted.select(F.col("author_id").alias("account"), "at", "tweet_id", tweet.alias("tweet"))
    )
    events = events.withColumn("stretch", F.floor(F.col("at") / (6 * 3_600_000_000)))
    later = Window.partitionBy("account", "stretch").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    within = events.withColumn("following", F.min("tweet").over(later)).where("tweet IS NULL")

    firsts = events.groupBy("account", "stretch").agg(F.min("tweet").alias("first"))
    onwards = Window.partitionBy("account").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    after = firsts.select("account", "stretch", F.last("first", ignorenulls=True).over(onwards).alias("after"))
    found = within.join(after, ["account", "stretch"]).withColumn("found", F.coalesce("following", "after"))
    return found.select(
        "tweet_id",
        F.col("account").alias("mentioned_id"),
        F.timestamp_micros("at").alias("mentioned_at"),
        F.col("found.next_id").alias("next_tweet_id"),
        F.timestamp_micros("found.next_at").alias("next_tweet_at"),
        ((F.col("found.next_at") - F.col("at")) / 1e6).alias("delay_seconds"),
    )


# Row-by-row SQL (DuckDB dialect) stating the reports row by row.
def _mention_graph_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    return f"""
with latest as ({TWEET_LATEST_VERSION_SQL}),
named as (
  select distinct l.tweet_id, {trim_sql('l.user_id')} as author_id, {trim_sql('m.mentioned_user_id')} as mentioned_id, l.created_at
  from latest l join mentions m on m.tweet_id = l.tweet_id),
pairs as (
  select author_id, mentioned_id, count(*) as tweets, min(created_at) as first_at, max(created_at) as last_at
  from named where author_id <> '' and mentioned_id <> '' group by all),
edges as (select distinct {trim_sql('follower_id')} as a, {trim_sql('followee_id')} as b from follows)
select p.*, exists (select 1 from edges where a = p.author_id and b = p.mentioned_id) as follows,
       exists (select 1 from pairs q where q.author_id = p.mentioned_id and q.mentioned_id = p.author_id) as mentioned_back
from pairs p
"""


def _first_tweet_after_mention_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    return f"""
with t as (select tweet_id, {trim_sql('user_id')} as author_id, created_at from ({TWEET_LATEST_VERSION_SQL})),
made as (
  select distinct t.*, {trim_sql('m.mentioned_user_id')} as mentioned_id from t join mentions m on m.tweet_id = t.tweet_id),
r as (
  select m.tweet_id, m.mentioned_id, m.created_at as mentioned_at, n.tweet_id as next_tweet_id, n.created_at as next_tweet_at,
         epoch_us(n.created_at) / 1e6 - epoch_us(m.created_at) / 1e6 as delay_seconds,
         row_number() over (partition by m.tweet_id, m.mentioned_id order by n.created_at nulls last, n.tweet_id) as place
  from made m left join t n on n.author_id = m.mentioned_id and n.created_at > m.created_at
  where m.mentioned_id <> '' and m.mentioned_id <> m.author_id)
select * exclude (place) from r where place = 1
"""


def _posting_sessions_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    return f"""
with t as (select {trim_sql('user_id')} as user_id, tweet_id, created_at from ({TWEET_LATEST_VERSION_SQL})),
marked as (
  select *, coalesce(created_at - lag(created_at) over w > interval 30 minutes, true) as new
  from t window w as (partition by user_id order by created_at, tweet_id)),
numbered as (select *, count(*) filter (where new) over (partition by user_id order by created_at, tweet_id) as session from marked)
select user_id, min(created_at) as session_start, max(created_at) as session_end, count(*) as tweets
from numbered group by user_id, session
"""


MENTION_GRAPH_SQL = _mention_graph_sql()
FIRST_TWEET_AFTER_MENTION_SQL = _first_tweet_after_mention_sql()
POSTING_SESSIONS_SQL = _posting_sessions_sql()
TRENDING_HASHTAGS_SQL = f"""
with tags as (
  select distinct tweet_id, cast(timezone('UTC', created_at) as date) as day, unnest(string_split(lower(hashtags), ' ')) as hashtag
  from ({TWEET_LATEST_VERSION_SQL})),
daily as (select day, hashtag, count(*) as tweets from tags where hashtag like '#_%' group by all),
compared as (
  select d.*, coalesce((select sum(p.tweets) from daily p
    where p.hashtag = d.hashtag and p.day < d.day and p.day >= d.day - 7), 0) as previous_week
  from daily d),
r as (
  select day, cast(row_number() over (partition by day order by 7 * tweets - previous_week desc, hashtag) as integer) as rank,
         hashtag, tweets, previous_week
  from compared where 7 * tweets > previous_week)
select * from r where rank <= 10
"""
