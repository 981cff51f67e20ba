"""A stored table of daily posting activity that follows tweets as they trickle in.

Beside the report, a second table ``<name>_tweets`` holds the version of each tweet that
counts, in one partition per day. New deliveries are compared with it, and only
the days on which something changed are written again, in both tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockscope.functions.text import trim_ctl
from flockscope.plans.sql_parts import trim_sql
from flockscope.plans.tweets import TWEET_LATEST_VERSION_SQL
from flockscope.session import fresh_dir, stored
from flockscope.sources.tables import declare_table, replace_partitions

REPORT = T.StructType([T.StructField(c, T.LongType()) for c in ("tweets", "authors", "new_authors", "retweets")] + [T.StructField("day", T.DateType())])
COUNTED = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("day", T.DateType()),
])
VERSION = ("received_at", "created_at", "author", "retweets")  # compared in this order
DAY = 86400


def _day_number(at: str) -> Column:
    """Days from 1970-01-01 to a timestamp in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(at) / F.lit(DAY * 1_000_000)).cast("int")


def _property(spark: SparkSession, table: str, key: str) -> str | None:
    return next((r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == key), None)


def _finish(spark: SparkSession, table: str) -> None:
    """Put the changes that a run has ready into both tables; doing so twice does no harm."""
    path = _property(spark, table, "ready")
    if not path:
        return
    tweets, report, days = (spark.read.parquet(f"{path}/{name}") for name in ("tweets", "report", "days"))
    replace_partitions(tweets.select(*COUNTED.fieldNames()), f"{table}_tweets")
    replace_partitions(report.select(*REPORT.fieldNames()), table)
    for row in days.join(report, "day", "left_anti").collect():  # days that lost their last tweet
        for name in (table, f"{table}_tweets"):
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (day = DATE'{row.day}')")
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('ready')")


def take_in_deliveries(deliveries: DataFrame, table: str) -> None:
    """Bring ``table`` up to date with further deliveries of tweets, in any order and number.

    All changed days are complete in the shared work folder before the first of them is replaced. A run that
    stops in between is finished by the next one. Deliveries taken in before change nothing. Those without
    a tweet id, ``created_at`` or ``received_at`` are left out.
    """
    spark = deliveries.sparkSession
    declare_table(spark, table, REPORT, partitioned_by=("day",))
    declare_table(spark, f"{table}_tweets", COUNTED, partitioned_by=("day",))
    _finish(spark, table)
    counted = spark.table(f"{table}_tweets")

    fields = ["received_at", "created_at", trim_ctl(F.col("user_id")).alias("author"), F.coalesce("retweet_count", F.lit(0)).cast("bigint").alias("retweets")]
    dated = deliveries.where("tweet_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL")
    latest = stored(dated.groupBy("tweet_id").agg(F.max(F.struct(*fields)).alias("version")), "latest-deliveries")
    held = counted.join(latest.select("tweet_id"), "tweet_id", "left_semi")
    held = held.select("tweet_id", F.struct(*VERSION).alias("old"), F.col("day").alias("old_day"))
    newer = latest.join(held, "tweet_id", "left").where("old IS NULL OR version > old")
    day = F.date_from_unix_date(_day_number("version.created_at")).alias("day")
    newer = stored(newer.select("tweet_id", "version.*", day, "old_day", F.col("old.author").alias("old_author")), "newer-deliveries")

    # One value per calendar day.
    days = newer.select(F.explode(F.array("day", "old_day")).alias("day")).where("day IS NOT NULL").distinct()
    changed = [row.day for row in days.collect()]
    if not changed:
        return
    path = fresh_dir(spark, "daily-activity")
    spark.createDataFrame([(d,) for d in changed], "day date").write.parquet(f"{path}/days")
    in_changed = F.col("day").isin(changed)
    kept = counted.where(in_changed).join(newer.select("tweet_id"), "tweet_id", "left_anti")
    kept.unionByName(newer.select(*COUNTED.fieldNames())).repartition("day", F.pmod(F.xxhash64("tweet_id"), F.lit(16))).write.parquet(f"{path}/tweets")
    tweets = spark.read.parquet(f"{path}/tweets")

    moved = _moved_first_days(counted, tweets, newer, in_changed)
    numbers = tweets.groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("author").alias("authors"), F.sum("retweets").alias("retweets")
    )
    before = spark.table(table).select("day", F.struct("tweets", "authors", "retweets").alias("old"), F.col("new_authors").alias("known"))
    both = before.join(moved, "day", "full").join(numbers.select("day", F.struct("tweets", "authors", "retweets").alias("new")), "day", "full")
    restated = both.where(in_changed | (F.col("more") != 0)).select(
        "day", F.when(in_changed, F.col("new")).otherwise(F.col("old")).alias("n"), (F.coalesce("known", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("new_authors")
    )
    restated.where("n IS NOT NULL").select("day", "n.*", "new_authors").coalesce(1).write.parquet(f"{path}/report")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('ready' = '{path}')")
    _finish(spark, table)


def _moved_first_days(counted: DataFrame, tweets: DataFrame, newer: DataFrame, in_changed: Column) -> DataFrame:
    """``(day, more)``: how many more authors than before have their first tweet on a day; only authors of changed tweets can move."""
    authors = newer.select(F.explode(F.array("author", "old_author")).alias("author")).where("author IS NOT NULL").distinct()
    none = F.lit(None).cast("date")
    seen = counted.select("author", F.col("day").alias("before"), F.when(~in_changed, F.col("day")).alias("after"))
    seen = seen.unionByName(tweets.select("author", none.alias("before"), F.col("day").alias("after")))
    first = seen.join(authors, "author", "left_semi").groupBy("author").agg(F.min("before").alias("before"), F.min("after").alias("after"))
    steps = F.explode(F.array(F.struct(F.col("before").alias("day"), F.lit(-1).alias("step")), F.struct(F.col("after").alias("day"), F.lit(1).alias("step"))))
    return first.where("NOT before <=> after").select(steps.alias("s")).where("s.day IS NOT NULL").groupBy("s.day").agg(F.sum("s.step").alias("more"))


def daily_activity_table(tweets: DataFrame, table: str, days_per_run: int = 30) -> DataFrame:
    """``(day, tweets, authors, new_authors, retweets)`` after all receiving days that ``table`` has not seen yet.

    They are taken in oldest first, ``days_per_run`` at a time, which bounds the work of a long backlog. Each tweet
    counts once, as last delivered, on the UTC day it was posted.
    """
    spark = tweets.sparkSession
    declare_table(spark, table, REPORT, partitioned_by=("day",))
    seen = int(_property(spark, table, "received_through") or -(10**6))
    fresh = tweets.select(_day_number("received_at").alias("n")).where(F.col("n") > seen).distinct()
    received = sorted(row.n for row in fresh.collect())
    for first in range(0, len(received), days_per_run):
        some = received[first : first + days_per_run]
        start, end = F.timestamp_seconds(F.lit(some[0] * DAY)), F.timestamp_seconds(F.lit((some[-1] + 1) * DAY))
        take_in_deliveries(tweets.where((F.col("received_at") >= start) & (F.col("received_at") < end)), table)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('received_through' = '{some[-1]}')")
    _finish(spark, table)
    return spark.table(table).select("day", "tweets", "authors", "new_authors", "retweets")


# Row-by-row SQL (DuckDB dialect) over all deliveries at once.
DAILY_ACTIVITY_SQL = f"""
with t as (
  select {trim_sql('user_id')} as author, cast(created_at at time zone 'UTC' as date) as day, retweet_count
  from ({TWEET_LATEST_VERSION_SQL})),
firsts as (select author, min(day) as day from t group by author),
new as (select day, count(*) as new_authors from firsts group by day)
select t.day, count(*) as tweets, count(distinct author) as authors, coalesce(any_value(new_authors), 0) as new_authors,
       cast(coalesce(sum(retweet_count), 0) as bigint) as retweets
from t left join new on new.day = t.day group by t.day
"""
