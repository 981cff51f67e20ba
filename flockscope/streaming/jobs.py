"""Streaming versions of the running reports.

Each job takes the folder of arriving files (and static tables where the
report needs them) plus a work folder holding its checkpoint and its output.
Calling the job again with the same work folder picks up only new files;
``*_result`` reads the current report from the output.

Each micro-batch writes its own output folder, which a replay after a
failure overwrites instead of adding to. Two kinds of output exist:

* updates of Spark's state store (running in-degree, first delivery per
  tweet, best retweet count per hour or state and tweet): the latest value
  per key is the report;
* partial sums per batch where a batch is best reduced per author before it
  meets a large static table (zone profile, by-edge reach): the report is
  their grouped total. Summing per batch keeps an author with a twentieth of
  all tweets to one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockscope.plans.quality import CHECKS, checked_lines, routed
from flockscope.plans.zones import AVERAGED, zoned_profiles
from flockscope.streaming.runner import (
    bucketed_static,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

_ON_TIME = 2 * 3600


def _table_name(work: str, what: str) -> str:
    """A catalog name for a job's static table, stable for one work folder."""
    import hashlib

    return f"{what}_{hashlib.sha1(work.encode()).hexdigest()[:12]}"


# Running in-degree: Spark's own state store keeps one count per id; each
# batch emits the counts it changed, and the latest count per id wins.
def stream_in_degree(spark: SparkSession, follows_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Keep running in-degree counts of the arriving follow edges."""
    edges = stream_table(spark, follows_path, files_per_batch)
    counts = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    run_until_caught_up(
        counts, f"{work}/checkpoint", lambda df, i: write_batch(df, f"{work}/out", i, {"in_degree": F.max}), output_mode="update"
    )


def stream_in_degree_result(spark: SparkSession, work: str) -> DataFrame:
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("in_degree", T.LongType())])
    return read_batches(spark, f"{work}/out", schema).groupBy("user_id").agg(F.max("in_degree").alias("in_degree"))


# Deduplicated tweets: Spark's state store keeps, per tweet id, when it was first
# received, stamped with the time of the micro-batch that brought it. Each batch
# reports the ids it touched; an id is new exactly when its first delivery
# carries this batch's stamp. Only the rows of new ids are fetched from the
# landed files and written, so the state holds no tweet text.
TWEET_COLUMNS = (
    "user_id", "status", "original_text", "copy_text", "link", "tweet_id", "created_at", "received_at",
    "retweet_count", "favorite", "mentioned_user_id", "hashtags",
)


def stream_tweet_dedup(spark: SparkSession, tweets_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Emit each tweet once, at its first delivery; deliveries arrive in ``received_at`` order."""
    out = f"{work}/out"
    stamped = stream_table(spark, tweets_path, files_per_batch).withColumn("_batch_time", F.current_timestamp())
    earliest = stamped.groupBy("tweet_id").agg(
        F.min(F.struct("received_at", "_batch_time")).alias("_t"),
        F.max("_batch_time").alias("_now"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_t._batch_time") == F.col("_now"))
        new = new.select(F.col("tweet_id").alias("_id"), F.col("_t.received_at").alias("_first")).persist()
        try:
            since, until = new.agg(F.unix_micros(F.min("_first")), F.unix_micros(F.max("_first"))).first()
            received = F.col("received_at")
            # The range lets Parquet skip the files of earlier batches.
            in_range = received.between(F.timestamp_micros(F.lit(since)), F.timestamp_micros(F.lit(until)))
            landed = spark.read.parquet(tweets_path).select(*TWEET_COLUMNS).where(in_range | received.isNull())
            first = F.col("tweet_id").eqNullSafe(F.col("_id")) & received.eqNullSafe(F.col("_first"))
            write_batch(landed.join(new, first, "left_semi").dropDuplicates(["tweet_id"]), out, batch_id)
        finally:
            new.unpersist()

    run_until_caught_up(earliest, f"{work}/checkpoint", handle, output_mode="update")


def stream_tweet_dedup_result(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, f"{work}/out", schema).drop("batch")


# Hourly tweets: on-time deliveries reduced per (hour, tweet id) in Spark's state.
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("max_retweets", T.IntegerType()),
    T.StructField("last_received", T.TimestampType()),
])


def stream_hourly_tweets(spark: SparkSession, tweets_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Count distinct on-time tweets per posting hour as deliveries arrive.

    Spark's state keeps, per (hour, tweet id), the best retweet count and
    latest delivery. The watermark trails the newest ``created_at`` by the
    two on-time hours: with deliveries arriving in ``received_at`` order, no
    on-time delivery can fall behind it, and the state of hours it has
    passed is dropped. Each batch writes the (hour, tweet) rows it updated.
    """
    stream = stream_table(spark, tweets_path, files_per_batch)
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    on_time = stream.where(delay <= F.lit(_ON_TIME * 1_000_000)).withWatermark("created_at", "2 hours")
    per_tweet = on_time.groupBy(F.window("created_at", "1 hour"), "tweet_id").agg(
        F.max("retweet_count").alias("max_retweets"), F.max("received_at").alias("last_received")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "tweet_id", "max_retweets",
                                 "last_received"), f"{work}/out", batch_id, {"max_retweets": F.max, "last_received": F.max})

    run_until_caught_up(per_tweet, f"{work}/checkpoint", handle, output_mode="update")


def stream_hourly_tweets_result(spark: SparkSession, work: str, final_only: bool = False) -> DataFrame:
    """Per hour: distinct on-time tweets and their best retweet count.

    With ``final_only``, only hours no on-time delivery can still reach are
    returned: those ending two hours or more before the latest delivery seen.
    """
    parts = read_batches(spark, f"{work}/out", HOURLY)
    per_tweet = parts.groupBy("window_start", "tweet_id").agg(F.max("max_retweets").alias("m"))
    report = per_tweet.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("tweets"), F.max("m").alias("max_retweets")
    )
    if final_only:
        latest = parts.agg(F.max("last_received").alias("_seen"))
        cut = F.col("window_start") + F.expr("INTERVAL 3 HOURS") <= F.col("_seen")
        report = report.join(latest, cut, "inner").drop("_seen")
    return report


# Per-state retweets against static profiles.
STATE_PARTS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("max_retweets", T.IntegerType()),
])


def stream_state_max_retweets(spark: SparkSession, tweets_path: str, profiles: DataFrame, work: str,
                              files_per_batch: int | None = None) -> None:
    """Track the best retweet count and distinct tweets per profile state.

    Spark's state keeps the best retweet count per (author, tweet id). Each batch joins the
    pairs it updated to the profile states, an author with many tweets split over several
    tasks, and writes the result.
    """
    from flockscope.operators.skew import skew_split_join

    states = bucketed_static(
        profiles.select(F.col("user_id").alias("_author"), "state").distinct(),
        "_author",
        _table_name(work, "static_states"),
    )
    stream = stream_table(spark, tweets_path, files_per_batch).select("user_id", "tweet_id", "retweet_count")
    best = stream.groupBy("user_id", "tweet_id").agg(F.max("retweet_count").alias("max_retweets"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            joined = skew_split_join(batch, states, "user_id", "_author")
            write_batch(joined.select("state", "tweet_id", "max_retweets"), f"{work}/out", batch_id, {"max_retweets": F.max})
        finally:
            batch.unpersist()

    run_until_caught_up(best, f"{work}/checkpoint", handle, output_mode="update")


def stream_state_max_retweets_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, f"{work}/out", STATE_PARTS)
    per_tweet = parts.groupBy("state", "tweet_id").agg(F.max("max_retweets").alias("m"))
    return per_tweet.groupBy("state").agg(F.max("m").alias("max_retweets"), F.count(F.lit(1)).alias("tweets"))


# Zone profile with tweets streaming: the static side (zoned profiles with
# their out-degree) is computed once; each batch adds weighted partial sums.
def _sum_cols():
    cols = [T.StructField("zone", T.StringType()), T.StructField("state", T.StringType()),
            T.StructField("max_retweets", T.IntegerType())]
    for c, _ in AVERAGED:
        cols += [T.StructField(f"{c}__sum", T.DecimalType(38, 0)), T.StructField(f"{c}__w", T.DecimalType(38, 0))]
    return T.StructType(cols)


ZONE_PARTS = _sum_cols()


def stream_zone_profile(spark: SparkSession, tweets_path: str, profiles: DataFrame, follows: DataFrame,
                        work: str, files_per_batch: int | None = None) -> None:
    """Maintain the zone profile as tweets arrive; profiles and edges are static."""
    out_deg = follows.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    static = zoned_profiles(profiles).join(out_deg, "user_id", "inner").select(
        "user_id", "zone", "state", "out_degree", *[c for c, _ in AVERAGED]
    )
    static_table = bucketed_static(static, "user_id", _table_name(work, "static_zones"))
    stream = stream_table(spark, tweets_path, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_author = batch.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("tweets"), F.max("retweet_count").alias("max_retweets")
        )
        joined = static_table.join(per_author, "user_id", "inner")
        w = (F.col("out_degree") * F.col("tweets")).cast("decimal(38,0)")
        aggs = [F.max("max_retweets").alias("max_retweets")]
        for c, _ in AVERAGED:
            aggs += [
                F.sum(F.col(c).cast("decimal(38,0)") * w).alias(f"{c}__sum"),
                F.sum(F.when(F.col(c).isNotNull(), w)).alias(f"{c}__w"),
            ]
        merge = {c: F.max if c == "max_retweets" else F.sum for c in ZONE_PARTS.fieldNames()[2:]}
        write_batch(joined.groupBy("zone", "state").agg(*aggs), f"{work}/out", batch_id, merge)

    run_until_caught_up(stream, f"{work}/checkpoint", handle)


def stream_zone_profile_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, f"{work}/out", ZONE_PARTS)
    aggs = [F.max("max_retweets").alias("max_retweets")]
    for c, name in AVERAGED:
        aggs.append((F.sum(f"{c}__sum").cast("double") / F.sum(f"{c}__w").cast("double")).alias(name))
    return parts.groupBy("zone", "state").agg(*aggs)


# By-edge city reach with edges streaming against static profiles.
REACH_PARTS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("total_followers", T.LongType()),
    T.StructField("friends_sum", T.DecimalType(38, 0)),
    T.StructField("friends_w", T.DecimalType(38, 0)),
    T.StructField("statuses_sum", T.DecimalType(38, 0)),
    T.StructField("statuses_w", T.DecimalType(38, 0)),
])


def stream_city_reach_by_edge(spark: SparkSession, follows_path: str, profiles: DataFrame, work: str,
                              files_per_batch: int | None = None) -> None:
    """Maintain the by-edge city reach as edges arrive; profiles are static."""
    prof = bucketed_static(
        profiles.select(F.coalesce(F.col("city"), F.lit("")).alias("city"), "user_id", "friend_count", "status_count"),
        "user_id",
        _table_name(work, "static_profiles"),
    )
    stream = stream_table(spark, follows_path, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deg = batch.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_d"))
        j = prof.join(deg, "user_id", "inner")
        w = F.col("_d").cast("decimal(38,0)")
        part = j.groupBy("city").agg(
            F.sum("_d").cast("bigint").alias("total_followers"),
            F.sum(F.col("friend_count").cast("decimal(38,0)") * w).alias("friends_sum"),
            F.sum(F.when(F.col("friend_count").isNotNull(), w)).alias("friends_w"),
            F.sum(F.col("status_count").cast("decimal(38,0)") * w).alias("statuses_sum"),
            F.sum(F.when(F.col("status_count").isNotNull(), w)).alias("statuses_w"),
        )
        write_batch(part, f"{work}/out", batch_id, {c: F.sum for c in REACH_PARTS.fieldNames()[1:]})

    run_until_caught_up(stream, f"{work}/checkpoint", handle)


def stream_city_reach_by_edge_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, f"{work}/out", REACH_PARTS)
    return parts.groupBy("city").agg(
        F.sum("total_followers").cast("bigint").alias("total_followers"),
        F.call_function("div", F.sum("friends_sum"), F.sum("friends_w")).cast("int").alias("avg_friends"),
        F.call_function("div", F.sum("statuses_sum"), F.sum("statuses_w")).cast("int").alias("avg_statuses"),
    )


# Raw line ingest: each batch validates its lines, routes valid ones to typed
# tables per source and invalid ones, with their reason, to quarantine.


def stream_line_ingest(spark: SparkSession, lines_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Validate arriving raw lines into typed tables per source and a quarantine."""
    stream = stream_table(spark, lines_path, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch).persist()
        try:
            for name, rows in routed(checked).items():
                write_batch(rows, f"{work}/{name}", batch_id)
        finally:
            checked.unpersist()

    run_until_caught_up(stream, f"{work}/checkpoint", handle)


def stream_line_ingest_result(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/checks", CHECKS).drop("batch")


# Row-by-row SQL (DuckDB dialect) for the final state of the streaming reports
# whose batch counterparts do not already state it.
TWEET_FIRST_DELIVERY_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by tweet_id order by received_at) as rn from tweets)
where rn = 1
"""

HOURLY_TWEETS_SQL = """
select time_bucket(interval 1 hour, created_at) as window_start, count(distinct tweet_id) as tweets,
       max(retweet_count) as max_retweets
from tweets where epoch_us(received_at) - epoch_us(created_at) <= 7200000000
group by 1
"""

STATE_MAX_RETWEETS_SQL = """
select p.state, max(t.retweet_count) as max_retweets, count(distinct t.tweet_id) as tweets
from tweets t join profiles p on p.user_id = t.user_id
group by p.state
"""


# Follow edges between home cities as edges arrive; both ends' cities come from
# one profile per trimmed id, stored once as a bucketed table. Each batch joins
# its edges inside foreachBatch, the followed end through the skew-splitting
# join, and writes edge counts per (follower city, followed city, follower).
CITY_FLOW_PARTS = T.StructType([
    T.StructField("follower_city", T.StringType()),
    T.StructField("followee_city", T.StringType()),
    T.StructField("follower_id", T.StringType()),
    T.StructField("edges", T.LongType()),
])


def stream_follow_city_flows(spark: SparkSession, follows_path: str, profiles: DataFrame, work: str,
                             files_per_batch: int | None = None) -> None:
    """Maintain edge counts and distinct followers between home cities as edges arrive."""
    from flockscope.functions.text import trim_ctl
    from flockscope.operators.profiles import one_profile_per_user
    from flockscope.operators.skew import skew_split_join

    cities = bucketed_static(
        one_profile_per_user(profiles).select("user_id", F.coalesce(F.col("city"), F.lit("")).alias("city")),
        "user_id",
        _table_name(work, "static_cities"),
    )
    stream = stream_table(spark, follows_path, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        edges = batch.select(
            trim_ctl(F.col("follower_id")).alias("follower_id"), trim_ctl(F.col("followee_id")).alias("followee_id")
        )
        a = cities.select(F.col("user_id").alias("_follower_key"), F.col("city").alias("follower_city"))
        b = cities.select(F.col("user_id").alias("_followee_key"), F.col("city").alias("followee_city"))
        by_follower = skew_split_join(edges, a, "follower_id", "_follower_key").drop("_follower_key")
        both = skew_split_join(by_follower, b, "followee_id", "_followee_key")
        part = both.groupBy("follower_city", "followee_city", "follower_id").agg(F.count(F.lit(1)).alias("edges"))
        write_batch(part, f"{work}/out", batch_id, {"edges": F.sum})

    run_until_caught_up(stream, f"{work}/checkpoint", handle)


def stream_follow_city_flows_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, f"{work}/out", CITY_FLOW_PARTS)
    latest = parts.groupBy("follower_city", "followee_city", "follower_id").agg(F.sum("edges").alias("edges"))
    return latest.groupBy("follower_city", "followee_city").agg(
        F.sum("edges").cast("bigint").alias("edges"), F.count(F.lit(1)).alias("distinct_followers")
    )
