"""Runnable reports: each function takes a session and a folder of Parquet tables.

The folder holds ``profiles``, ``follows``, ``tweets``, ``mentions``, ``members``,
``start_centroids``, ``baselines`` and ``raw_lines`` as ``<name>.parquet``. Reports
on raw lines also take a folder of delimited text files (``users/``, ``follows/``, ...).
Each function reads what it needs and returns the report as a DataFrame;
jobs that store files or tables put them in a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``) or in the catalog.
Jobs with a ``work`` folder or a ``table`` name continue what an earlier run with
the same one left there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockscope.operators import graph, profiles as profile_ops, seeding
from flockscope.plans import activity, campaign, feeds, graph_reports, habits, names, nearby, neighbourhoods, places, refresh
from flockscope.session import fresh_dir, fresh_name, path_exists, read_table
from flockscope.sources import lines as line_parsers
from flockscope.sources.schemas import FOLLOWS, USER_FILES, USERS


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def chosen_start_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """As many start centroids as ``start_centroids`` has rows, chosen from the accounts' positions."""
    return seeding.chosen_start_centroids(read_table(spark, folder, "profiles"), read_table(spark, folder, "start_centroids").count())


# Graph reports.
def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return graph.in_degree(*_t(spark, folder, "follows"))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return graph.out_degree(*_t(spark, folder, "follows"))


def in_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_distribution(*_t(spark, folder, "follows"))


def mutual_follow_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_pairs(*_t(spark, folder, "follows"))


def one_profile_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return profile_ops.one_profile_per_user(*_t(spark, folder, "profiles"))


def follow_city_flows(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.follow_city_flows(*_t(spark, folder, "profiles", "follows"))


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.top_followed_accounts(*_t(spark, folder, "profiles", "follows"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.user_activity_summary(*_t(spark, folder, "profiles", "follows", "tweets"))


def edge_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.edge_quality_report(*_t(spark, folder, "follows", "profiles"))


def approx_distinct_followers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.approx_distinct_followers_by_city(*_t(spark, folder, "profiles", "follows"))


def approx_in_degree_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.approx_in_degree_percentiles(*_t(spark, folder, "follows"))


def approx_top_followees(spark: SparkSession, folder: str) -> DataFrame:
    return graph_reports.approx_top_followees(*_t(spark, folder, "follows"))


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    return neighbourhoods.account_influence(*_t(spark, folder, "follows"))


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return neighbourhoods.follow_suggestions(*_t(spark, folder, "follows"))


def infer_home_city(spark: SparkSession, folder: str) -> DataFrame:
    return neighbourhoods.infer_home_city(*_t(spark, folder, "profiles", "follows"))


def mutual_follow_circles(spark: SparkSession, folder: str) -> DataFrame:
    return neighbourhoods.mutual_follow_circles(*_t(spark, folder, "follows"))


def accounts_nearby(spark: SparkSession, folder: str) -> DataFrame:
    return nearby.accounts_nearby(*_t(spark, folder, "profiles"))


def dense_places(spark: SparkSession, folder: str) -> DataFrame:
    return places.dense_places(*_t(spark, folder, "profiles"))


def home_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.home_timelines(*_t(spark, folder, "follows", "tweets"))


def hashtag_spread(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.hashtag_spread(*_t(spark, folder, "tweets", "follows"))


def campaign_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_accounts(*_t(spark, folder, "follows"))


def serial_user_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.serial_user_names(*_t(spark, folder, "profiles"))


def mention_graph(spark: SparkSession, folder: str) -> DataFrame:
    return habits.mention_graph(*_t(spark, folder, "tweets", "mentions", "follows"))


def first_tweet_after_mention(spark: SparkSession, folder: str) -> DataFrame:
    return habits.first_tweet_after_mention(*_t(spark, folder, "tweets", "mentions"))


def posting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return habits.posting_sessions(*_t(spark, folder, "tweets"))


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return habits.trending_hashtags(*_t(spark, folder, "tweets"))


def scan_users(spark: SparkSession, folder: str, lost_values: str | None = None) -> DataFrame:
    """Typed user rows; counts of the values lost in conversion go to the new folder ``lost_values``."""
    lines = line_parsers.raw_lines(spark, folder)
    lost = line_parsers.lost_values(lines).where("source = 'users'")
    lost.write.parquet(lost_values or fresh_dir(spark, "lost-values"))
    return line_parsers.parse_users_lenient(lines)


def scan_users_strict(spark: SparkSession, folder: str) -> DataFrame:
    return line_parsers.parse_users_strict(line_parsers.raw_lines(spark, folder))


def scan_follows(spark: SparkSession, folder: str) -> DataFrame:
    return line_parsers.parse_follows_lenient(line_parsers.raw_lines(spark, folder))


def scan_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return line_parsers.parse_tweets_lenient(line_parsers.raw_lines(spark, folder))


def scan_members(spark: SparkSession, folder: str) -> DataFrame:
    return line_parsers.parse_members(line_parsers.raw_lines(spark, folder))


def scan_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return line_parsers.parse_centroids(line_parsers.raw_lines(spark, folder))


def profile_refresh(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The profiles brought up to date by the user lines; an existing ``table`` is updated in place of the ``profiles`` table."""
    known = table is not None and spark.catalog.tableExists(table)
    profiles = spark.table(table) if known else read_table(spark, folder, "profiles")
    lines = line_parsers.raw_lines(spark, folder)
    return refresh.refresh_profiles(profiles, lines, table or fresh_name("profiles"), fresh_dir(spark, "profile-refresh"))


def daily_activity_table(spark: SparkSession, folder: str, table: str | None = None, days_per_run: int = 30) -> DataFrame:
    """Daily posting activity, kept in ``table``; a later call takes in only the receiving days that are new."""
    return activity.daily_activity_table(read_table(spark, folder, "tweets"), table or fresh_name("daily_activity"), days_per_run)


# Streaming jobs, run over the whole table as it stands and then read back.
def stream_in_degree(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-in-degree")
    jobs.stream_in_degree(spark, f"{folder}/follows.parquet", work)
    return jobs.stream_in_degree_result(spark, work)


def stream_tweet_dedup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-tweet-dedup")
    jobs.stream_tweet_dedup(spark, f"{folder}/tweets.parquet", work)
    schema = read_table(spark, folder, "tweets").schema
    return jobs.stream_tweet_dedup_result(spark, work, schema).select(*jobs.TWEET_COLUMNS)


def stream_hourly_tweets(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-hourly-tweets")
    jobs.stream_hourly_tweets(spark, f"{folder}/tweets.parquet", work)
    return jobs.stream_hourly_tweets_result(spark, work)


def stream_state_max_retweets(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-state-retweets")
    jobs.stream_state_max_retweets(spark, f"{folder}/tweets.parquet", read_table(spark, folder, "profiles"), work)
    return jobs.stream_state_max_retweets_result(spark, work)


def stream_zone_profile(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-zone-profile")
    profiles, follows = _t(spark, folder, "profiles", "follows")
    jobs.stream_zone_profile(spark, f"{folder}/tweets.parquet", profiles, follows, work)
    return jobs.stream_zone_profile_result(spark, work)


def stream_city_reach_by_edge(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-city-reach")
    jobs.stream_city_reach_by_edge(spark, f"{folder}/follows.parquet", read_table(spark, folder, "profiles"), work)
    return jobs.stream_city_reach_by_edge_result(spark, work)


def stream_line_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-line-ingest")
    jobs.stream_line_ingest(spark, f"{folder}/raw_lines.parquet", work)
    return jobs.stream_line_ingest_result(spark, work)


def stream_follow_city_flows(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import jobs

    work = work or fresh_dir(spark, "stream-city-flows")
    jobs.stream_follow_city_flows(spark, f"{folder}/follows.parquet", read_table(spark, folder, "profiles"), work)
    return jobs.stream_follow_city_flows_result(spark, work)


def stream_retweet_surges(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from flockscope.streaming import surges

    work = work or fresh_dir(spark, "stream-retweet-surges")
    surges.stream_retweet_surges(spark, f"{folder}/tweets.parquet", work)
    return surges.stream_retweet_surges_result(spark, work)
