"""Streaming jobs over several landing files, with restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from flockscope.operators.graph import in_degree
from flockscope.streaming import jobs


def _land(df, folder, parts, order=None, only=None):
    """Write ``df`` as ``parts`` landing files (or just those in ``only``), split in ``order``."""
    with_part = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    if order:
        with_part = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)) - 1)
    for p in only if only is not None else range(parts):
        chunk = with_part.where(F.col("_part") == p).drop("_part")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{p}")


def _forget_last_commit(work):
    """Remove the record of the last finished batch and its checksum, so the batch runs again."""
    commits = f"{work}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")


def test_in_degree_survives_restart_and_new_files(spark, tmp_path):
    follows = spark.read.parquet(f"{data_dir('odd')}/follows.parquet")
    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    _land(follows, landing, 4, only=[0, 1])
    jobs.stream_in_degree(spark, f"{landing}/*", work, files_per_batch=1)
    # Two more files arrive after the first run stopped.
    _land(follows, landing, 4, only=[2, 3])
    jobs.stream_in_degree(spark, f"{landing}/*", work, files_per_batch=1)
    jobs.stream_in_degree(spark, f"{landing}/*", work, files_per_batch=1)
    got = jobs.stream_in_degree_result(spark, work)
    assert_same_rows(rows_of(got, got.columns), rows_of(in_degree(follows), got.columns))


def test_hourly_and_state_reports_over_batches(spark, tmp_path):
    from conftest import duck
    from flockscope.streaming.jobs import HOURLY_TWEETS_SQL, STATE_MAX_RETWEETS_SQL

    odd = data_dir("odd")
    tweets = spark.read.parquet(f"{odd}/tweets.parquet")
    profiles = spark.read.parquet(f"{odd}/profiles.parquet")
    landing = str(tmp_path / "tweets")
    _land(tweets, landing, 3, order="received_at")

    work = str(tmp_path / "hourly")
    jobs.stream_hourly_tweets(spark, f"{landing}/*", work, files_per_batch=1)
    got = jobs.stream_hourly_tweets_result(spark, work)
    res = duck(odd).execute(HOURLY_TWEETS_SQL)
    names = [c[0] for c in res.description]
    expected = [tuple(r[names.index(c)] for c in got.columns) for r in res.fetchall()]
    expected = [(w.replace(tzinfo=None).isoformat(), n, m) for w, n, m in expected]
    assert_same_rows(rows_of(got, got.columns), expected)
    final = jobs.stream_hourly_tweets_result(spark, work, final_only=True)
    latest = tweets.agg(F.max("received_at")).first()[0]
    assert final.count() < got.count()
    assert all(r.window_start.timestamp() + 3 * 3600 <= latest.timestamp() for r in final.collect())

    work = str(tmp_path / "states")
    jobs.stream_state_max_retweets(spark, f"{landing}/*", profiles, work, files_per_batch=1)
    got = jobs.stream_state_max_retweets_result(spark, work)
    res = duck(odd).execute(STATE_MAX_RETWEETS_SQL)
    names = [c[0] for c in res.description]
    expected = [tuple(r[names.index(c)] for c in got.columns) for r in res.fetchall()]
    assert_same_rows(rows_of(got, got.columns), expected)


def test_city_flows_over_batches_equal_the_batch_report(spark, tmp_path):
    from flockscope.plans.graph_reports import follow_city_flows

    odd = data_dir("odd")
    profiles = spark.read.parquet(f"{odd}/profiles.parquet")
    follows = spark.read.parquet(f"{odd}/follows.parquet")
    landing = str(tmp_path / "edges")
    _land(follows, landing, 3)
    work = str(tmp_path / "flows")
    jobs.stream_follow_city_flows(spark, f"{landing}/*", profiles, work, files_per_batch=1)
    got = jobs.stream_follow_city_flows_result(spark, work)
    expected = follow_city_flows(profiles, follows)
    assert_same_rows(rows_of(got, got.columns), rows_of(expected, got.columns))
