"""Reports over a few made-up accounts, compared with rows worked out by hand, and jobs that are run again."""

from __future__ import annotations


import pytest
from pyspark.sql import types as T

from flockscope import queries as q
from flockscope.sources.schemas import USERS

USER_ROWS = [
    ("1", "ann", 10, 100, 5, 1, "30", "Boston", "MA", -71.0, 42.0),
    ("2", "bobby", 21, 200, 8, None, "30", "Boston", "MA", -71.5, 42.5),
    ("3", "carol_long_name_9", 30, 5, 9, 3, "30", "New York", "NY", -75.0, 41.0),
    ("4", "dee", 40, 400, 12, 4, "30", "Denver", "CO", -105.0, 39.5),
    ("5", "eve", 50, 500, 15, 5, "30", "Seattle", "WA", -122.0, 47.5),
    ("6", "frank", 60, 600, 18, 6, "30", "Austin", "TX", -97.5, 30.0),
]
EDGES = [("2", "1"), ("3", "1"), ("3", "1"), ("1", "2"), ("1", "3"), ("4", "3"), ("5", "99"), ("4", "5")]
TWEETS = [("1", 7), ("1", 2), ("2", None), ("3", 4), ("4", 9), ("5", 1), ("6", 8)]


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("accounts"))
    spark.createDataFrame(USER_ROWS, USERS).write.parquet(f"{folder}/profiles.parquet")
    spark.createDataFrame(EDGES, "follower_id string, followee_id string").write.parquet(f"{folder}/follows.parquet")
    spark.createDataFrame(TWEETS, "user_id string, retweet_count int").write.parquet(f"{folder}/tweets.parquet")
    starts = [(0, 42.0, -71.0), (1, 40.0, -110.0)]
    spark.createDataFrame(starts, "cluster int, latitude double, longitude double").write.parquet(f"{folder}/start_centroids.parquet")
    return folder


def rows(df):
    """Rows as tuples, whole numbers alike whatever their type."""
    return sorted(tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in df.collect())


ZONES = [
    ("central", "NY", 4, 30, 5, 3, 9),
    ("east", "MA", 7, 12.2, 120, 1, 5.6),
    ("mountain", "CO", 9, 40, 400, 4, 12),
    ("pacific", "WA", 1, 50, 500, 5, 15),
]


def test_hot_followers_and_followees_go_through_a_report(spark, small_folder, tmp_path):
    """One account makes 4% of the edges and another gets 10%; both are above a task's fair share of some runs."""
    folder = str(tmp_path)
    spark.read.parquet(f"{small_folder}/profiles.parquet").write.parquet(f"{folder}/profiles.parquet")
    edges = [("1", str(2 + i % 5)) for i in range(40)] + [(str(2 + i % 5), "6") for i in range(100)]
    edges += [(str(1 + i % 6), str(1 + i % 5)) for i in range(860)]
    spark.createDataFrame(edges, "follower_id string, followee_id string").write.parquet(f"{folder}/follows.parquet")
    city = {r[0]: r[7] for r in USER_ROWS}
    expected = {}
    for a, b in edges:
        expected[city[a], city[b]] = expected.get((city[a], city[b]), 0) + 1
    got = {(r[0], r[1]): r["edges"] for r in q.follow_city_flows(spark, folder).collect()}
    assert got == expected
