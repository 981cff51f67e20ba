"""The table of daily activity under late, repeated and changed deliveries, and after a stop."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from conftest import assert_matches_sql, data_dir
from flockscope import queries
from flockscope.plans import activity
from flockscope.session import fresh_name

SCHEMA = "tweet_id string, user_id string, created_at timestamp, received_at timestamp, retweet_count int"


def _at(day: int, hour: int = 12) -> datetime:
    return datetime(2015, 3, day, hour, tzinfo=timezone.utc)


# Made-up deliveries: a late first tweet of ann, and a tweet that moves from the 2nd to the 3rd and to another author.
FIRST = [("1", "ann", _at(2), _at(2), 1), ("2", " bob", _at(2), _at(2), None), ("2", "bob ", _at(2), _at(2), None)]
LATER = [("3", "ann", _at(1, 23), _at(4), 5), ("1", "cy", _at(3, 0), _at(4), 2)]


def _rows(spark, table: str) -> list[tuple]:
    return sorted(tuple(r) for r in spark.table(table).select("day", "tweets", "authors", "new_authors", "retweets").collect())


def test_late_and_changed_deliveries_restate_their_days(spark):
    table = fresh_name("activity")
    first, later = spark.createDataFrame(FIRST, SCHEMA), spark.createDataFrame(LATER, SCHEMA)
    activity.take_in_deliveries(first, table)
    assert _rows(spark, table) == [(date(2015, 3, 2), 2, 2, 2, 1)]
    activity.take_in_deliveries(later, table)
    expected = [(date(2015, 3, 1), 1, 1, 1, 5), (date(2015, 3, 2), 1, 1, 1, 0), (date(2015, 3, 3), 1, 1, 1, 2)]
    assert _rows(spark, table) == expected
    activity.take_in_deliveries(first, table)  # superseded versions come again
    assert _rows(spark, table) == expected


def test_a_day_without_tweets_left_has_no_row(spark):
    table = fresh_name("activity")
    activity.take_in_deliveries(spark.createDataFrame([("1", "ann", _at(2), _at(2), 1)], SCHEMA), table)
    activity.take_in_deliveries(spark.createDataFrame([("1", "ann", _at(3), _at(4), 1)], SCHEMA), table)
    assert _rows(spark, table) == [(date(2015, 3, 3), 1, 1, 1, 1)]


def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch):
    table = fresh_name("activity")
    activity.take_in_deliveries(spark.createDataFrame(FIRST, SCHEMA), table)
    replace = activity.replace_partitions

    def stop_at_report(df, name):
        if name == table:
            raise RuntimeError("stopped")
        replace(df, name)

    monkeypatch.setattr(activity, "replace_partitions", stop_at_report)
    with pytest.raises(RuntimeError, match="stopped"):
        activity.take_in_deliveries(spark.createDataFrame(LATER, SCHEMA), table)
    monkeypatch.undo()
    activity.take_in_deliveries(spark.createDataFrame([], SCHEMA), table)
    assert [row[0].day for row in _rows(spark, table)] == [1, 2, 3]


def test_few_days_at_a_time_give_the_same_table(spark):
    folder, table = data_dir("odd"), fresh_name("activity")
    assert_matches_sql(queries.daily_activity_table(spark, folder, table, days_per_run=20), folder, activity.DAILY_ACTIVITY_SQL)
    again = queries.daily_activity_table(spark, folder, table)
    assert_matches_sql(again, folder, activity.DAILY_ACTIVITY_SQL)
