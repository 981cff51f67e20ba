"""Reports on how accounts hang together, against searches over the whole graph."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from flockscope import queries
from flockscope.operators.ranking import top_n_per_group
from flockscope.plans import names, nearby

WHITE = "".join(map(chr, range(33)))
EDGES = "follower_id string, followee_id string"


def graph(spark, folder):
    """Followers of each account, and the accounts tied to it."""
    edges = {(r.follower_id.strip(WHITE), r.followee_id.strip(WHITE)) for r in spark.read.parquet(f"{folder}/follows.parquet").collect()}
    followers, ties = defaultdict(set), defaultdict(set)
    for a, b in edges:
        if a and b and a != b:
            followers[b].add(a)
            ties[a].add(b)
            ties[b].add(a)
    return followers, ties


def plain_cores(ties):
    """Take away the account with the fewest neighbours left, over and over."""
    left = {a: set(n) for a, n in ties.items()}
    cores, level = {}, 0
    while left:
        account = min(left, key=lambda a: len(left[a]))
        level = max(level, len(left[account]))
        cores[account] = level
        for other in left.pop(account):
            left[other].discard(account)
    return cores


PROFILE = "user_id string, user_name string, friend_count int, follower_count int, status_count int, favorite_count int, account_age string, city string, state string, longitude double, latitude double"


def test_neighbours_at_the_date_line_the_pole_and_one_spot(spark):
    spots = [(f"same{i:02}", 10.0, 20.0) for i in range(12)]
    line = [("west", 0.0, 179.95), ("east", 0.0, -179.95), ("edge", 0.0, 180.0), ("edge2", 0.0, -180.0)]
    pole = [("p1", 89.99, 0.0), ("p2", 89.99, 180.0), ("p3", 89.95, 90.0)]
    alone = [("far", -45.0, 0.0), ("none", None, 1.0), ("bad", 91.0, 0.0), ("nan", float("nan"), 0.0)]
    table = spark.createDataFrame([(i, i, 1, 1, 1, 1, None, "x", None, lon, lat) for i, lat, lon in spots + line + pole + alone], PROFILE)
    got = defaultdict(list)
    for r in sorted(nearby.accounts_nearby(table).collect()):
        got[r.user_id].append((r.nearby_id, r.distance_km))
    assert got["same03"] == [(f"same{i:02}", 0.0) for i in (0, 1, 2, 4, 5)]
    assert got["same11"] == [(f"same{i:02}", 0.0) for i in range(5)]
    assert got["edge"] == [("edge2", 0.0), ("east", 5.56), ("west", 5.56)]
    assert got["east"] == [("edge", 5.56), ("edge2", 5.56), ("west", 11.119)]
    assert [n for n, _ in got["p1"]] == ["p2", "p3"]
    assert not {"far", "none", "bad", "nan"} & set(got)


def test_a_crowd_is_not_offered_to_each_of_its_accounts(spark, monkeypatch):
    offered = []
    monkeypatch.setattr(nearby, "top_n_per_group", lambda df, *rest: offered.append(df) or top_n_per_group(df, *rest))
    rnd = random.Random(3)
    # A city of many accounts, a suburb that sees it from afar, and one account on its own between them.
    places = [(f"c{i}", rnd.gauss(40.0, 0.02), rnd.gauss(-75.0, 0.02)) for i in range(1500)]
    places += [(f"s{i}", rnd.gauss(40.25, 0.001), rnd.gauss(-75.0, 0.001)) for i in range(4)] + [("between", 40.15, -75.0)]
    table = spark.createDataFrame([(i, i, 1, 1, 1, 1, None, "x", None, lon, lat) for i, lat, lon in places], PROFILE)
    got = defaultdict(list)
    for r in sorted(nearby.accounts_nearby(table).collect()):
        got[r.user_id].append((r.distance_km, r.nearby_id))

    at = [(i, [math.cos(b) * math.cos(a), math.cos(b) * math.sin(a), math.sin(b)]) for i, b, a in ((i, math.radians(lat), math.radians(lon)) for i, lat, lon in places)]
    for i, here in at[::25] + at[-5:]:
        km = sorted((round(2 * 6371 * math.asin(math.dist(here, there) / 2), 3), j) for j, there in at if j != i)
        assert got[i] == [near for near in km[:5] if near[0] <= 25]
    assert offered[-1].count() < 20 * len(places)


def test_names_made_in_series(spark):
    made = ["Moran_0001", "moran_0002 ", "moran_0010", "anan", "ananan", "an", "a", None, "", "émile", "emile", "moran_0001"]
    table = spark.createDataFrame([(f"u{i}", n, 1, 1, 1, 1, None, None, None, None, None) for i, n in enumerate(made)], PROFILE)
    got = {(r.name_a, r.name_b): (round(r.similarity, 3), r.accounts_a, r.accounts_b) for r in names.serial_user_names(table).collect()}
    assert got == {("moran_0001", "moran_0002"): (0.8, 2, 1), ("moran_0001", "moran_0010"): (0.8, 2, 1)}


def test_names_of_all_lengths_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    made = {"".join(rnd.choices("abc", k=rnd.choice([2, 3, 4, 5, 9, 20, 21, 22, 28, 31]))) for _ in range(150)}
    made |= {name[:-1] + rnd.choice("abcd") for name in made} | {name + "ab" for name in made}
    pieces = {name: Counter(name[i : i + 2] for i in range(len(name) - 1)) for name in made if len(name) > 1}
    expected = {(a, b) for a in pieces for b in pieces if a < b and (pieces[a] & pieces[b]).total() / (pieces[a] | pieces[b]).total() >= 0.7}
    table = spark.createDataFrame([(n, n, 1, 1, 1, 1, None, None, None, None, None) for n in sorted(made)], PROFILE)
    found = [(r.name_a, r.name_b) for r in names.serial_user_names(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_names_with_one_rare_piece_in_common_are_not_compared(spark):
    rows = [(["ab", "bc", "cd", "de", "ef"], ["ab", "bx", "xy", "yz", "zz"]), (["ab", "bc", "cd", "de", "ef"], ["ab", "bc", "cd", "de", "eg"])]
    table = spark.createDataFrame(rows, "a array<string>, b array<string>")
    keys = [names._meeting_keys(F.col(side), 0.7) for side in "ab"]
    assert [r[0] for r in table.select(F.arrays_overlap(*keys)).collect()] == [False, True]


@pytest.mark.parametrize("report,sql", [(queries.serial_user_names, names.SERIAL_USER_NAMES_SQL)])
def test_no_pair_is_missing_from_larger_tables(spark, report, sql):
    assert_matches_sql(report(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)
