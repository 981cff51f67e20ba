"""Operators against brute-force Python on small made-up rows, odd cases included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flockscope.operators.components import connected_components
from flockscope.operators.graph import mutual_pairs
from flockscope.operators.ranking import rank_within_groups, top_n_per_group
from flockscope.operators.skew import hot_keys, skew_split_join


def _groups(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group holding most rows, several small ones, a null group and repeated values.
    for i in range(600):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((g, rnd.randint(0, 20), f"n{rnd.randint(0, 50)}"))
    return rows, spark.createDataFrame(rows, "g string, v int, name string")


def test_rank_within_groups_matches_sorting(spark):
    rows, df = _groups(spark)
    ranked = rank_within_groups(df, ["g"], ["v", "name"], num_partitions=5).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r["rank"], r.v, r.name))
    for g, got in by_group.items():
        got.sort()
        assert [x[0] for x in got] == list(range(1, len(got) + 1))
        expected = sorted((v, n) for gg, v, n in rows if gg == g)
        assert [(v, n) for _, v, n in got] == expected
    assert sum(len(v) for v in by_group.values()) == len(rows)


def test_top_n_per_group(spark):
    rows, df = _groups(spark)
    top = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 3).collect()
    for g in {"hot", "a", "b", None}:
        expected = sorted(((-v, n) for gg, v, n in rows if gg == g))[:3]
        got = sorted((-r.v, r.name) for r in top if r.g == g)
        assert got == expected


def test_skew_split_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold", 1), ("cold", 1), ("none", 2), (None, 3)],
        "k string, x int",
    )
    small = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("cold", "C2"), (None, "N")], "key string, label string")
    plain = big.join(small, big.k == small.key, "inner")
    cols = ["k", "x", "key", "label"]
    joined = skew_split_join(big, small, "k", "key")
    assert sorted(joined.select(cols).collect()) == sorted(plain.select(cols).collect())
    assert [(r.hot_key, r.splits) for r in hot_keys(big, "k", 8).collect()] == [("hot", 8)]


def test_mutual_pairs_brute_force(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "a"), ("a", "a"), ("c", "a"), ("", "c"), ("c", ""), (" a", "b"), ("b", "c")]
    df = spark.createDataFrame(edges, "follower_id string, followee_id string")
    got = {(r.user_a, r.user_b) for r in mutual_pairs(df).collect()}
    s = set(edges)
    expected = {(min(a, b), max(a, b)) for a, b in s if a != b and (b, a) in s}
    assert got == expected


def _components(links):
    """The smallest node that links reach, for each node."""
    around = {}
    for a, b in links:
        around.setdefault(a, {a}).add(b)
        around.setdefault(b, {b}).add(a)
    least = {node: node for node in around}
    changed = True
    while changed:
        new = {node: min(least[other] for other in others) for node, others in around.items()}
        changed, least = new != least, new
    return least


def test_connected_components_of_chains_stars_and_hot_nodes(spark):
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    hot = [(5000, i) for i in range(100, 1300)] + [(5000, 39)]
    loose = [(rnd.randrange(6000, 6400), rnd.randrange(6400, 6800)) for _ in range(250)]
    links = chain + hot + loose
    table = spark.createDataFrame([*links, *links[:5], (7, 7), (None, 3)], "a long, b long")
    found = connected_components(table, "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _components(links)


def test_components_that_are_stars_take_no_round(spark):
    table = spark.createDataFrame([(i, i % 10) for i in range(10, 60)], "a long, b long")
    spark.sparkContext.setJobGroup("stars", "links to the smallest node")
    try:
        found = connected_components(table, "a", "b")
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("stars"))
    finally:
        spark.sparkContext.setJobGroup("other", "")
    assert {r.node: r.component for r in found.collect()} == {i: i % 10 for i in range(60)}
    assert jobs < 10
