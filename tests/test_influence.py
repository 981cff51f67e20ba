"""Influence scores against the solution of the linear equations they are defined by."""

from __future__ import annotations

import numpy as np

from conftest import data_dir
from flockscope import queries
from flockscope.plans import neighbourhoods
from flockscope.plans.neighbourhoods import account_influence
from flockscope.session import stored


def _solved(edges: set[tuple[str, str]]) -> dict[str, float]:
    ids = sorted({x for e in edges for x in e})
    place = {x: i for i, x in enumerate(ids)}
    passes = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        passes[place[b], place[a]] = 1
    follows = passes.sum(axis=0)
    passes = np.where(follows > 0, passes / np.maximum(follows, 1), 1 / len(ids))
    scores = np.linalg.solve(np.eye(len(ids)) - 0.85 * passes, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, scores, strict=True))


def _check(got, edges):
    expected = _solved(edges)
    assert {r.user_id for r in got} == set(expected)
    assert all(abs(r.influence / expected[r.user_id] - 1) < 1e-3 for r in got)
    assert abs(sum(r.influence for r in got) - 1) < 1e-9
    assert all(r.followers == sum(b == r.user_id for _, b in edges) for r in got)


def test_influence_of_a_small_graph(spark):
    # Two accounts that only follow each other, a chain, a repeated edge, a self-follow and empty ids.
    rows = [("a", "b"), ("b", "a"), ("a ", "b"), ("c", "d"), ("d", "e"), ("c", "c"), ("", "a"), ("a", " ")]
    got = account_influence(spark.createDataFrame(rows, "follower_id string, followee_id string")).collect()
    _check(got, {("a", "b"), ("b", "a"), ("c", "d"), ("d", "e")})


def test_influence_without_edges(spark):
    assert account_influence(spark.createDataFrame([], "follower_id string, followee_id string")).count() == 0


def test_influence_of_the_follow_table(spark):
    folder = data_dir("sf0.001")
    table = spark.read.parquet(f"{folder}/follows.parquet").collect()
    white = "".join(map(chr, range(33)))
    edges = {(r.follower_id.strip(white), r.followee_id.strip(white)) for r in table}
    _check(queries.account_influence(spark, folder).collect(), {(a, b) for a, b in edges if a and b and a != b})


def test_the_common_level_of_all_shares_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(neighbourhoods, "stored", lambda table, name: rounds.append(name) or stored(table, name), raising=False)
    # A made-up random graph in which a third of the accounts follow nobody.
    draw = np.random.default_rng(3)
    edges = {(f"u{a}", f"u{b}") for a, b in zip(draw.integers(0, 200, 1500), draw.integers(0, 300, 1500), strict=True) if a != b}
    got = account_influence(spark.createDataFrame(sorted(edges), "follower_id string, followee_id string")).collect()
    _check(got, edges)
    assert 0 < rounds.count("shares") <= 14


def test_influence_that_swings_to_and_fro_settles(spark):
    # Two groups that only follow each other, one of them with an audience of its own.
    edges = {(f"a{i}", f"b{j}") for i in range(3) for j in range(2)} | {(f"b{j}", f"a{i}") for i in range(3) for j in range(2)}
    edges |= {(f"fan{i}", "a0") for i in range(20)}
    got = account_influence(spark.createDataFrame(sorted(edges), "follower_id string, followee_id string")).collect()
    _check(got, edges)
