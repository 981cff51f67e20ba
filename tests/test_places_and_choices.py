"""Dense places, chosen start centroids, campaign accounts and retweet surges, against plain searches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from conftest import assert_same_rows, data_dir, rows_of
from flockscope import queries
from flockscope.operators.profiles import one_profile_per_user
from flockscope.operators.seeding import chosen_start_centroids
from flockscope.plans import places as dense
from flockscope.plans.campaign import campaign_accounts
from flockscope.plans.places import dense_places
from flockscope.streaming import surges

WHITE = "".join(map(chr, range(33)))


def profiles_at(spark, places):
    """Made-up accounts at ``(id, latitude, longitude)``."""
    schema = spark.read.parquet(f"{data_dir('odd')}/profiles.parquet").schema
    base = dict.fromkeys(schema.fieldNames()) | {"user_name": "someone", "follower_count": 1}
    rows = [tuple((base | {"user_id": i, "latitude": lat, "longitude": lon})[c] for c in schema.fieldNames()) for i, lat, lon in places]
    return spark.createDataFrame(rows, schema)


def plain_places(profiles):
    """Compare all accounts, then walk from core account to core account."""
    rows = [
        r for r in one_profile_per_user(profiles).collect()
        if r.user_id and r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
    ]
    rows.sort(key=lambda r: r.user_id)
    lat, lon = np.radians([r.latitude for r in rows]), np.radians([r.longitude for r in rows])
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    core = (km <= 5).sum(1) >= 5
    place = {}
    for start in np.flatnonzero(core):
        todo = [start] if start not in place else []
        while todo:
            at = todo.pop()
            if at not in place:
                place[at] = start
                todo += [n for n in np.flatnonzero(core & (km[at] <= 5)) if n not in place]
    for i in np.flatnonzero(~core):
        near = np.where(core, np.round(km[i], 6), np.inf)
        if near.min(initial=np.inf) <= 5:
            place[i] = place[int(near.argmin())]
    members = defaultdict(list)
    for i, start in place.items():
        members[start].append(i)
    out = []
    for start, own in members.items():
        x, y, z = (np.cos(lat) * np.cos(lon))[own].mean(), (np.cos(lat) * np.sin(lon))[own].mean(), np.sin(lat)[own].mean()
        out.append((rows[start].user_id, len(own), int(core[own].sum()), float(np.degrees(np.arctan2(z, np.hypot(x, y)))), float(np.degrees(np.arctan2(y, x)))))
    return out


def test_dense_places_equal_a_comparison_of_all_accounts(spark, folder):
    got = queries.dense_places(spark, folder)
    assert_same_rows(rows_of(got, got.columns), plain_places(spark.read.parquet(f"{folder}/profiles.parquet")))


def test_dense_places_of_scattered_accounts(spark):
    draw = np.random.default_rng(5)
    # Thin and thick clouds on both sides of the date line and around a pole, where cubes are met at every angle.
    clouds = [((10, 180), 0.15, 300), ((10.4, -179.7), 0.02, 200), ((89.95, 0), 0.1, 150), ((-30, 20), 0.3, 250)]
    places = []
    for (lat, lon), width, n in clouds:
        for dlat, dlon in draw.normal(0, width, (n, 2)):
            places.append((f"{len(places):05}", float(np.clip(lat + dlat, -90, 90)), float((lon + dlon + 180) % 360 - 180)))
    places += [("x", None, 1.0), ("y", 95.0, 1.0), ("  ", 10.0, 180.0)]
    profiles = profiles_at(spark, places)
    expected = plain_places(profiles)
    assert len(expected) > 5
    for table in (profiles, profiles.repartition(7)):
        got = dense_places(table)
        assert_same_rows(rows_of(got, got.columns), expected)
    assert dense_places(profiles.limit(0)).count() == 0


def test_cubes_around_accounts_are_never_broadcast(spark):
    spots = spark.sql("SELECT * FROM VALUES ('a', 0.0D, 0.0D, 0.0D), ('b', 1.0D, 1.0D, 1.0D), ('c', 9.0D, 0.0D, 0.0D) AS t(spot, x, y, z)")
    near = dense._within(spots, spots, 2.0)
    assert near._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    assert sorted((r.from_spot, r.spot) for r in near.collect()) == [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b"), ("c", "c")]


def cost(points, centres):
    return float(((points[:, None] - np.array(centres)) ** 2).sum(2).min(1).sum())


def test_start_centroids_of_few_positions(spark):
    profiles = profiles_at(spark, [("a", 1.0, 2.0), ("b", 1.0, 2.0), ("c", 3.0, 4.0), ("d", None, 4.0)])
    assert [tuple(r) for r in chosen_start_centroids(profiles, 5).collect()] == [(0, 1.0, 2.0), (1, 3.0, 4.0)]
    assert chosen_start_centroids(profiles, 1).count() == 1
    assert chosen_start_centroids(profiles.limit(0), 3).count() == 0


@pytest.mark.parametrize("at_first", [3, 1000])
def test_campaign_accounts_equal_plain_picks(spark, folder, at_first):
    follows = spark.read.parquet(f"{folder}/follows.parquet")
    audience = defaultdict(set)
    for r in follows.collect():
        a, b = r.follower_id.strip(WHITE), r.followee_id.strip(WHITE)
        if a and b and a != b:
            audience[b].add(a)
    reached, expected = set(), []
    while len(expected) < 50:
        best = min(audience, key=lambda u: (-len(audience[u] - reached), u))
        gain = len(audience[best] - reached)
        if not gain:
            break
        reached |= audience[best]
        expected.append((len(expected) + 1, best, len(audience[best]), gain, len(reached)))
    assert sorted(tuple(r) for r in campaign_accounts(follows, at_first=at_first).collect()) == expected


def test_surges_do_not_depend_on_batches(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 20)
    draw = np.random.default_rng(2)
    # Made-up deliveries of three tweets over four days, many of them exactly a day apart.
    rows = {(f"t{draw.integers(3)}", start + dt.timedelta(hours=int(draw.integers(96)))): int(draw.integers(0, 40)) for _ in range(200)}
    rows = [(tweet, at, n if n < 38 else None) for (tweet, at), n in rows.items()]
    expected = [
        b for b in rows
        if b[2] is not None and any(a[0] == b[0] and a[2] and 2 * a[2] <= b[2] and dt.timedelta(0) < b[1] - a[1] <= dt.timedelta(days=1) for a in rows)
    ]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for part in range(4):
        # Files hold deliveries of all days, and some deliveries come twice.
        some = rows[part::4] + rows[:3]
        spark.createDataFrame(some, surges.DELIVERIES).coalesce(1).write.parquet(f"{landing}/part-{part}")
        if part % 2:
            surges.stream_retweet_surges(spark, f"{landing}/*", work, files_per_batch=1)
    got = surges.stream_retweet_surges_result(spark, work)
    assert sorted((r.tweet_id, r.received_at, r.retweet_count) for r in got.collect()) == sorted(expected)
