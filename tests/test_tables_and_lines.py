"""Catalog table jobs rerun safely; line parsers on made-up lines with every odd case."""

from __future__ import annotations
from flockscope.sources import lines as L


# Made-up raw lines covering the dirt the loaders must handle.
LINES = [
    ("users", "u.txt", 0, "user_id,user_name,friend_count,follower_count,status_count,favorite_count,age,city,state,longitude,latitude"),
    ("users", "u.txt", 1, " 7,ann,10,20,30,40,5,troy ,NY,-75.0,42.1\r"),
    ("users", "u.txt", 2, "8,bob,abc,12.5,3000000000,,,,,NaN,1e3"),
    ("users", "u.txt", 3, ""),
    ("users", "u.txt", 4, "9,cy,1,2,3,4,5,city,ST,-100.5,40.0,extra"),
    ("users", "u.txt", 5, "10,dee,1,2,3,4,5,city,ST,-100.5,"),
    ("follows", "f.txt", 0, "1,2"),
    ("follows", "f.txt", 1, "3\t4"),
    ("follows", "f.txt", 2, " 5,,"),
    ("members", "m.txt", 0, "1,40.0,-74.0,100,5,ann"),
    ("members", "m.txt", 1, "x,40.0,-74.0,100,5,bob"),
    ("members", "m.txt", 2, "7,40.0,-74.0,abc,5,cy"),
    ("centroids", "c.txt", 0, "0\t40.0,-74.0,9,9"),
    ("centroids", "c.txt", 1, "1\t"),
    ("centroids", "c.txt", 2, "2,40.0,-74.0"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "source string, file_name string, line_no bigint, line string")


def test_lenient_users(spark):
    got = {r.line_no: r for r in L.parse_users_lenient(_lines(spark)).collect()}
    assert set(got) == {0, 1, 2, 4, 5}
    assert got[0].friend_count is None and got[0].user_id == "user_id"
    r = got[1]
    assert (r.user_id, r.city, r.friend_count, r.longitude, r.latitude) == (" 7", "troy ", 10, -75.0, 42.1)
    r = got[2]
    assert (r.friend_count, r.follower_count, r.status_count, r.favorite_count) == (None, None, None, None)
    assert r.longitude is None and r.latitude == 1000.0 and r.city is None
    assert got[4].latitude == 40.0 and got[5].latitude is None


def test_strict_users_drop_wrong_field_counts(spark):
    got = {r.line_no: r for r in L.parse_users_strict(_lines(spark)).collect()}
    assert set(got) == {0, 1, 2}
    assert got[1].user_id == "7" and got[1].city == "troy"
    assert got[2].city == "" and got[2].status_count is None


def test_follows_members_centroids(spark):
    df = _lines(spark)
    f = {r.line_no: (r.follower_id, r.followee_id) for r in L.parse_follows_lenient(df).collect()}
    assert f == {0: ("1", "2"), 1: ("3\t4", None), 2: (" 5", None)}
    strict = {r.line_no for r in L.parse_follows_strict(df).collect()}
    assert strict == {0}
    m = L.parse_members(df).collect()
    assert [(r.cluster, r.follower_count, r.user_name) for r in m] == [(1, 100.0, "ann")]
    c = L.parse_centroids(df).collect()
    assert [(r.cluster, r.latitude, r.longitude) for r in c] == [(0, 40.0, -74.0)]
