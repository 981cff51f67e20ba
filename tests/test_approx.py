"""Approximate reports stay within their error bounds of the exact values."""

from __future__ import annotations

import bisect

from conftest import data_dir, duck
from flockscope import queries as q


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_followers_by_city(spark):
    folder = data_dir("sf0.01")
    got = {r.city: r.followers for r in q.approx_distinct_followers_by_city(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        select coalesce(p.city, '') as city, count(distinct f.follower_id)
        from follows f join profiles p on p.user_id = f.followee_id group by 1""").fetchall())
    assert set(got) == set(exact)
    assert all(_within(got[c], exact[c]) for c in exact)


def test_in_degree_percentiles(spark):
    folder = data_dir("sf0.01")
    degrees = sorted(r[0] for r in duck(folder).execute(
        "select count(*) from follows group by followee_id").fetchall())
    n = len(degrees)
    for r in q.approx_in_degree_percentiles(spark, folder).collect():
        lo, hi = bisect.bisect_left(degrees, r.in_degree), bisect.bisect_right(degrees, r.in_degree)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.p, r.in_degree)
