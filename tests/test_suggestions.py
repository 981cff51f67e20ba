"""Suggested accounts around accounts that many follow and that follow many."""

from __future__ import annotations

from flockscope.plans import neighbourhoods
from flockscope.session import stored


def test_paths_through_a_busy_account_are_counted_but_not_stored(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(neighbourhoods, "stored", lambda table, name: kept.setdefault(name, stored(table, name)), raising=False)
    fans, known = [f"fan{i:02}" for i in range(40)], [f"known{i:02}" for i in range(50)]
    rows = [(fan, "busy") for fan in fans] + [("busy", account) for account in known] + [("busy ", "fan00")]
    rows += [("fan01", "known00"), ("fan01", "other"), ("other", "known07"), ("other", "fan01")]
    got = {}
    for r in sorted(neighbourhoods.follow_suggestions(spark.createDataFrame(rows, "follower_id string, followee_id string"), 3).collect()):
        got.setdefault(r.user_id, []).append((r.rank, r.suggested_id, r.shared))
    assert got["fan00"] == [(1, "known00", 1), (2, "known01", 1), (3, "known02", 1)]
    assert got["fan01"] == [(1, "known07", 2), (2, "fan00", 1), (3, "known01", 1)]
    assert got["fan02"] == [(1, "fan00", 1), (2, "known00", 1), (3, "known01", 1)]
    assert got["other"] == [(1, "busy", 1), (2, "known00", 1)]
    assert "busy" not in got
    # The busy account's list is kept once, not once for each of its fans.
    assert kept["follow-lists"].selectExpr("sum(size(follows))").first()[0] == len(rows)
