"""Jobs over delimited files: the zone profile from text files, ranked output files."""

from __future__ import annotations

import os
from flockscope import queries
from flockscope.sources import lines as L
from flockscope.sources.lines import read_lines


def _write(path, text_lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(text_lines) + "\n")


def test_read_lines_numbers_each_file_from_zero(spark, tmp_path):
    _write(f"{tmp_path}/a/f1.txt", ["x", "y", "z"])
    _write(f"{tmp_path}/a/f2.txt", ["p", "q"])
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in read_lines(spark, "s", f"{tmp_path}/a").collect())
    assert got == [("f1.txt", 0, "x"), ("f1.txt", 1, "y"), ("f1.txt", 2, "z"), ("f2.txt", 0, "p"), ("f2.txt", 1, "q")]


def test_read_lines_keeps_order_across_file_splits(spark, tmp_path):
    lines = [f"line-{i}" for i in range(5000)]
    _write(f"{tmp_path}/big/f.txt", lines)
    _write(f"{tmp_path}/big/g.txt", lines[:7])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, "s", f"{tmp_path}/big").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(by_file["f.txt"]) == list(enumerate(lines))
    assert sorted(by_file["g.txt"]) == list(enumerate(lines[:7]))


def test_lost_values_are_stored_beside_the_rows(spark, tmp_path):
    # Made-up users and tweets with bad and oversized numbers.
    _write(f"{tmp_path}/in/users/u.txt", ["1,ann,abc,3000000000,5, 2,30,troy,NY,NaN,1e999", "2,bob,1,2,3,4,30,,,,", "3"])
    _write(f"{tmp_path}/in/tweets/t.txt", ["1,s,hi, there,,,t1,5", "1,s,hi,,,t1,2015,99999999999"])
    assert queries.scan_users(spark, f"{tmp_path}/in", f"{tmp_path}/lost").count() == 3
    lost = {r.field: (r.failed, r.overflowed) for r in spark.read.parquet(f"{tmp_path}/lost").collect()}
    assert lost == {
        "friend_count": (1, 0), "follower_count": (0, 1), "status_count": (0, 0), "favorite_count": (1, 0),
        "longitude": (1, 0), "latitude": (0, 1),
    }
    tweets = L.lost_values(L.raw_lines(spark, f"{tmp_path}/in")).where("source = 'tweets'").collect()
    assert [(r.field, r.failed, r.overflowed) for r in tweets] == [("retweet_count", 0, 1)]
