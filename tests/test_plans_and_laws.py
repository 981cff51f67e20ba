"""Plan shape of every report, and laws that tie reports together."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flockscope import queries as q
from flockscope.operators.graph import in_degree

REPORTS = [
    fn for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
]
# Operators that would mean a per-row Python function or an all-pairs join.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_plan_has_no_python_rows_or_all_pairs(spark, report):
    df = report(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{report.__name__}: {op}"


def test_in_degrees_sum_to_edge_count(spark):
    follows = spark.read.parquet(f"{data_dir('odd')}/follows.parquet")
    assert in_degree(follows).agg(F.sum("in_degree")).first()[0] == follows.count()


def test_zone_ranges_cover_their_zones(spark):
    from flockscope.functions.geo import ZONES, zone, zone_range

    # Made-up longitudes: the three zone edges, both sides of them, east of 0, NaN and null.
    values = [-74.99, -75.0, -75.01, -104.99, -105.0, -105.01, -119.99, -120.0, -120.01, 3.0, -180.0,
              float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "longitude double")
    lon = F.col("longitude")
    for name in ZONES:
        in_zone = df.where(zone(lon) == name).count()
        in_both = df.where(zone_range(lon, name) & (zone(lon) == name)).count()
        assert in_zone == in_both > 0, name
    assert df.where(zone(lon).isNull()).count() == 2
