"""Branch routing, a sized join and tables declared over existing files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flockscope import queries
from flockscope.session import fresh_name


def test_profile_refresh_updates_its_table_once(spark):
    name = fresh_name("profiles")
    once = sorted(map(str, queries.profile_refresh(spark, data_dir("odd"), name).collect()))
    stored = sorted(map(str, spark.table(name).collect()))
    assert sorted(map(str, queries.profile_refresh(spark, data_dir("odd"), name).collect())) == once
    assert sorted(map(str, spark.table(name).collect())) == stored
