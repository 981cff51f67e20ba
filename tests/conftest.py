"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("profiles", "follows", "tweets", "mentions", "members", "start_centroids", "baselines", "raw_lines")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("flockscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(work / "warehouse"))
        .config("spark.checkpoint.dir", str(work / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def rows_of(df, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Bag equality, doubles compared to 1e-6 relative."""
    def key(r):
        return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.4e}") for x in r)

    got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    res = duck(folder).execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(r[names.index(c)]) for c in df.columns) for r in res.fetchall()]
    assert_same_rows(rows_of(df, df.columns), expected)
