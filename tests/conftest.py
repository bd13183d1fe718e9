"""Shared fixtures: one local Spark session, DuckDB views over the same
tables, and a multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = [
    "conflict_events",
    "indicator_obs",
    "indicator_history",
    "country_registry",
    "adm1_boundaries",
    "night_lights",
    "snapshot_requests",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="frayscope-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("frayscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_for(data_dir)


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rel_or_sql, con=None):
    """The Spark result equals the DuckDB result as a multiset of rows, with
    the same column names."""
    rel = con.sql(duck_rel_or_sql) if isinstance(duck_rel_or_sql, str) else duck_rel_or_sql
    assert list(spark_df.columns) == list(rel.columns)
    got = normalized(spark_df.collect())
    want = normalized(rel.fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b


def writable_copy(source: str, target: str) -> str:
    """A copy of a data folder that can be changed, also when the folder is read-only."""
    os.mkdir(target)
    for name in os.listdir(source):
        shutil.copyfile(f"{source}/{name}", f"{target}/{name}")
    return target
