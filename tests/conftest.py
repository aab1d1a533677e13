"""Shared fixtures: a local Spark session, table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from linkstats.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="linkstats-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("linkstats-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_out(tmp_path):
    return str(tmp_path)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return ("float", value)
    return value


def _key(row):
    return tuple("" if isinstance(v, tuple) and v and v[0] == "float" else repr(v) for v in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Compare two row collections as multisets; doubles within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    exact_a = Counter(_key(r) for r in a)
    exact_e = Counter(_key(r) for r in e)
    if exact_a != exact_e:
        missing = list((exact_e - exact_a).elements())[:5]
        extra = list((exact_a - exact_e).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}, unexpected {extra}")
    a.sort(key=_key)
    e.sort(key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, tuple) and va and va[0] == "float":
                assert math.isclose(va[1], ve[1], rel_tol=rel, abs_tol=1e-12), (ra, re_)


def compare_with_sql(spark, query, sql: str, folder: str, rel=1e-9, nonempty=True):
    df = query(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    expected = duck(folder).execute(sql).fetchall()
    if nonempty:
        assert expected, "the SQL returned no rows"
    assert_same_rows(actual, expected, rel)
    return actual
