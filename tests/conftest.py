"""Shared fixtures: a local Spark session and the folder of the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tillscope-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for name in ("store_day_reports", "store_master", "csv_uploads"):
        path = f"{data_dir}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        if os.path.exists(path.replace("/*.parquet", "")):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row) -> tuple:
    return tuple("~null" if v is None else (f"{v:.9g}" if isinstance(v, float) else str(v)) for v in row)


def _same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list, expected: list, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), floats within a relative 1e-9."""
    got = [tuple(r) for r in got]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e), (g, e)
        assert all(_same_value(x, y) for x, y in zip(g, e)), (g, e)
