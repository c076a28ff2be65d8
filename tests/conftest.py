"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("admissions_raw", "disease_payloads", "disease_extract")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wardlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-tests-"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="wardlake-test-")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``tables_dir`` registered as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif isinstance(v, (int, dt.date, dt.datetime)):
            out.append((2, f"{v!r}" if not isinstance(v, int) else f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_match(actual, expected, ordered: bool = False) -> None:
    """Rows equal as a multiset (or a sequence with ``ordered``), doubles within a relative 1e-9."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(actual, expected)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
