"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Collected timestamps are rendered in the process zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """The smallest scale of the shared test tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cardiowatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardiowatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list[tuple]:
    """Rows as sortable tuples with rounded doubles and naive UTC times."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


TABLES = [
    "intake_messages", "risk_store", "record_store", "intake_lines", "cardiac_cases",
    "model_releases", "model_inputs", "model_terms",
]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
