"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("segment_rows", "workbook_files", "view_requests", "price_scenarios", "pending_rows", "repair_budgets")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    existing = SparkSession.getActiveSession()
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("roadscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="roadscope-tests-"))
    )
    session = existing or builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture()
def scratch() -> str:
    """A new empty folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="roadscope-run-")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project's tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
