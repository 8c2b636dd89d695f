"""Shared fixtures: one local Spark session, the test tables, and a DuckDB
connection that exposes the same tables as views for reference SQL."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.compare import rows_of_duckdb, rows_of_spark

TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "category_translation",
    "raw_invoices",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(sf_small):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_small, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def same_rows(duck):
    """Assert that a Spark DataFrame and a DuckDB query return the same multiset
    of rows, with the same column names."""

    def check(df, sql: str, float_digits: int = 9) -> None:
        got_cols, got = rows_of_spark(df, float_digits)
        exp_cols, exp = rows_of_duckdb(duck, sql, float_digits)
        assert got_cols == exp_cols
        assert len(got) == len(exp)
        assert got == exp

    return check
