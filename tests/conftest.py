"""Shared fixtures: one local Spark session and DuckDB views over the test exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

EXPORTS = (
    "src_customers", "src_category_translation", "src_orders", "src_order_items",
    "src_order_payments", "src_products", "src_sellers", "src_geolocation",
)


def data_dir(scale: str) -> str:
    """The folder holding one scale of the test exports, e.g. 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderhouse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="orderhouse-run-")


def duckdb_views(root: str):
    """A DuckDB connection with each export registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for name in EXPORTS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
