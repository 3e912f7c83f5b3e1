"""Physical plans stay on the fast path: no Cartesian products or nested-loop
joins, no row-at-a-time Python, and no single-partition window over the facts."""

from __future__ import annotations

import re

import pytest

from orderhouse.plans import (
     order_summary, products, revenue,
    seasonality, warehouse,
)
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark):
    plan = plan_text(revenue.revenue_by_month(spark, data_dir("sf0.001")))
    item_scan = next(l for l in plan.split("\n") if "src_order_items" in l and "FileScan" in l)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", item_scan).group(1)
    assert "shipping_limit_date" not in schema and "seller_id" not in schema
    assert "PushedFilters: [IsNotNull(order_id)]" in item_scan


def test_a_known_span_of_dates_gives_the_calendar(spark):
    span = spark.sql("SELECT timestamp_ntz'2018-02-27 23:59:00' AS true_global_min, timestamp_ntz'2018-03-01 00:10:00' AS true_global_max")
    calendar = warehouse.Warehouse.load(spark, data_dir("odd")).given(dated=span).dim_date
    assert [r.date_key for r in calendar.orderBy("date_key").collect()] == [20180227, 20180228, 20180301]
