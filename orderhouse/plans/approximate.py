"""Approximate analyses: distinct buyers, delivery-time and payment quantiles, and
heavy-hitter products, each with a stated error bound.

Distinct counts use HyperLogLog sketches built per purchase day and merged per
month, so daily sketches could be stored and rolled up without rereading the
items. Quantiles use Spark's percentile summary at a relative rank accuracy of
1/10,000, well inside the 1% allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import live
from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.operators.sketches import heavy_hitters
from orderhouse.plans.base import model
from orderhouse.plans.customers import dated_orders
from orderhouse.plans.model import Warehouse

# HyperLogLog precision: 2**14 registers, about 0.8% standard error.
HLL_LG_K = 14

# Percentile summary accuracy; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_by_month(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Estimated distinct buying persons and orders per month (within a few percent)."""
    wh = model(spark, root, warehouse)
    orders = dated_orders(wh, excluded=excluded)
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    joined = orders.join(people, orders["customer_key"] == people["customer_id"])
    daily = joined.groupBy("year", "month", "full_date").agg(
        F.hll_sketch_agg("customer_unique_id", HLL_LG_K).alias("_buyers"),
        F.hll_sketch_agg("order_id", HLL_LG_K).alias("_orders"),
    )
    monthly = daily.groupBy("year", "month").agg(
        F.hll_union_agg("_buyers").alias("_buyers"), F.hll_union_agg("_orders").alias("_orders")
    )
    return monthly.select(
        "year", F.col("month").cast("tinyint").alias("month"),
        F.hll_sketch_estimate("_buyers").cast("double").alias("approx_buyers"),
        F.hll_sketch_estimate("_orders").cast("double").alias("approx_orders"),
    ).orderBy("year", "month")


def approx_delivery_days_quantiles(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimated median and 90th percentile of order delivery days per customer state."""
    wh = model(spark, root, warehouse)
    dated = wh.items_with_dates("purchase", "customer_delivered")
    per_order = dated.groupBy("order_id", "customer_key").agg(
        F.max(F.datediff("customer_delivered_full_date", "purchase_full_date")).alias("days")
    )
    people = wh.dim_customers.select("customer_id", "customer_state")
    joined = per_order.join(people, per_order["customer_key"] == people["customer_id"])
    grouped = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select(
        "customer_state", "orders",
        F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
    )


def approx_payment_value_percentiles(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimated quartiles and 99th percentile of payment values per payment type."""
    wh = model(spark, root, warehouse)
    grouped = wh.fact_order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx(
            F.col("payment_value").cast("double"), [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY
        ).alias("_q"),
    )
    return grouped.select(
        "payment_type", "payments",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def approx_top_products(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Heavy-hitter products by live units: every product with at least 1% of live item
    rows is listed, none under 0.5%, estimates within 0.1% of all rows."""
    wh = model(spark, root, warehouse)
    keys = wh.fact_order_items.filter(live("order_status", excluded)).select(
        F.col("product_key").alias("key")
    )
    return heavy_hitters(keys).select(
        F.col("key").alias("product_key"), F.col("est").alias("est_units")
    ).orderBy(F.col("est_units").desc(), "product_key")
