"""Fulfilment analyses: status mix, delivery against estimate, on-time share,
fulfilment cycle and shipping delays.

Lifecycle days come from the calendar, joined once per role. The calendar is
bounded (one row per day of at most a century), so every role join is a
broadcast hash join and the item fact is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import band, pct, ratio, revenue
from orderhouse.plans.base import model, top
from orderhouse.plans.customers import order_rows
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import money_mean, pct as sql_pct, with_model


def order_status_mix(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Orders, items, revenue and share of orders per order status, cancelled included."""
    wh = model(spark, root, warehouse)
    per_status = order_rows(wh, live_only=False).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("items").alias("total_items"),
        F.sum("rev").cast("decimal(21,2)").alias("total_revenue"),
    )
    every_order = F.sum("total_orders").over(Window.partitionBy())
    return per_status.withColumn("pct_of_orders", pct("total_orders", every_order)).orderBy(
        F.col("total_orders").desc()
    )


ORDER_STATUS_MIX_SQL = with_model(f"""
, g AS (
  SELECT order_status, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
    CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS total_revenue
  FROM fact_order_items GROUP BY 1
)
SELECT *, {sql_pct('total_orders', '(SELECT count(DISTINCT order_id) FROM fact_order_items)')} AS pct_of_orders
FROM g ORDER BY total_orders DESC
""")

LATENESS_BANDS = ((0, "Early"), (1, "On Time"), (8, "Late (1-7 days)"))


def delivery_vs_estimate(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """The item rows delivered furthest past their estimate (top `limit`), with a band."""
    wh = model(spark, root, warehouse)
    dated = wh.items_with_dates("estimated_delivery", "customer_delivered")
    diff = F.datediff("customer_delivered_full_date", "estimated_delivery_full_date")
    out = dated.select(
        "order_id", "order_item_id",
        F.col("estimated_delivery_full_date").alias("estimated_delivery_date"),
        F.col("customer_delivered_full_date").alias("actual_delivery_date"),
        diff.alias("days_difference"),
        band(diff, LATENESS_BANDS, "Late (8+ days)").alias("delivery_status"),
        "order_status",
    )
    return top(out, limit, F.col("days_difference").desc(), "order_id", "order_item_id")


def on_time_rate(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Share of delivered item rows that arrived on or before their estimated day."""
    wh = model(spark, root, warehouse)
    dated = wh.items_with_dates("estimated_delivery", "customer_delivered", how="left")
    both = F.col("estimated_delivery_full_date").isNotNull() & F.col(
        "customer_delivered_full_date"
    ).isNotNull()
    performance = F.when(
        both,
        F.when(
            F.col("customer_delivered_full_date") <= F.col("estimated_delivery_full_date"), "On Time"
        ).otherwise("Late"),
    )
    grouped = dated.groupBy(
        performance.alias("delivery_performance"),
        F.col("customer_delivered_date_key").isNotNull().alias("_delivered"),
    ).agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"))
    delivered_rows = F.sum(F.when(F.col("_delivered"), F.col("items"))).over(Window.partitionBy())
    return grouped.withColumn("_den", delivered_rows).filter(
        F.col("delivery_performance").isNotNull()
    ).select(
        "delivery_performance", "orders", "items", pct("items", "_den").alias("pct_of_delivered")
    )


def fulfillment_cycle(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Days between lifecycle steps for the slowest item rows (top `limit`)."""
    wh = model(spark, root, warehouse)
    dated = wh.items_with_dates("purchase", "approved", "carrier_delivered", "customer_delivered")
    p, a, c, d = (F.col(f"{r}_full_date") for r in (
        "purchase", "approved", "carrier_delivered", "customer_delivered"
    ))
    out = dated.select(
        "order_id", "order_item_id",
        F.datediff(a, p).alias("days_to_approve"),
        F.datediff(c, a).alias("days_to_carrier_pickup"),
        F.datediff(d, c).alias("days_carrier_transit"),
        F.datediff(d, p).alias("total_fulfillment_days"),
    )
    ranked = top(out, limit, F.col("total_fulfillment_days").desc(), "order_id", "order_item_id")
    return ranked.drop("order_item_id")


def shipping_delays(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Late deliveries grouped by days late, with orders, items and revenue affected."""
    wh = model(spark, root, warehouse)
    dated = wh.items_with_dates("estimated_delivery", "customer_delivered")
    late = F.datediff("customer_delivered_full_date", "estimated_delivery_full_date")
    grouped = dated.filter(late > 0).groupBy(late.alias("days_late")).agg(
        F.countDistinct("order_id").alias("orders_delayed_by_x_days"),
        F.count(F.lit(1)).alias("items"),
        F.sum(revenue()).alias("total_revenue_at_risk"),
    )
    return grouped.select(
        "days_late", "orders_delayed_by_x_days", "items",
        ratio("total_revenue_at_risk", "items").alias("avg_order_value"), "total_revenue_at_risk",
    ).orderBy(F.col("days_late").desc())


SHIPPING_DELAYS_SQL = with_model(f"""
, g AS (
  SELECT CAST(a.full_date - e.full_date AS INTEGER) AS days_late, count(DISTINCT f.order_id) AS orders_delayed_by_x_days,
    count(*) AS items, CAST(sum(f.price + f.freight_value) AS DECIMAL(21,2)) AS total_revenue_at_risk
  FROM fact_order_items f JOIN dim_date e ON f.estimated_delivery_date_key = e.date_key
  JOIN dim_date a ON f.customer_delivered_date_key = a.date_key
  WHERE a.full_date > e.full_date GROUP BY 1
)
SELECT days_late, orders_delayed_by_x_days, items, {money_mean('total_revenue_at_risk', 'items')} AS avg_order_value,
  total_revenue_at_risk
FROM g ORDER BY days_late DESC
""")
