"""One wide row per order: person, status, dates, item and payment totals, lateness.

The current orders, the per-order item rollup and the per-order payment rollup
are all hash-partitioned by order_id, so the two left joins are co-partitioned
and need no shuffle beyond the rollups themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import exact_sum, revenue
from orderhouse.operators import storage
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import with_model


def summarized_orders(wh: Warehouse) -> DataFrame:
    """One row per exported order with its person, dates, items and payments."""
    orders = wh.orders.select(
        "order_id", "customer_id", "order_status",
        F.to_date("purchase_ts").alias("purchase_date"),
        F.to_date("customer_delivered_ts").alias("delivered_date"),
        F.to_date("estimated_delivery_ts").alias("estimated_date"),
    )
    items = wh.fact_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(revenue()).alias("items_total")
    )
    pays = wh.fact_order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        exact_sum("payment_value").alias("payments_total"),
        F.array_sort(F.collect_set("payment_type")).alias("payment_types"),
    )
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    joined = (
        orders.join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(people, "customer_id", "left")
    )
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "purchase_date",
        "delivered_date", "estimated_date",
        F.datediff("delivered_date", "estimated_date").alias("days_late"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("items_total", F.lit(0)).cast("decimal(21,2)").alias("items_total"),
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        F.coalesce("payments_total", F.lit(0)).cast("decimal(20,2)").alias("payments_total"),
        F.coalesce("payment_types", F.array().cast("array<string>")).alias("payment_types"),
    )


def order_summary(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the order summary, replacing an earlier one in `out_dir`, and return what was written."""
    store = storage.TableStore(spark, out_dir or storage.run_folder(spark, "summary"))
    return store.write(summarized_orders(model(spark, root, warehouse)), "order_summary")


ORDER_SUMMARY_SQL = with_model("""
, it AS (SELECT order_id, count(*) AS n, sum(price + freight_value) AS total FROM fact_order_items GROUP BY 1),
pt AS (SELECT order_id, count(*) AS n, sum(payment_value) AS total, list_sort(list(DISTINCT payment_type)) AS types
  FROM fact_order_payments GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
  CAST(o.purchase_ts AS DATE) AS purchase_date, CAST(o.customer_delivered_ts AS DATE) AS delivered_date,
  CAST(o.estimated_delivery_ts AS DATE) AS estimated_date,
  CAST(CAST(o.customer_delivered_ts AS DATE) - CAST(o.estimated_delivery_ts AS DATE) AS INTEGER) AS days_late,
  coalesce(it.n, 0) AS item_count, CAST(coalesce(it.total, 0) AS DECIMAL(21,2)) AS items_total,
  coalesce(pt.n, 0) AS payment_count, CAST(coalesce(pt.total, 0) AS DECIMAL(20,2)) AS payments_total,
  coalesce(pt.types, []) AS payment_types
FROM orders_cur o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pt ON o.order_id = pt.order_id
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
""")
