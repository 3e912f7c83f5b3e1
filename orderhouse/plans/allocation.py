"""Payments split over the items they paid for, to the cent.

Items and payments are both partitioned by order, so they meet, and the cents
left over are dealt out, without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import revenue
from orderhouse.operators import storage
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import cents, with_model

WHOLE = "decimal(18,0)"


def allocated_payments(wh: Warehouse) -> DataFrame:
    """One row per payment and item of its order, with the item's part of the payment.

    Parts are in proportion to price and freight, or equal where an order's items
    cost nothing. Each is rounded down to a cent; the cents left over go to the
    items that lost most by it, the lowest item number first. A payment without
    items keeps its value in one row.
    """
    order = Window.partitionBy("order_id")
    cost = F.greatest(revenue() * 100, F.lit(0)).cast(WHOLE)
    free = F.sum("cost").over(order) == 0
    items = (
        wh.fact_order_items.select("order_id", "order_item_id", "product_key", "seller_key", cost.alias("cost"), F.lit(True).alias("is_item"))
        .withColumn("weight", F.when(free, 1).otherwise(F.col("cost")).cast(WHOLE))
        .withColumn("weights", F.sum("weight").over(order).cast(WHOLE))
    )
    value = (F.col("payment_value") * 100).cast(WHOLE)
    joined = wh.fact_order_payments.select("order_id", "payment_sequential", "payment_type", value.alias("value")).join(items, "order_id", "left")
    payment = Window.partitionBy("order_id", "payment_sequential")
    exact = F.col("value") * F.col("weight")
    parts = (
        joined.withColumn("lost", F.pmod(exact, F.col("weights")))
        .withColumn("part", F.call_function("div", exact - F.col("lost"), F.col("weights")))
        .withColumn("left_over", F.col("value") - F.sum("part").over(payment))
        .withColumn("turn", F.row_number().over(payment.orderBy(F.col("lost").desc(), "order_item_id")))
    )
    amount = F.when(F.col("is_item"), F.col("part") + (F.col("turn") <= F.col("left_over")).cast("int")).otherwise(F.col("value"))
    return parts.select(
        "order_id", "payment_sequential", "order_item_id", "payment_type", "product_key", "seller_key",
        (amount.cast(WHOLE) * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(10,2)").alias("amount"),
    )


def allocate_payments(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the allocation, replacing an earlier one in `out_dir`, and return what was written."""
    store = storage.TableStore(spark, out_dir or storage.run_folder(spark, "allocation"))
    return store.write(allocated_payments(model(spark, root, warehouse)), "payment_allocation")


ALLOCATE_PAYMENTS_SQL = with_model(f"""
, costs AS (
  SELECT *, greatest({cents('price + freight_value')}, 0) AS cost FROM fact_order_items
), weighed AS (
  SELECT *, CASE WHEN sum(cost) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE cost END AS w FROM costs
), shares AS (
  SELECT p.order_id, p.payment_sequential, i.order_item_id, p.payment_type, i.product_key, i.seller_key,
    {cents('p.payment_value')} AS v, CAST(i.w AS HUGEINT) AS w,
    CAST(sum(i.w) OVER (PARTITION BY p.order_id, p.payment_sequential) AS HUGEINT) AS total
  FROM fact_order_payments p LEFT JOIN weighed i ON p.order_id = i.order_id
), lost AS (
  SELECT *, ((v * w) % total + total) % total AS r FROM shares
), floors AS (
  SELECT *, (v * w - r) // total AS q FROM lost
), dealt AS (
  SELECT *, v - sum(q) OVER (PARTITION BY order_id, payment_sequential) AS spare,
    row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY r DESC, order_item_id) AS turn
  FROM floors
)
SELECT order_id, payment_sequential, order_item_id, payment_type, product_key, seller_key,
  CAST(CAST(CASE WHEN w IS NULL THEN v WHEN turn <= spare THEN q + 1 ELSE q END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS amount
FROM dealt
""")
