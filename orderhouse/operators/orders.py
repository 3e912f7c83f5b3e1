"""The current state of each order, resolved from the order export.

An order may be exported several times: exact repeats, and sometimes an earlier
stale row followed by the current one. The row that arrived last in table order
is the order's current state. Resolving it is one shuffle by order_id plus a
sort inside each partition; the result stays hash-partitioned by order_id, so
the joins to items and payments that follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import clean, date_key, parse_timestamp
from orderhouse.sources import ARRIVAL_FILE, ARRIVAL_ROW

# Raw lifecycle columns and the names of their parsed forms.
LIFECYCLE = (
    ("order_purchase_timestamp", "purchase"),
    ("order_approved_at", "approved"),
    ("order_delivered_carrier_date", "carrier_delivered"),
    ("order_delivered_customer_date", "customer_delivered"),
    ("order_estimated_delivery_date", "estimated_delivery"),
)

LIFECYCLE_COLUMNS = tuple(raw for raw, _ in LIFECYCLE)


def status(c="order_status"):
    """Order status as the model holds it: trimmed, lower case, NULL when blank."""
    return F.lower(clean(c))


def latest_rows(orders: DataFrame) -> DataFrame:
    """Keep each order_id's last row in table order (needs the arrival columns)."""
    last_first = Window.partitionBy("order_id").orderBy(
        F.col(ARRIVAL_FILE).desc(), F.col(ARRIVAL_ROW).desc()
    )
    return (
        orders.withColumn("_pos", F.row_number().over(last_first))
        .filter(F.col("_pos") == 1)
        .drop("_pos")
    )


def _typed(latest: DataFrame, *more: Column) -> DataFrame:
    ts = [parse_timestamp(raw).alias(f"{name}_ts") for raw, name in LIFECYCLE]
    typed = latest.select("order_id", "customer_id", status().alias("order_status"), *ts, *more)
    keys = [date_key(F.to_date(f"{name}_ts")).alias(f"{name}_date_key") for _, name in LIFECYCLE]
    return typed.select("*", *keys)


def current_orders(orders: DataFrame) -> DataFrame:
    """One typed row per order_id: customer, status, five timestamps and date keys.

    Columns: order_id, customer_id, order_status, purchase_ts ... estimated_delivery_ts,
    purchase_date_key ... estimated_delivery_date_key.
    """
    return _typed(latest_rows(orders))


def arrived_orders(orders: DataFrame, delivery: int = 0) -> DataFrame:
    """current_orders with `arrived`, the place of each row among all rows ever delivered."""
    place = F.struct(
        F.lit(delivery).alias("delivery"), F.col(ARRIVAL_FILE).alias("file"), F.col(ARRIVAL_ROW).alias("row")
    )
    return _typed(latest_rows(orders), place.alias("arrived"))
