"""Fact builds: order items and payments, typed and keyed to their order.

Both facts inner-join their export to the current orders on order_id. The
current orders come out of their resolution already hash-partitioned by
order_id, so only the item or payment side is shuffled for the join, and the
duplicate removal that precedes it is planned on the same partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import clean, parse_money, parse_whole

ITEM_FACT_COLUMNS = (
    "order_id", "order_item_id", "customer_zip_code_prefix", "customer_key", "product_key",
    "seller_key", "purchase_date_key", "approved_date_key", "carrier_delivered_date_key",
    "customer_delivered_date_key", "estimated_delivery_date_key", "order_status", "price",
    "freight_value",
)

PAYMENT_FACT_COLUMNS = (
    "order_id", "payment_sequential", "customer_key", "purchase_date_key", "payment_type",
    "payment_installments", "payment_value",
)


# No day: the purchase_date_key that marks rows waiting for their order.
WAITING = -100


class FactBuild(NamedTuple):
    """A fact, the distinct source rows set aside because their money is unusable, the
    typed rows that wait for an order no export has named yet, and the fact together with
    those rows, whose purchase_date_key is WAITING."""

    fact: DataFrame
    quarantine: DataFrame
    waiting: DataFrame
    with_waiting: DataFrame


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); rows sharing that key are copies.

    Shuffling by order_id alone first lets the duplicate removal and the later
    join to orders share one exchange.
    """
    return items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); rows sharing that key are copies."""
    return payments.repartition("order_id").dropDuplicates(["order_id", "payment_sequential"])


def typed_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct items with usable money, typed, and the raw values of the others.

    Price and freight must be plain dot decimals; blank ones are not usable.
    """
    typed = lambda rows: distinct_items(rows).select(
        "order_id",
        parse_whole("order_item_id").alias("order_item_id"),
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
        F.col("order_item_id").alias("_raw_item_id"),
        F.col("price").alias("_raw_price"),
        F.col("freight_value").alias("_raw_freight"),
    )
    bad = F.col("price").isNull() | F.col("freight_value").isNull()
    # Copies are bad together, so only bad rows are moved to find them.
    quarantine = typed(items.filter(parse_money("price").isNull() | parse_money("freight_value").isNull())).select(
        "order_id",
        F.col("_raw_item_id").alias("order_item_id"),
        "product_key",
        "seller_key",
        F.col("_raw_price").alias("price"),
        F.col("_raw_freight").alias("freight_value"),
        F.lit("bad_money").alias("reason"),
    )
    return typed(items).filter(~bad).drop("_raw_item_id", "_raw_price", "_raw_freight"), quarantine


def _with_order(typed: DataFrame, orders: DataFrame, waiting: bool) -> DataFrame:
    if not waiting:
        return typed.join(orders, "order_id", "inner")
    found = typed.join(orders.withColumn("_known", F.lit(True)), "order_id", "left")
    return found.withColumn("purchase_date_key", F.when(F.col("_known"), F.col("purchase_date_key")).otherwise(WAITING))


def keyed_items(typed: DataFrame, orders: DataFrame, waiting: bool = False) -> DataFrame:
    """Item fact rows: typed items with the customer, status and dates of their order.

    With `waiting`, rows without an order stay, marked by WAITING.
    """
    joined = _with_order(typed, orders, waiting)
    return joined.select(
        "order_id",
        "order_item_id",
        F.lit(None).cast("string").alias("customer_zip_code_prefix"),
        F.col("customer_id").alias("customer_key"),
        "product_key",
        "seller_key",
        "purchase_date_key",
        "approved_date_key",
        "carrier_delivered_date_key",
        "customer_delivered_date_key",
        "estimated_delivery_date_key",
        "order_status",
        "price",
        "freight_value",
    )


def typed_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct payments with a usable value, typed, and the raw values of the others."""
    typed = lambda rows: distinct_payments(rows).select(
        "order_id",
        parse_whole("payment_sequential").alias("payment_sequential"),
        clean("payment_type").alias("payment_type"),
        parse_whole("payment_installments").alias("payment_installments"),
        parse_money("payment_value").alias("payment_value"),
        F.col("payment_sequential").alias("_raw_sequential"),
        F.col("payment_installments").alias("_raw_installments"),
        F.col("payment_value").alias("_raw_value"),
    )
    bad = F.col("payment_value").isNull()
    quarantine = typed(payments.filter(parse_money("payment_value").isNull())).select(
        "order_id",
        F.col("_raw_sequential").alias("payment_sequential"),
        "payment_type",
        F.col("_raw_installments").alias("payment_installments"),
        F.col("_raw_value").alias("payment_value"),
        F.lit("bad_money").alias("reason"),
    )
    return typed(payments).filter(~bad).drop("_raw_sequential", "_raw_installments", "_raw_value"), quarantine


def keyed_payments(typed: DataFrame, orders: DataFrame, waiting: bool = False) -> DataFrame:
    """Payment fact rows: typed payments with the customer and purchase date of their order.

    With `waiting`, rows without an order stay, marked by WAITING.
    """
    joined = _with_order(typed, orders.select("order_id", "customer_id", "purchase_date_key"), waiting)
    return joined.select(
        "order_id",
        "payment_sequential",
        F.col("customer_id").alias("customer_key"),
        "purchase_date_key",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def _build(typed: DataFrame, quarantine: DataFrame, orders: DataFrame, keyed) -> FactBuild:
    waiting = typed.join(orders.select("order_id"), "order_id", "left_anti")
    return FactBuild(keyed(typed, orders), quarantine, waiting, keyed(typed, orders, waiting=True))


def fact_order_items(items: DataFrame, orders: DataFrame) -> FactBuild:
    """The item fact from the item export and the current orders."""
    return _build(*typed_items(items), orders, keyed_items)


def fact_order_payments(payments: DataFrame, orders: DataFrame) -> FactBuild:
    """The payment fact from the payment export and the current orders."""
    return _build(*typed_payments(payments), orders, keyed_payments)
