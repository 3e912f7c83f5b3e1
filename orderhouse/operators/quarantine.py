"""Row validation of the raw exports: set aside rows unfit to load, with a reason.

Each row gets the first failing reason in a fixed order; rows with none are
clean. Validation is a per-row projection, so it runs in the scan's tasks with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import clean, is_blank, parse_money, parse_timestamp
from orderhouse.functions.columns import COORDINATE_PATTERN
from orderhouse.operators.dimensions import PRODUCT_MEASURES
from orderhouse.operators.orders import LIFECYCLE_COLUMNS
from orderhouse.sources import EXPORT_COLUMNS

# Reasons in the order they are tested.
REASONS = ("missing_key", "bad_money", "bad_timestamp", "bad_number")

# Columns that must not be blank, besides each export's first column.
KEY_COLUMNS = {
    "src_orders": ("customer_id",),
    "src_order_items": ("order_item_id", "product_id", "seller_id"),
    "src_order_payments": ("payment_sequential",),
}

MONEY_COLUMNS = {
    "src_order_items": ("price", "freight_value"),
    "src_order_payments": ("payment_value",),
}

TIMESTAMP_COLUMNS = {
    "src_orders": LIFECYCLE_COLUMNS,
    "src_order_items": ("shipping_limit_date",),
}

NUMBER_COLUMNS = {
    "src_products": tuple(raw for raw, _ in PRODUCT_MEASURES),
    "src_order_payments": ("payment_installments",),
    "src_geolocation": ("geolocation_lat", "geolocation_lng"),
}


def _any(conditions) -> F.Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def reason(table: str) -> F.Column:
    """The first failing reason of a row of export `table`, NULL when the row is clean."""
    first = EXPORT_COLUMNS[table][0]
    missing = _any(is_blank(c) for c in (first, *KEY_COLUMNS.get(table, ())))
    money = _any(parse_money(c).isNull() for c in MONEY_COLUMNS.get(table, ()))
    stamp = _any(
        ~is_blank(c) & parse_timestamp(c).isNull() for c in TIMESTAMP_COLUMNS.get(table, ())
    )
    number = _any(
        ~is_blank(c) & ~clean(c).rlike(COORDINATE_PATTERN) for c in NUMBER_COLUMNS.get(table, ())
    )
    return (
        F.when(missing, "missing_key").when(money, "bad_money").when(stamp, "bad_timestamp")
        .when(number, "bad_number")
    )


def judged_rows(table: str, export: DataFrame) -> DataFrame:
    """The export's columns plus `reason` (NULL for clean rows)."""
    columns = list(EXPORT_COLUMNS[table])
    return export.select(*columns, reason(table).alias("reason"))


def reason_counts(judged: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, reason) with bad_rows, over every export's judged rows."""
    parts = [
        df.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit(t).alias("table_name"), "reason", "bad_rows")
        for t, df in judged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
