"""The declared shape of the seven model tables: columns, text widths, required values and keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.operators.storage import TableStore, run_folder
from orderhouse.plans.base import model
from orderhouse.plans.model import MODEL_TABLES, Warehouse


class Declared(NamedTuple):
    """A table's columns as DDL; the greatest width of its text columns in characters;
    its keys, whose values are unique and never NULL; and the other columns never NULL."""

    columns: str
    widths: dict[str, int]
    keys: tuple[tuple[str, ...], ...]
    required: tuple[str, ...] = ()


DECLARED = {
    "dim_products": Declared(
        "product_id string, product_category_name string, product_category_name_english string, "
        "product_name_length int, product_description_length int, product_photos_qty int, "
        "product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int",
        {"product_id": 50, "product_category_name": 100, "product_category_name_english": 100},
        (("product_id",),),
    ),
    "dim_geolocation": Declared(
        "geolocation_zip_code_prefix string, geolocation_lat decimal(10,8), geolocation_lng decimal(11,8), "
        "geolocation_city string, geolocation_state string",
        {"geolocation_zip_code_prefix": 10, "geolocation_city": 100, "geolocation_state": 5},
        (("geolocation_zip_code_prefix",),),
    ),
    "dim_customers": Declared(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, latitude decimal(10,8), longitude decimal(11,8)",
        {"customer_id": 50, "customer_unique_id": 50, "customer_zip_code_prefix": 10, "customer_city": 100, "customer_state": 5},
        (("customer_id",),),
    ),
    "dim_sellers": Declared(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, "
        "latitude decimal(10,8), longitude decimal(11,8)",
        {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 5},
        (("seller_id",),),
    ),
    "dim_date": Declared(
        "date_key int, full_date date, year int, quarter tinyint, month tinyint, month_name string, "
        "day_of_month tinyint, day_of_week tinyint, day_name string, is_weekend tinyint",
        {"month_name": 10, "day_name": 10},
        (("date_key",), ("full_date",)),
        ("year", "quarter", "month", "month_name", "day_of_month", "day_of_week", "day_name", "is_weekend"),
    ),
    "fact_order_items": Declared(
        "order_id string, order_item_id int, customer_zip_code_prefix string, customer_key string, product_key string, "
        "seller_key string, purchase_date_key int, approved_date_key int, carrier_delivered_date_key int, "
        "customer_delivered_date_key int, estimated_delivery_date_key int, order_status string, "
        "price decimal(10,2), freight_value decimal(10,2)",
        {"order_id": 50, "customer_zip_code_prefix": 10, "customer_key": 50, "product_key": 50, "seller_key": 50, "order_status": 20},
        (("order_id", "order_item_id"),),
        ("price", "freight_value"),
    ),
    "fact_order_payments": Declared(
        "order_id string, payment_sequential int, customer_key string, purchase_date_key int, payment_type string, "
        "payment_installments int, payment_value decimal(10,2)",
        {"order_id": 50, "customer_key": 50, "payment_type": 30},
        (("order_id", "payment_sequential"),),
        ("payment_value",),
    ),
}


def _breaks_row_rules(declared: Declared) -> Column:
    """Whether a row lacks a required value or holds a text wider than declared."""
    required = {c for key in declared.keys for c in key} | set(declared.required)
    broken = F.lit(False)
    for column in sorted(required):
        broken = broken | F.col(column).isNull()
    for column, width in declared.widths.items():
        broken = broken | F.coalesce(F.char_length(column) > width, F.lit(False))
    return broken


def row_counts(table: DataFrame, declared: Declared) -> tuple[int, int]:
    """(rows, rows that break the declaration), each row counted once.

    Rows are added up by their first key, so a table is shuffled as keys and flags
    only; further keys, which only the calendar has, are judged by a window.
    """
    first, *others = declared.keys
    flagged = table.withColumn("_bad", _breaks_row_rules(declared))
    for key in others:
        repeated = F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1
        flagged = flagged.withColumn("_bad", F.col("_bad") | repeated)
    by_key = flagged.groupBy(*first).agg(F.count(F.lit(1)).alias("n"), F.count_if("_bad").alias("bad"))
    totals = by_key.agg(F.sum("n"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("bad")))).first()
    return totals[0] or 0, totals[1] or 0


def store_tables(store: TableStore, tables: dict[str, DataFrame]) -> list[tuple[str, int, int, bool]]:
    """Store every table that keeps its declaration; (name, rows, bad rows, stored) for each.

    A table is written to new files, judged as written, and published only if no row is
    bad; else its files are deleted and an earlier table of that name stays as it was.
    Where columns or types differ from the declared ones, every row is bad.
    """
    report, accepted = [], []
    for name, table in tables.items():
        declared = DECLARED[name]
        try:
            staged = store.stage(table, name, schema=declared.columns)
        except ValueError:
            rows = table.count()
            report.append((name, rows, rows, False))
            continue
        rows, bad = row_counts(store.read(staged), declared)
        report.append((name, rows, bad, bad == 0))
        if bad:
            store.discard(staged)
        else:
            accepted.append(staged)
    if accepted:
        store.publish(*accepted)
    return report


def store_declared_model(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Store the model tables that keep their declared schemas, and report on all seven.

    One row per table: rows offered, rows that break its declaration (a NULL where none
    is allowed, a text wider than declared, a key that another row also has), and whether
    it was stored. A refused table doesn't stop the others. Stored tables are read with
    `TableStore(spark, out_dir).read(name)`.
    """
    wh = model(spark, root, warehouse)
    store = TableStore(spark, out_dir or run_folder(spark, "declared-model"))
    report = store_tables(store, {name: getattr(wh, name) for name in MODEL_TABLES})
    return spark.createDataFrame(report, "table_name string, row_count long, bad_rows long, stored boolean")
