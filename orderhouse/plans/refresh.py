"""Apply a new delivery of exports to a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import upkeep
from orderhouse.operators.storage import TableStore
from orderhouse.plans.base import model
from orderhouse.plans.model import MODEL_TABLES, StoredWarehouse, Warehouse
from orderhouse.sources import EXPORT_COLUMNS, STAGING_NAMES

# What a model table's money column is, by table.
MONEY = {"fact_order_items": ("price", "freight_value"), "fact_order_payments": ("payment_value",)}


def content_mark(exports: dict[str, DataFrame]) -> str:
    """A mark of all rows of a delivery, whatever files or order they come in."""
    marks = []
    for name, columns in EXPORT_COLUMNS.items():
        row = F.xxhash64(*columns).cast("decimal(38,0)")
        count, total = exports[name].agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
        marks.append(f"{count}:{total}")
    return " ".join(marks)


def table_totals(wh: Warehouse) -> DataFrame:
    """One row per model table: its row count, and the exact money total of a fact."""
    out = None
    for name in MODEL_TABLES:
        total = F.lit(None)
        if name in MONEY:
            total = F.coalesce(F.sum(sum((F.col(c) for c in MONEY[name][1:]), F.col(MONEY[name][0]))), F.lit(0))
        row = getattr(wh, name).agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(21,2)").alias("money_total"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "money_total")
        out = row if out is None else out.unionByName(row)
    return out


def refresh_warehouse(
    spark: SparkSession, root: str | None, *, folder: str, warehouse: Warehouse | None = None, delivery: str | None = None,
) -> DataFrame:
    """Bring the build stored in `folder` up to date with the exports delivered in `root`.

    The seven model tables then hold what one build over all deliveries would give: a
    later order row replaces the earlier one and changes its items and payments; items
    and payments without an order wait until it comes; coordinates, translations and
    dates change the rows they touch. Only the parts of a table that hold an affected
    order, zip prefix or category are written anew. All tables change in one step.

    A delivery is known by the name `delivery`, or else by its content, and counts once
    however often it is applied, the first build's exports included. The order summary
    and the audits described the earlier state and are withdrawn; their jobs make them
    anew. Returns one row per model table with its row count and, for facts, its money.
    """
    store = TableStore(spark, folder)
    record = store.record()
    if "model/orders" not in record.tables:
        raise ValueError(f"{folder} holds no finished warehouse build")
    arrived = model(spark, root, warehouse).exports
    applied = record.notes.get("deliveries") or [
        content_mark({name: store.read(record.tables[f"staging/{STAGING_NAMES[name]}"]) for name in EXPORT_COLUMNS})
    ]
    mark = delivery or content_mark(arrived)
    if mark not in applied:
        tables = record.tables
        changed = [
            *upkeep.sales(store, tables, arrived, delivery=len(applied)),
            *upkeep.geography(store, tables, arrived),
            *upkeep.catalogue(store, tables, arrived),
            upkeep.calendar(store, tables, arrived),
            *upkeep.staging(store, tables, arrived),
        ]
        stale = [name for name in tables if name == "order_summary" or name.startswith(("audits/", "rows/"))]
        record = store.publish(*changed, notes={"deliveries": [*applied, mark]}, without=stale)
    return table_totals(StoredWarehouse.of(store, record.tables))
