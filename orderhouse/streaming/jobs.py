"""Streaming jobs that keep model tables current while export rows arrive.

Each job drains the rows available now (trigger availableNow) and returns the
table it maintains, so a scheduler can run it repeatedly: every run resumes
from its checkpoint and only reads new rows. "Latest" means last in table order
(file name, then row), whatever batch a row comes in. After each batch the stored
tables are those that a batch build over all rows so far would give; a batch rewrites
only the purchase months it touches. Read them with `TableStore(spark, out_dir)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import dimensions, upkeep
from orderhouse.operators.orders import arrived_orders
from orderhouse.operators.storage import Stored, TableStore, run_folder, stage_by_month
from orderhouse.plans.model import Warehouse
from orderhouse.plans.revenue import revenue_by_month
from orderhouse.sources import ARRIVAL_FILE, ARRIVAL_ROW, EXPORT_COLUMNS
from orderhouse.streaming.micro_batches import Target, drain, export_stream

ITEMS = "model/fact_order_items"


def _nothing(spark: SparkSession) -> Warehouse:
    """The model over exports without rows: every table empty, with its columns."""
    columns = lambda name: ", ".join(f"{c} string" for c in EXPORT_COLUMNS[name]) + f", {ARRIVAL_FILE} string, {ARRIVAL_ROW} long"
    return Warehouse(spark, {name: spark.createDataFrame([], columns(name)) for name in EXPORT_COLUMNS})


def _empty_orders(store: TableStore) -> Stored:
    return stage_by_month(store, arrived_orders(_nothing(store.spark).export("src_orders")), upkeep.ORDERS)


def _followed_orders(
    spark: SparkSession, root: str, folder: str, name: str, columns: list[Column], which: Column, files_per_trigger: int | None,
) -> DataFrame:
    """Maintain the current orders, and the table `name` of some of their columns and rows."""
    view = lambda orders: orders.where(which).select(*columns, "purchase_month")

    def empty(store: TableStore) -> list[Stored]:
        orders = _empty_orders(store)
        return [orders, store.follow(Stored(name, orders.schema, orders.split, {}), orders, orders, view)]

    def apply(store: TableStore, tables: dict[str, Stored], rows: DataFrame) -> list[Stored]:
        changed = upkeep.sales(store, tables, {"src_orders": rows})
        return changed + [store.follow(tables[name], tables[orders.name], orders, view) for orders in changed]

    return drain(export_stream(spark, root, "src_orders", files_per_trigger), Target(spark, folder, empty, apply)).read(name)


def stream_order_status_upsert(
    spark: SparkSession, root: str, *, out_dir: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Current state of every order streamed so far: the last row in table order wins."""
    columns = [F.col(c) for c in ("order_id", "customer_id", "order_status", "purchase_ts", "approved_ts")]
    columns += [F.col(f"{long}_ts").alias(f"{short}_ts") for long, short in (
        ("carrier_delivered", "carrier"), ("customer_delivered", "delivered"), ("estimated_delivery", "estimated"))]
    folder = out_dir or run_folder(spark, "order-status")
    return _followed_orders(spark, root, folder, "order_status", columns, F.lit(True), files_per_trigger)


def stream_late_delivery_alerts(
    spark: SparkSession, root: str, *, out_dir: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per order whose current row says it was delivered after its estimate.

    A later row that makes an order not late withdraws its alert.
    """
    promised, got = F.to_date("estimated_delivery_ts"), F.to_date("customer_delivered_ts")
    columns = [F.col("order_id"), F.col("customer_id"), promised.alias("estimated_date"), got.alias("delivered_date"),
               F.datediff(got, promised).alias("days_late")]
    folder = out_dir or run_folder(spark, "late-alerts")
    return _followed_orders(spark, root, folder, "late_delivery_alerts", columns, got > promised, files_per_trigger)


def stream_geolocation_dim(
    spark: SparkSession, root: str, *, out_dir: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The zip geolocation dimension over every coordinate row streamed so far.

    Sums and counts per zip are kept beside the dimension, so a batch reads only its
    own rows.
    """
    def empty(store: TableStore) -> list[Stored]:
        sums = store.stage(dimensions.geolocation_partials(_nothing(spark).export("src_geolocation")), "state/zip_sums")
        return [sums, store.stage(dimensions.finish_geolocation(store.read(sums)), "model/dim_geolocation")]

    target = Target(spark, out_dir or run_folder(spark, "geolocation"), empty,
                    lambda store, tables, rows: upkeep.geography(store, tables, {"src_geolocation": rows}))
    return drain(export_stream(spark, root, "src_geolocation", files_per_trigger), target).read("model/dim_geolocation")


def _orders_and_items(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    orders = export_stream(spark, root, "src_orders", files_per_trigger).withColumn("_source", F.lit("src_orders"))
    items = export_stream(spark, root, "src_order_items", files_per_trigger).withColumn("_source", F.lit("src_order_items"))
    return orders.unionByName(items, allowMissingColumns=True)


def _empty_sales(store: TableStore) -> list[Stored]:
    wh = _nothing(store.spark)
    return [
        _empty_orders(store), stage_by_month(store, wh.fact_order_items, ITEMS),
        store.stage(wh.waiting_items, "waiting/order_items"), store.stage(wh.item_quarantine, "quarantine/fact_order_items"),
    ]


def _apply_sales(store: TableStore, tables: dict[str, Stored], rows: DataFrame) -> list[Stored]:
    return upkeep.sales(store, tables, {name: rows.where(F.col("_source") == name) for name in ("src_orders", "src_order_items")})


def stream_fact_order_items(
    spark: SparkSession, root: str, *, out_dir: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The item fact maintained from order and item rows streamed in any order.

    An item waits until its order arrives; a later order row changes its items.
    """
    target = Target(spark, out_dir or run_folder(spark, "item-fact"), _empty_sales, _apply_sales)
    return drain(_orders_and_items(spark, root, files_per_trigger), target).read(ITEMS)


def stream_monthly_revenue(
    spark: SparkSession, root: str, *, out_dir: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly live revenue kept current while order and item rows stream in.

    A batch updates the item fact and then adds up only the months whose items changed,
    so status changes, moved purchase dates and late rows all land in the right month.
    """
    def monthly(items: DataFrame) -> DataFrame:
        months = revenue_by_month(spark, None, warehouse=_nothing(spark).given(fact_order_items=items.drop("purchase_month")))
        return months.withColumn("purchase_month", F.col("year") * 100 + F.col("month"))

    def empty(store: TableStore) -> list[Stored]:
        sales = _empty_sales(store)
        return [*sales, store.follow(Stored("monthly_revenue", "", "purchase_month", {}), sales[1], sales[1], monthly)]

    def apply(store: TableStore, tables: dict[str, Stored], rows: DataFrame) -> list[Stored]:
        changed = _apply_sales(store, tables, rows)
        return changed + [store.follow(tables["monthly_revenue"], tables[ITEMS], t, monthly) for t in changed if t.name == ITEMS]

    target = Target(spark, out_dir or run_folder(spark, "monthly-revenue"), empty, apply)
    revenue = drain(_orders_and_items(spark, root, files_per_trigger), target).read("monthly_revenue")
    return revenue.orderBy(F.col("year").desc(), F.col("month").desc())
