"""Bring stored model tables up to date with newly arrived export rows.

Each function takes the tables of a store as they are and returns the ones that change,
staged but not yet published. It first finds what the arrived rows affect (orders, zip
prefixes, categories) and then rewrites only the parts that hold any of it: purchase
months for orders and facts, postal areas for customers and sellers, groups of
categories for products. All other parts keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators import dimensions, facts
from orderhouse.operators.orders import arrived_orders
from orderhouse.operators.storage import Stored, TableStore, purchase_month, set_down, stage_by_month, stage_orders
from orderhouse.sources import EXPORT_COLUMNS, STAGING_NAMES

ORDERS = "model/orders"

# Each fact with its export, its two build steps, its key and the table of rows without an order.
FACTS = {
    "model/fact_order_items": (
        "src_order_items", facts.typed_items, facts.keyed_items, ["order_id", "order_item_id"], "waiting/order_items",
        "quarantine/fact_order_items",
    ),
    "model/fact_order_payments": (
        "src_order_payments", facts.typed_payments, facts.keyed_payments, ["order_id", "payment_sequential"],
        "waiting/order_payments", "quarantine/fact_order_payments",
    ),
}

# Each party dimension with its export, its columns and its zip column.
PARTIES = {
    "model/dim_customers": ("src_customers", dimensions.CUSTOMER_COLUMNS, "customer_zip_code_prefix"),
    "model/dim_sellers": ("src_sellers", dimensions.SELLER_COLUMNS, "seller_zip_code_prefix"),
}


def postal_area(zip_column: str) -> Column:
    """One of sixteen groups of zip prefixes; those that begin alike are in one group."""
    return F.crc32(F.substring(zip_column, 1, 2).cast("binary")) % 16


def category_group(column: str = "product_category_name") -> Column:
    """One of sixteen groups of categories."""
    return F.crc32(F.col(column).cast("binary")) % 16


def _values(column: Column, *tables: DataFrame) -> list:
    """The distinct values of a splitting column; it has at most a few thousand."""
    found = tables[0].select(column.alias("v"))
    for table in tables[1:]:
        found = found.unionByName(table.select(column.alias("v")))
    return [r.v for r in found.distinct().collect()]


def sales(store: TableStore, tables: dict[str, Stored], arrived: dict[str, DataFrame], delivery: int = 0) -> list[Stored]:
    """Orders and facts after order rows, item rows and payment rows have arrived.

    A later row of an order replaces the earlier one and changes its items and payments.
    Rows whose order is unknown wait; they are loaded when it comes. A row that arrives
    again changes nothing.
    """
    new = set_down(arrived_orders(arrived["src_orders"], delivery), "arrived-orders")
    # Each source of an order's change has a bit, so one grouping tells the orders as they
    # stand now, what touched them and the month they were stored in.
    stored, by = 1, {ORDERS: 2}
    seen = new.withColumn("_by", F.lit(by[ORDERS])).unionByName(store.read(tables[ORDERS]).withColumn("_by", F.lit(stored)))
    typed = {}
    for fact, (export, type_rows, _, _, waiting, _) in FACTS.items():
        if export in arrived and fact in tables:
            good, bad = type_rows(arrived[export])
            typed[fact] = set_down(good.unionByName(store.read(tables[waiting])), "arrived-rows"), bad
            by[fact] = 2 * max(by.values())
            ids = typed[fact][0].select("order_id", F.lit(by[fact]).alias("_by"))
            seen = seen.unionByName(ids, allowMissingColumns=True)
    now = set_down(seen.groupBy("order_id").agg(
        F.max_by(F.struct(*new.columns), "arrived").alias("row"), F.bit_or("_by").alias("_by"),
        F.max(F.when(F.col("_by") == stored, purchase_month())).alias("_before"),
    ).where(F.col("row").isNotNull() & (F.col("_by") > stored)).select("row.*", "_by", "_before"), "orders-now")

    def touched(*sources: str) -> DataFrame:
        return now.where(F.col("_by").bitwiseAND(F.lit(sum(by[source] for source in sources))) != 0)

    def months_of(orders: DataFrame) -> list:
        """The purchase months that hold the orders, and those that held them before."""
        before = orders.where(F.col("_by").bitwiseAND(F.lit(stored)) != 0).select(F.col("_before").alias("month"))
        return _values(F.col("month"), orders.select(purchase_month().alias("month")), before)

    out, changed = [], touched(ORDERS).select(*new.columns)
    months = months_of(touched(ORDERS))
    if months:
        out.append(store.rewrite(
            tables[ORDERS], months,
            lambda part: part.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed),
            lambda rows: stage_orders(store, rows, ORDERS),
        ))
    for fact, (rows, bad) in typed.items():
        _, _, keyed, key, waiting, held = FACTS[fact]
        months = months_of(touched(ORDERS, fact))

        def renewed(part: DataFrame) -> DataFrame:
            own = part.join(now.select("order_id"), "order_id", "left_semi").select(*rows.columns)
            # Dealt by order alone, so that removing copies and finding the order share one shuffle.
            again = own.unionByName(rows).repartition("order_id").dropDuplicates(key)
            return part.join(now.select("order_id"), "order_id", "left_anti").unionByName(keyed(again, now))

        if months:
            out.append(store.rewrite(tables[fact], months, renewed, lambda r: stage_by_month(store, r, fact)))
        out.append(store.stage(rows.join(now.select("order_id"), "order_id", "left_anti").dropDuplicates(key), waiting))
        if held in tables:
            out.append(store.stage(store.read(tables[held]).unionByName(bad).dropDuplicates(key), held))
    return out


def geography(store: TableStore, tables: dict[str, Stored], arrived: dict[str, DataFrame]) -> list[Stored]:
    """Zip coordinates, and the customers and sellers whose zip they move, after new rows have arrived.

    Coordinates are kept as sums and counts, so means over all rows ever delivered need
    only the new ones. A table of zip prefixes has at most a hundred thousand rows.
    """
    sums = dimensions.geolocation_partials(arrived["src_geolocation"]).unionByName(store.read(tables["state/zip_sums"]))
    zip_sums = store.stage(dimensions.merge_geolocation_partials(sums), "state/zip_sums")
    zips = store.stage(dimensions.finish_geolocation(store.read(zip_sums)), "model/dim_geolocation")
    out, geo, before = [zip_sums, zips], store.read(zips), store.read(tables["model/dim_geolocation"])
    if not PARTIES.keys() & tables.keys():
        return out
    place = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]
    moved = set_down(geo.select(*place).exceptAll(before.select(*place)), "moved-zips")
    for name, (export, columns, zip_column) in PARTIES.items():
        if name not in tables:
            continue
        new = set_down(dimensions.trimmed(arrived[export], columns), "arrived-parties")
        areas = _values(F.col("area"), new.select(postal_area(zip_column).alias("area")),
                        moved.select(postal_area("geolocation_zip_code_prefix").alias("area")))
        if areas:
            out.append(store.rewrite(
                tables[name], areas,
                lambda part: dimensions.with_coordinates(part.select(*columns).unionByName(new), zip_column, geo),
                lambda rows: store.stage(rows, name, split=("area", postal_area(zip_column))),
            ))
    return out


def catalogue(store: TableStore, tables: dict[str, Stored], arrived: dict[str, DataFrame]) -> list[Stored]:
    """Products after product rows and category translations have arrived."""
    names = arrived["src_category_translation"].select(*EXPORT_COLUMNS["src_category_translation"])
    translation = names.unionByName(store.read(tables["staging/stg_category_translation"]))
    new = set_down(dimensions.typed_products(arrived["src_products"]), "arrived-products")
    groups = _values(F.col("g"), new.select(category_group().alias("g")), names.select(category_group().alias("g")))
    if not groups:
        return []
    return [store.rewrite(
        tables["model/dim_products"], groups,
        lambda part: dimensions.named_products(
            part.select(*new.columns).unionByName(new).dropDuplicates(["product_id"]), translation
        ),
        lambda rows: store.stage(rows, "model/dim_products", split=("category_group", category_group())),
    )]


def calendar(store: TableStore, tables: dict[str, Stored], arrived: dict[str, DataFrame]) -> Stored:
    """The calendar, widened to the dates of arrived order rows."""
    days = store.read(tables["model/dim_date"]).agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    both = days.unionByName(dimensions.calendar_bounds(arrived["src_orders"]))
    return store.stage(dimensions.dim_date(both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))), "model/dim_date")


def staging(store: TableStore, tables: dict[str, Stored], arrived: dict[str, DataFrame]) -> list[Stored]:
    """Staging tables with the arrived rows added as they are."""
    return [
        tables[f"staging/{name}"].with_rows(store.stage(arrived[export].select(*EXPORT_COLUMNS[export]), f"staging/{name}"))
        for export, name in STAGING_NAMES.items()
    ]
