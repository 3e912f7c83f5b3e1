"""Warehouse jobs: load the exports, build and store the model, audit and check it.

`build_warehouse` is the entry point a scheduler runs; the other jobs expose
each step on its own, each taking the SparkSession and the export folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import clean, is_blank
from orderhouse.operators import audits, constraints as C, dimensions, quarantine, storage, upkeep
from orderhouse.operators.dimensions import PRODUCT_MEASURES
from orderhouse.operators.facts import WAITING
from orderhouse.operators.orders import LIFECYCLE, arrived_orders, latest_rows
from orderhouse.operators.storage import Stored, TableStore
from orderhouse.plans.base import model
from orderhouse.plans.declared import DECLARED
from orderhouse.plans import model_sql as sql
from orderhouse.plans.model import MODEL_TABLES, StoredWarehouse, Warehouse
from orderhouse.plans.model_sql import with_model
from orderhouse.plans.order_summary import summarized_orders
from orderhouse.sources import EXPORT_COLUMNS, STAGING_NAMES


def _table(wh: Warehouse, name: str) -> DataFrame:
    return getattr(wh, name)


def stage_exports(store: TableStore, exports: dict[str, DataFrame]) -> list[Stored]:
    """The eight staging tables, staged under declared all-string schemas."""
    return storage.together(
        partial(store.stage, exports[name].select(*columns), f"staging/{STAGING_NAMES[name]}", schema=", ".join(f"{c} string" for c in columns))
        for name, columns in EXPORT_COLUMNS.items()
    )


def load_raw_exports(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the eight staging tables and return their row counts."""
    wh = model(spark, root, warehouse)
    store = TableStore(spark, out_dir or storage.run_folder(spark, "staging"))
    staged = stage_exports(store, wh.exports)
    store.publish(*staged)
    return audits.staging_counts(dict(zip(EXPORT_COLUMNS, map(store.read, staged))), STAGING_NAMES)


# What a build writes beside its table: the staging rows it is compared with.
COUNTED = {"dim_products": "src_products", "dim_customers": "src_customers", "dim_sellers": "src_sellers"}


def _built(wh: Warehouse, name: str, out_dir: str | None) -> DataFrame:
    """Write one model table and what its build must show, in one step, and read the table back.

    Dimensions of exported entities come with `<name>_counts`, the calendar with
    `dim_date_summary`, facts with their totals, the rows held back for their money and
    the counts of rows without an order. Without out_dir all go to a new shared folder.
    """
    store = TableStore(wh.spark, out_dir or storage.run_folder(wh.spark, name))
    staged = store.stage(_table(wh, name), name, schema=DECLARED[name].columns)
    table, shown = store.read(staged), {}
    if name in COUNTED:
        shown["counts"] = side_by_side_counts(wh.export(COUNTED[name]), table, name.removeprefix("dim_"))
    if name == "dim_date":
        shown["summary"] = audits.calendar_summary(table)
    if name == "fact_order_items":
        shown["totals"] = audits.item_totals(table)
        shown["quarantine"] = wh.item_quarantine
        shown["orphans"] = audits.orphan_items(wh.export("src_order_items"), wh.export("src_orders"))
    if name == "fact_order_payments":
        shown["totals"] = audits.payment_totals(table)
        shown["quarantine"] = wh.payment_quarantine
        shown["orphans"] = audits.orphan_payments(wh.export("src_order_payments"), wh.export("src_orders"))
    store.publish(staged, *[store.stage(df, f"{name}_{part}") for part, df in shown.items()])
    return table


def build_dim_products(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the product dimension and return it."""
    return _built(model(spark, root, warehouse), "dim_products", out_dir)


def build_dim_geolocation(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the zip-prefix geolocation dimension and return it."""
    return _built(model(spark, root, warehouse), "dim_geolocation", out_dir)


def build_dim_customers(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the customer dimension with zip coordinates and return it."""
    return _built(model(spark, root, warehouse), "dim_customers", out_dir)


def build_dim_sellers(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the seller dimension with zip coordinates and return it."""
    return _built(model(spark, root, warehouse), "dim_sellers", out_dir)


def build_dim_date(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the day calendar spanning every lifecycle date of the orders and return it."""
    return _built(model(spark, root, warehouse), "dim_date", out_dir)


def build_fact_order_items(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the item fact and return it."""
    return _built(model(spark, root, warehouse), "fact_order_items", out_dir)


def build_fact_order_payments(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the payment fact and return it."""
    return _built(model(spark, root, warehouse), "fact_order_payments", out_dir)


def side_by_side_counts(staging: DataFrame, dimension: DataFrame, prefix: str) -> DataFrame:
    """One row: staging and dimension row counts, from one pass over both."""
    tagged = staging.select(F.lit(0).alias("_side")).unionByName(
        dimension.select(F.lit(1).alias("_side"))
    )
    return tagged.agg(
        F.count(F.when(F.col("_side") == 0, 1)).alias(f"stg_{prefix}_count"),
        F.count(F.when(F.col("_side") == 1, 1)).alias(f"dim_{prefix}_count"),
    )


def dimension_counts(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Staging against dimension row counts for products, customers and sellers."""
    wh = model(spark, root, warehouse)
    pairs = (
        ("product", wh.export("src_products").select("product_id").distinct(), wh.dim_products),
        ("customer", wh.export("src_customers"), wh.dim_customers),
        ("seller", wh.export("src_sellers"), wh.dim_sellers),
    )
    parts = [
        side_by_side_counts(stg, dim, name).select(
            F.lit(name).alias("entity"),
            F.col(f"stg_{name}_count").alias("stg_count"),
            F.col(f"dim_{name}_count").alias("dim_count"),
        )
        for name, stg, dim in pairs
    ]
    return C._union(parts)


def audit_date_bounds(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Earliest and latest lifecycle timestamp over all order rows, the calendar's span."""
    wh = model(spark, root, warehouse)
    return audits.timestamp_bounds(wh.export("src_orders"))


def audit_calendar(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Calendar size and first and last day."""
    return audits.calendar_summary(model(spark, root, warehouse).dim_date)


def audit_unmapped_purchases(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Order rows whose non-blank purchase value maps to no calendar day."""
    wh = model(spark, root, warehouse)
    return audits.unmapped_purchases(wh.export("src_orders"), wh.dim_date)


def audit_item_totals(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows, price total and freight total of the item fact."""
    return audits.item_totals(model(spark, root, warehouse).fact_order_items)


def audit_payment_totals(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows and value total of the payment fact."""
    return audits.payment_totals(model(spark, root, warehouse).fact_order_payments)


def audit_unmapped_dates(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Non-blank lifecycle values that map to no calendar day, per role."""
    wh = model(spark, root, warehouse)
    return audits.unmapped_dates(wh.export("src_orders"), wh.dim_date)


def reconcile_items(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Item rows and money: raw export against the item fact."""
    wh = model(spark, root, warehouse)
    return audits.reconcile_items(wh.export("src_order_items"), wh.fact_order_items)


def reconcile_payments(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Payment rows and value: raw export against the payment fact."""
    wh = model(spark, root, warehouse)
    return audits.reconcile_payments(wh.export("src_order_payments"), wh.fact_order_payments)


def audit_orphan_payments(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Payment rows whose order was never exported."""
    wh = model(spark, root, warehouse)
    return audits.orphan_payments(wh.export("src_order_payments"), wh.export("src_orders"))


def audit_orphan_items(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Item rows whose order was never exported, with the price they carry."""
    wh = model(spark, root, warehouse)
    return audits.orphan_items(wh.export("src_order_items"), wh.export("src_orders"))


def reconcile_facts(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, limit: int | None = 20
) -> DataFrame:
    """Orders whose item and payment totals disagree by more than a cent, largest first."""
    wh = model(spark, root, warehouse)
    return audits.reconcile_facts(wh.fact_order_items, wh.fact_order_payments, limit)


def reconcile_orders_full(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Every order whose items and payments disagree, including one-sided orders."""
    wh = model(spark, root, warehouse)
    return audits.reconcile_orders_full(wh.fact_order_items, wh.fact_order_payments)


MODEL_KEYS = {
    "dim_products": (("product_id",),),
    "dim_geolocation": (("geolocation_zip_code_prefix",),),
    "dim_customers": (("customer_id",),),
    "dim_sellers": (("seller_id",),),
    "dim_date": (("date_key",), ("full_date",)),
    "fact_order_items": (("order_id", "order_item_id"),),
    "fact_order_payments": (("order_id", "payment_sequential"),),
}

EXPORT_KEYS = {
    "src_orders": (("order_id",),),
    "src_order_items": (("order_id", "order_item_id"),),
    "src_order_payments": (("order_id", "payment_sequential"),),
    "src_customers": (("customer_id",),),
    "src_products": (("product_id",),),
    "src_sellers": (("seller_id",),),
    "src_category_translation": (("product_category_name",),),
}


def check_unique(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Key values on more than one row, in the model tables and the raw exports."""
    wh = model(spark, root, warehouse)
    tables = {name: (_table(wh, name), keys) for name, keys in MODEL_KEYS.items()}
    tables.update({name: (wh.export(name), keys) for name, keys in EXPORT_KEYS.items()})
    return C.check_unique(tables)


DATE_KEYS = (
    "purchase_date_key", "approved_date_key", "carrier_delivered_date_key",
    "customer_delivered_date_key", "estimated_delivery_date_key",
)


def check_references(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Fact foreign keys with no dimension row: errors for dates, warnings otherwise."""
    wh = model(spark, root, warehouse)
    day = (wh.dim_date, "date_key", "error")
    customer = (wh.dim_customers, "customer_id", "warning")
    items = C.missing_references("fact_order_items", wh.fact_order_items, {k: day for k in DATE_KEYS} | {
        "customer_key": customer,
        "product_key": (wh.dim_products, "product_id", "warning"),
        "seller_key": (wh.dim_sellers, "seller_id", "warning"),
    })
    return items.unionByName(C.missing_references(
        "fact_order_payments", wh.fact_order_payments, {"purchase_date_key": day, "customer_key": customer}
    ))


def _order_raw_flags(wh: Warehouse) -> DataFrame:
    """Per order (current row), whether each raw lifecycle value is non-blank."""
    latest = latest_rows(wh.export("src_orders"))
    return latest.select(
        "order_id", *[(~is_blank(raw)).alias(f"_{name}_given") for raw, name in LIFECYCLE]
    )


def check_columns(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Violations of not-null, width, range and parse rules in the model tables."""
    wh = model(spark, root, warehouse)
    w = C.width
    parts = [
        C.column_rules("dim_date", wh.dim_date, [C.not_null(c) for c in wh.dim_date.columns]
                       + [w("month_name", 10), w("day_name", 10)]),
    ]
    flags = _order_raw_flags(wh)
    items = wh.fact_order_items.join(flags, "order_id", "left")
    item_rules = [C.not_null("price"), C.not_null("freight_value")]
    item_rules += [w(c, 50) for c in ("order_id", "customer_key", "product_key", "seller_key")]
    item_rules += [w("customer_zip_code_prefix", 10), w("order_status", 20)]
    item_rules += [
        (f"{name}_date_key", "unparsed", F.col(f"{name}_date_key").isNull() & F.col(f"_{name}_given"))
        for _, name in LIFECYCLE
    ]
    parts.append(C.column_rules("fact_order_items", items, item_rules))

    pays = wh.fact_order_payments.join(
        flags.select("order_id", "_purchase_given"), "order_id", "left"
    ).join(
        wh.export("src_order_payments").dropDuplicates(["order_id", "payment_sequential"]).select(
            "order_id", F.col("payment_sequential").alias("_raw_seq"),
            F.col("payment_installments").alias("_raw_installments"),
        ).withColumn("payment_sequential", F.col("_raw_seq").try_cast("int")),
        ["order_id", "payment_sequential"], "left",
    )
    pay_rules = [C.not_null("payment_value"), C.non_negative("payment_installments")]
    pay_rules += [w("order_id", 50), w("customer_key", 50), w("payment_type", 30)]
    pay_rules += [
        ("purchase_date_key", "unparsed", F.col("purchase_date_key").isNull() & F.col("_purchase_given")),
        C.unparsed("payment_installments", "_raw_installments"),
    ]
    parts.append(C.column_rules("fact_order_payments", pays, pay_rules))

    raw_products = wh.export("src_products").dropDuplicates(["product_id"]).select(
        "product_id", *[F.col(raw).alias(f"_raw_{name}") for raw, name in PRODUCT_MEASURES]
    )
    products = wh.dim_products.join(raw_products, "product_id", "left")
    prod_rules = [w("product_id", 50), w("product_category_name", 100), w("product_category_name_english", 100)]
    prod_rules += [C.non_negative(name) for _, name in PRODUCT_MEASURES]
    prod_rules += [C.unparsed(name, f"_raw_{name}") for _, name in PRODUCT_MEASURES]
    parts.append(C.column_rules("dim_products", products, prod_rules))

    geo_raw = wh.export("src_geolocation")
    given = geo_raw.groupBy(clean("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix")).agg(
        F.max((~is_blank("geolocation_lat")).cast("int")).alias("_lat_given"),
        F.max((~is_blank("geolocation_lng")).cast("int")).alias("_lng_given"),
    )
    geo = wh.dim_geolocation.join(given, "geolocation_zip_code_prefix", "left")
    geo_rules = [w("geolocation_zip_code_prefix", 10), w("geolocation_city", 100), w("geolocation_state", 5)]
    geo_rules += [
        ("geolocation_lat", "unparsed", F.col("geolocation_lat").isNull() & (F.col("_lat_given") == 1)),
        ("geolocation_lng", "unparsed", F.col("geolocation_lng").isNull() & (F.col("_lng_given") == 1)),
    ]
    parts.append(C.column_rules("dim_geolocation", geo, geo_rules))

    for table, prefix, text in (
        ("dim_customers", "customer", [w("customer_id", 50), w("customer_unique_id", 50)]), ("dim_sellers", "seller", [w("seller_id", 50)]),
    ):
        # One row per zip prefix at most, so a party row meets one flag row.
        zips = given.withColumnRenamed("geolocation_zip_code_prefix", f"{prefix}_zip_code_prefix")
        party = _table(wh, table).join(zips, f"{prefix}_zip_code_prefix", "left")
        parts.append(C.column_rules(table, party, [
            *text, w(f"{prefix}_zip_code_prefix", 10), w(f"{prefix}_city", 100), w(f"{prefix}_state", 5),
            ("latitude", "unparsed", F.col("latitude").isNull() & (F.col("_lat_given") == 1)),
            ("longitude", "unparsed", F.col("longitude").isNull() & (F.col("_lng_given") == 1)),
        ]))
    return C._union(parts)


def _judged(store: TableStore, exports: dict[str, DataFrame], folder: str = "") -> list[Stored]:
    """Every export's rows with their reason, staged in two parts: rows fit to load, and the others."""
    return storage.together(
        partial(store.stage, quarantine.judged_rows(name, exports[name]), f"{folder}{name}", split=("bad", F.col("reason").isNotNull()))
        for name in EXPORT_COLUMNS
    )


def quarantine_bad_rows(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write each export's rows split into clean and bad, and count the bad by reason.

    One pass writes both parts of a table named like its export: bad = false holds the
    rows fit to load, bad = true the others with their reason.
    """
    wh = model(spark, root, warehouse)
    store = TableStore(spark, out_dir or storage.run_folder(spark, "judged-rows"))
    staged = _judged(store, wh.exports)
    store.publish(*staged)
    return quarantine.reason_counts({n: store.read(t, with_split=True).filter("bad") for n, t in zip(EXPORT_COLUMNS, staged)})


def write_fact_layout(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store both facts by purchase month; rows stored per (table, month).

    `TableStore(spark, out_dir).read(name)` gives a fact back; with_split=True adds its
    purchase_month, by which a filter skips the files of other months.
    """
    wh = model(spark, root, warehouse)
    store = TableStore(spark, out_dir or storage.run_folder(spark, "fact-layout"))
    staged = [storage.stage_by_month(store, _table(wh, name), name) for name in ("fact_order_items", "fact_order_payments")]
    store.publish(*staged)
    return C._union([
        store.read(t, with_split=True).groupBy("purchase_month").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t.name).alias("table_name"), "purchase_month", "row_count")
        for t in staged
    ])


AUDITS = (
    ("audit_date_bounds", audit_date_bounds),
    ("audit_calendar", audit_calendar),
    ("audit_item_totals", audit_item_totals),
    ("audit_payment_totals", audit_payment_totals),
    ("audit_unmapped_dates", audit_unmapped_dates),
    ("reconcile_items", reconcile_items),
    ("reconcile_payments", reconcile_payments),
    ("audit_orphan_payments", audit_orphan_payments),
    ("audit_orphan_items", audit_orphan_items),
    ("reconcile_facts", reconcile_facts),
)


def stage_model(store: TableStore, wh: Warehouse) -> list[Stored]:
    """All tables that a build keeps up to date, staged.

    Orders, zip coordinates and the span of dates come first: each is resolved once, and
    everything else starts from what was stored. Facts lie by purchase month, customers and sellers by
    postal area and products by category, so a later delivery rewrites only what it
    affects. Rows without an order, and the sums behind the mean coordinates, are kept
    for the deliveries to come.
    """
    orders, sums, bounds = storage.together([
        partial(storage.stage_orders, store, arrived_orders(wh.export("src_orders")), "model/orders"),
        partial(store.stage, dimensions.geolocation_partials(wh.export("src_geolocation")), "state/zip_sums"),
        partial(store.stage, audits.timestamp_bounds(wh.export("src_orders")).coalesce(1), "audits/audit_date_bounds"),
    ])
    zips = store.stage(dimensions.finish_geolocation(store.read(sums)), "model/dim_geolocation", schema=DECLARED["dim_geolocation"].columns)
    known = wh.given(
        orders=store.read(orders).drop("arrived"), dim_geolocation=store.read(zips), dated=store.read(bounds),
    )
    splits = {
        "dim_products": ("category_group", upkeep.category_group()),
        "dim_customers": ("area", upkeep.postal_area("customer_zip_code_prefix")),
        "dim_sellers": ("area", upkeep.postal_area("seller_zip_code_prefix")),
        "dim_date": None,
    }
    items, payments, *rest = storage.together([
        partial(storage.stage_by_month, store, known.items_with_waiting, "model/fact_order_items", schema=DECLARED["fact_order_items"].columns),
        partial(storage.stage_by_month, store, known.payments_with_waiting, "model/fact_order_payments", schema=DECLARED["fact_order_payments"].columns),
        *[partial(store.stage, _table(known, name), f"model/{name}", split=split, schema=DECLARED[name].columns) for name, split in splits.items()],
        partial(store.stage, known.item_quarantine, "quarantine/fact_order_items"),
        partial(store.stage, known.payment_quarantine, "quarantine/fact_order_payments"),
    ])
    # Rows that wait for their order were laid in a part of their own.
    apart = WAITING // 100
    return [
        orders, sums, bounds, zips, *rest, items.without(apart), payments.without(apart),
        items.sharing("waiting/order_items", ("order_id", "order_item_id", "product_key", "seller_key", "price", "freight_value"), [apart]),
        payments.sharing("waiting/order_payments", ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"), [apart]),
    ]


def model_counts(wh: Warehouse) -> DataFrame:
    """One row per model table with its row count."""
    return C._union([
        _table(wh, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in MODEL_TABLES
    ])


def build_warehouse(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build, audit and store the whole model; one row per model table with rows written.

    Writes under out_dir (default: a new folder in the session's shared
    checkpoint folder): the eight staging tables, the seven model tables (facts by
    purchase month), the order summary, the audit results and the rows of every
    export split into clean and bad. `StoredWarehouse.open` reads the result. All
    tables appear together once everything is written, so a rerun, or a restart after
    a stop at any point, leaves the same tables and never appends twice, and readers
    keep the earlier build until then.
    """
    wh = model(spark, root, warehouse)
    store = TableStore(spark, out_dir or storage.run_folder(spark, "warehouse"))
    judged = _judged(store, wh.exports, "rows/")
    # The staging tables are the judged rows without their reason, so each row is written once.
    staged = [rows.sharing(f"staging/{STAGING_NAMES[name]}", columns) for rows, (name, columns) in zip(judged, EXPORT_COLUMNS.items())]
    staged += judged + stage_model(store, wh)
    # Everything after this point reads the stored model instead of rebuilding it.
    stored = StoredWarehouse.of(store, {t.name: t for t in staged}, wh.exports)

    def audited(name: str, job) -> Stored:
        return store.stage(job(spark, root, warehouse=stored).coalesce(1), f"audits/{name}")

    staged += storage.together([
        lambda: store.stage(summarized_orders(stored), "order_summary"),
        *[partial(audited, name, job) for name, job in (*AUDITS, ("dimension_counts", dimension_counts)) if job is not audit_date_bounds],
    ])
    store.publish(*staged, notes={"deliveries": []})
    return model_counts(stored)


# Plain-SQL statements (DuckDB dialect) of the build and audit jobs above, used
# by the tests as an independent second engine over the raw export tables.

BUILD_DIM_PRODUCTS_SQL = with_model("SELECT * FROM dim_products")
BUILD_DIM_GEOLOCATION_SQL = with_model("SELECT * FROM dim_geolocation")
BUILD_DIM_CUSTOMERS_SQL = with_model("SELECT * FROM dim_customers")
BUILD_DIM_SELLERS_SQL = with_model("SELECT * FROM dim_sellers")
BUILD_DIM_DATE_SQL = with_model("SELECT * FROM dim_date")
BUILD_FACT_ORDER_ITEMS_SQL = with_model("SELECT * FROM fact_order_items")
BUILD_FACT_ORDER_PAYMENTS_SQL = with_model("SELECT * FROM fact_order_payments")

LOAD_RAW_EXPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{STAGING_NAMES[n]}' AS table_name, count(*) AS total_rows FROM {n}" for n in EXPORT_COLUMNS
)

_unmapped = ",\n  ".join(
    f"count(*) FILTER (WHERE {sql.clean(raw)} IS NOT NULL AND "
    f"{sql.day_key(f'CAST({sql.ts(raw)} AS DATE)')} NOT IN (SELECT date_key FROM dim_date)"
    f" OR ({sql.clean(raw)} IS NOT NULL AND {sql.ts(raw)} IS NULL)) AS {name}"
    for (raw, _), name in zip(LIFECYCLE, audits.UNMAPPED_NAMES)
)
AUDIT_UNMAPPED_DATES_SQL = with_model(f"SELECT\n  {_unmapped}\nFROM src_orders")

RECONCILE_ITEMS_SQL = with_model(f"""
SELECT 'staging' AS source_table, count(*) AS row_count,
  CAST(coalesce(sum({sql.money('price')}), 0) AS DECIMAL(20,2)) AS total_price,
  CAST(coalesce(sum({sql.money('freight_value')}), 0) AS DECIMAL(20,2)) AS total_freight
FROM src_order_items
UNION ALL
SELECT 'fact', count(*), CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)),
  CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2))
FROM fact_order_items
""")

RECONCILE_PAYMENTS_SQL = with_model(f"""
SELECT 'staging' AS source_table, count(*) AS row_count,
  CAST(coalesce(sum({sql.money('payment_value')}), 0) AS DECIMAL(20,2)) AS total_payment_value
FROM src_order_payments
UNION ALL
SELECT 'fact', count(*), CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) FROM fact_order_payments
""")

AUDIT_ORPHAN_PAYMENTS_SQL = """
SELECT count(*) AS orphaned_payment_rows, count(DISTINCT order_id) AS orphaned_orders
FROM src_order_payments WHERE order_id NOT IN (SELECT order_id FROM src_orders)
"""

AUDIT_ORPHAN_ITEMS_SQL = f"""
SELECT count(*) AS orphaned_item_rows, count(DISTINCT order_id) AS orphaned_orders,
  CAST(coalesce(sum({sql.money('price')}), 0) AS DECIMAL(20,2)) AS orphaned_price
FROM src_order_items WHERE order_id NOT IN (SELECT order_id FROM src_orders)
"""

_ORDER_TOTALS_SQL = """
, it AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS items_total FROM fact_order_items GROUP BY 1),
pt AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payments_total FROM fact_order_payments GROUP BY 1)"""

RECONCILE_FACTS_SQL = with_model(_ORDER_TOTALS_SQL + """
SELECT order_id, items_total, payments_total, CAST(items_total - payments_total AS DECIMAL(21,2)) AS difference
FROM it JOIN pt USING (order_id)
WHERE abs(items_total - payments_total) > 0.01
ORDER BY abs(items_total - payments_total) DESC, order_id LIMIT 20
""")

RECONCILE_ORDERS_FULL_SQL = with_model(_ORDER_TOTALS_SQL + """
SELECT coalesce(it.order_id, pt.order_id) AS order_id,
  CAST(coalesce(items_total, 0) AS DECIMAL(20,2)) AS items_total,
  CAST(coalesce(payments_total, 0) AS DECIMAL(20,2)) AS payments_total,
  CAST(coalesce(items_total, 0) - coalesce(payments_total, 0) AS DECIMAL(21,2)) AS difference,
  CASE WHEN pt.order_id IS NULL THEN 'items_only' WHEN it.order_id IS NULL THEN 'payments_only' ELSE 'mismatch' END AS status
FROM it FULL JOIN pt ON it.order_id = pt.order_id
WHERE abs(coalesce(items_total, 0) - coalesce(payments_total, 0)) > 0.01
""")

_ts_list = ", ".join(sql.ts(raw) for raw, _ in LIFECYCLE)
AUDIT_DATE_BOUNDS_SQL = f"SELECT min(least({_ts_list})) AS true_global_min, max(greatest({_ts_list})) AS true_global_max FROM src_orders"

AUDIT_CALENDAR_SQL = with_model(
    "SELECT count(*) AS total_records, min(full_date) AS min_date, max(full_date) AS max_date FROM dim_date"
)

AUDIT_UNMAPPED_PURCHASES_SQL = with_model(f"""
SELECT count(*) FILTER (WHERE {sql.clean('order_purchase_timestamp')} IS NOT NULL AND
  ({sql.ts('order_purchase_timestamp')} IS NULL OR
   {sql.day_key(f"CAST({sql.ts('order_purchase_timestamp')} AS DATE)")} NOT IN (SELECT date_key FROM dim_date))) AS unmapped_orders
FROM src_orders
""")

AUDIT_ITEM_TOTALS_SQL = with_model("""
SELECT count(*) AS total_fact_rows, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2)) AS total_freight FROM fact_order_items
""")

AUDIT_PAYMENT_TOTALS_SQL = with_model("""
SELECT count(*) AS total_fact_rows, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS total_payment_value
FROM fact_order_payments
""")
