"""The dimensional model as lazy DataFrames over the raw exports.

`Warehouse` wires the builds together: exports -> current orders -> five
dimensions and two facts. Nothing runs until an action; each analysis pulls in
only the tables and columns it needs, and Catalyst prunes the rest down to the
Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import audits, dimensions, facts, orders
from orderhouse.operators.storage import LOOKUP_KEYS, Stored, TableStore, moved
from orderhouse.functions import key_to_date as orders_key_to_date
from orderhouse.sources import EXPORT_COLUMNS, STAGING_NAMES, read_exports


MODEL_TABLES = (
    "dim_products", "dim_geolocation", "dim_customers", "dim_sellers", "dim_date",
    "fact_order_items", "fact_order_payments",
)

CATEGORY_NAMES = ("product_category_name_english", "product_category_name")


class Warehouse:
    """Typed model tables derived from the eight raw exports."""

    def __init__(
        self,
        spark: SparkSession,
        exports: dict[str, DataFrame],
        calendar: tuple[str | dt.date, str | dt.date] | None = None,
    ):
        self.spark = spark
        self.exports = exports
        self._calendar = calendar

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        calendar: tuple[str | dt.date, str | dt.date] | None = None,
    ) -> Warehouse:
        """Model over the exports stored under `root` (one file or folder per export)."""
        return cls(spark, read_exports(spark, root, fmt), calendar)

    def given(self, **tables: DataFrame) -> Warehouse:
        """This model with some of its tables already built, so the others start from them."""
        other = Warehouse(self.spark, self.exports, self._calendar)
        other.__dict__.update(tables)
        return other

    def export(self, name: str) -> DataFrame:
        return self.exports[name]

    @cached_property
    def orders(self) -> DataFrame:
        return orders.current_orders(self.exports["src_orders"])

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(
            self.exports["src_products"], self.exports["src_category_translation"]
        )

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return dimensions.dim_geolocation(self.exports["src_geolocation"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.exports["src_customers"], self.dim_geolocation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.exports["src_sellers"], self.dim_geolocation)

    @cached_property
    def calendar_bounds(self) -> DataFrame:
        if self._calendar is not None:
            return dimensions.explicit_bounds(self.spark, *self._calendar)
        return self.dated.select(F.to_date("true_global_min").alias("lo"), F.to_date("true_global_max").alias("hi"))

    @cached_property
    def dated(self) -> DataFrame:
        """The earliest and latest lifecycle timestamp over every order row."""
        return audits.timestamp_bounds(self.exports["src_orders"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.calendar_bounds)

    @cached_property
    def _items(self) -> facts.FactBuild:
        return facts.fact_order_items(self.exports["src_order_items"], self.orders)

    @cached_property
    def _payments(self) -> facts.FactBuild:
        return facts.fact_order_payments(self.exports["src_order_payments"], self.orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._items.fact

    @property
    def item_quarantine(self) -> DataFrame:
        return self._items.quarantine

    @property
    def waiting_items(self) -> DataFrame:
        """Typed items whose order no export has named yet."""
        return self._items.waiting

    @property
    def items_with_waiting(self) -> DataFrame:
        """The item fact and the items whose order no export has named yet, from one pass."""
        return self._items.with_waiting

    @property
    def payments_with_waiting(self) -> DataFrame:
        """The payment fact and the payments whose order no export has named yet, from one pass."""
        return self._payments.with_waiting

    @cached_property
    def fact_order_payments(self) -> DataFrame:
        return self._payments.fact

    @property
    def payment_quarantine(self) -> DataFrame:
        return self._payments.quarantine

    @cached_property
    def categorized_items(self) -> DataFrame:
        """Items of known products with the product's two category names."""
        products = self.dim_products.select("product_id", *CATEGORY_NAMES)
        return self.fact_order_items.join(products, F.col("product_key") == F.col("product_id")).drop("product_id")

    def calendar(self, role: str | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
        """The calendar for broadcast joins, its columns prefixed by `role`.

        The calendar is bounded (at most 36,525 days), so broadcasting it is
        safe at any data size.
        """
        cal = self.dim_date
        if columns is not None:
            cal = cal.select("date_key", *[c for c in columns if c != "date_key"])
        if role:
            cal = cal.select(*[F.col(c).alias(f"{role}_{c}") for c in cal.columns])
        return F.broadcast(cal)

    def with_days(
        self, df: DataFrame, key: str, columns: tuple[str, ...], prefix: str = "", how: str = "inner",
    ) -> DataFrame:
        """Add calendar attributes of the day `key` names, as `<prefix><column>`.

        With how='inner' rows whose key has no calendar day drop out; with
        how='left' they keep NULL attributes. When the calendar is derived from
        the orders, every date key the facts carry lies inside it, so the
        attributes are computed from the key itself: no calendar scan and no
        join. Explicit bounds become a range test on the key; a stored calendar
        is joined by broadcast.
        """
        if self._derived_calendar:
            k = F.col(key)
            inside = k.isNotNull()
            if self._calendar is not None:
                lo, hi = (int(dimensions._as_date(b).strftime("%Y%m%d")) for b in self._calendar)
                inside = inside & k.between(lo, hi)
            attrs = dimensions.day_attributes(orders_key_to_date(k))
            out = df.filter(inside) if how == "inner" else df
            return out.select(
                "*", *[F.when(inside, attrs[c]).alias(f"{prefix}{c}") for c in columns if c != "date_key"]
            )
        cal = self.dim_date.select(
            F.col("date_key").alias(f"_{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in columns if c != "date_key"]
        )
        return df.join(F.broadcast(cal), df[key] == cal[f"_{prefix}key"], how).drop(f"_{prefix}key")

    _derived_calendar = True

    def items_with_dates(self, *roles: str, how: str = "inner", columns=("full_date",)) -> DataFrame:
        """Item fact with calendar attributes once per role, e.g. 'purchase'.

        Each role adds `<role>_<column>` columns; with how='inner' only rows
        whose key has a calendar day stay.
        """
        df = self.fact_order_items
        for role in roles:
            df = self.with_days(df, f"{role}_date_key", columns, prefix=f"{role}_", how=how)
        return df


class StoredWarehouse(Warehouse):
    """A model whose dimensions and facts are tables already written to storage.

    Jobs run over it read the stored tables instead of rebuilding them from the
    exports; the exports stay available for audits that compare against them.
    """

    _derived_calendar = False

    def __init__(self, spark: SparkSession, exports: dict[str, DataFrame], tables: dict[str, DataFrame],
                 quarantine: dict[str, DataFrame] | None = None):
        super().__init__(spark, exports)
        self._tables = tables
        self._held = quarantine or {}

    dim_products = property(lambda self: self._tables["dim_products"])
    dim_geolocation = property(lambda self: self._tables["dim_geolocation"])
    dim_customers = property(lambda self: self._tables["dim_customers"])
    dim_sellers = property(lambda self: self._tables["dim_sellers"])
    dim_date = property(lambda self: self._tables["dim_date"])
    fact_order_items = property(lambda self: self._tables["fact_order_items"])
    fact_order_payments = property(lambda self: self._tables["fact_order_payments"])
    item_quarantine = property(lambda self: self._held["fact_order_items"])
    payment_quarantine = property(lambda self: self._held["fact_order_payments"])

    @property
    def orders(self) -> DataFrame:
        return self._tables["orders"]

    @contextmanager
    def dealt_by_order(self) -> Iterator[StoredWarehouse]:
        """This model with its facts held in memory, all rows of an order in one partition.

        For many questions in a row: each counts, groups and joins orders where their rows
        lie, so order ids are moved once and not once per question. Rows that do not fit in
        memory wait on the executors' disks.
        """
        items = self.fact_order_items
        products = self.dim_products.select("product_id", *CATEGORY_NAMES)
        labelled = moved(
            items, ("order_id", "customer_key", "seller_key"),
            lambda rows: rows.join(products, F.col("product_key") == F.col("product_id"), "left").drop("product_id"),
        )
        labelled = moved(labelled, LOOKUP_KEYS, lambda rows: rows.repartition("order_id")).persist()
        payments = moved(self.fact_order_payments, ("customer_key",), lambda rows: rows.repartition("order_id")).persist()
        try:
            held = StoredWarehouse(self.spark, self.exports, self._tables | {
                "fact_order_items": labelled.select(*items.columns), "fact_order_payments": payments,
            }, self._held)
            # Every known product has an English category name.
            held.categorized_items = labelled.filter(F.col("product_category_name_english").isNotNull())
            yield held
        finally:
            labelled.unpersist()
            payments.unpersist()

    @classmethod
    def of(cls, store: TableStore, tables: dict[str, Stored], exports: dict[str, DataFrame] | None = None) -> StoredWarehouse:
        """The model over the given tables of a store."""
        sources = exports or {n: store.read(tables[f"staging/{STAGING_NAMES[n]}"]) for n in EXPORT_COLUMNS}
        built = {n: store.read(tables[f"model/{n}"]) for n in (*MODEL_TABLES, "orders")}
        built["orders"] = built["orders"].drop("arrived")
        held = {n: store.read(tables[f"quarantine/{n}"]) for n in ("fact_order_items", "fact_order_payments")}
        return cls(store.spark, sources, built, held)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, exports: str | None = None) -> StoredWarehouse:
        """A finished build, ready for every analysis without reading the raw exports.

        All tables are those of one moment, whatever is written to the folder later.
        Audits compare the model with its sources; they read the staging tables, or
        the raw exports in the folder `exports`. The checks that need the order in
        which rows arrived need the latter.
        """
        store = TableStore(spark, folder)
        return cls.of(store, store.record().tables, read_exports(spark, exports) if exports else None)
