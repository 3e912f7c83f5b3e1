"""Audits and reconciliation between the raw exports and the model.

Each audit returns a small DataFrame of control figures. None of them stops a
build: they report, and the warehouse job stores what they found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import date_key, exact_sum, is_blank, parse_date, parse_money, parse_timestamp
from orderhouse.operators.orders import LIFECYCLE_COLUMNS

UNMAPPED_NAMES = (
    "unmapped_purchases", "unmapped_approvals", "unmapped_carrier_deliveries",
    "unmapped_customer_deliveries", "unmapped_estimates",
)


def staging_counts(exports: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """One row per staging table with its row count, exact repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(names[src]).alias("table_name"), "total_rows"
        )
        for src, df in exports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_dates(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per lifecycle column, rows with a non-blank value that maps to no calendar day.

    Values that do not parse count as unmapped. Each column is one broadcast
    left join against the (bounded) calendar keys.
    """
    keys = F.broadcast(calendar.select("date_key"))
    df = orders.select(*LIFECYCLE_COLUMNS)
    flags = []
    for i, column in enumerate(LIFECYCLE_COLUMNS):
        k = f"_k{i}"
        cal = keys.select(F.col("date_key").alias(k), F.lit(True).alias(f"_hit{i}"))
        df = df.withColumn(k, date_key(parse_date(column))).join(cal, k, "left")
        flags.append((~is_blank(column) & F.col(f"_hit{i}").isNull()).cast("long"))
    return df.agg(
        *[F.coalesce(F.sum(flag), F.lit(0)).alias(name) for flag, name in zip(flags, UNMAPPED_NAMES)]
    )


def _money_total(c: str) -> F.Column:
    return F.coalesce(exact_sum(parse_money(c)), F.lit(0).cast("decimal(20,2)"))


def reconcile_items(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and exact price and freight totals: raw export against item fact."""
    staging = items.agg(
        F.count(F.lit(1)).alias("row_count"),
        _money_total("price").alias("total_price"),
        _money_total("freight_value").alias("total_freight"),
    ).select(F.lit("staging").alias("source_table"), "*")
    model = fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(exact_sum("price"), F.lit(0).cast("decimal(20,2)")).alias("total_price"),
        F.coalesce(exact_sum("freight_value"), F.lit(0).cast("decimal(20,2)")).alias("total_freight"),
    ).select(F.lit("fact").alias("source_table"), "*")
    return staging.unionByName(model)


def reconcile_payments(payments: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and exact value totals: raw export against payment fact."""
    staging = payments.agg(
        F.count(F.lit(1)).alias("row_count"),
        _money_total("payment_value").alias("total_payment_value"),
    ).select(F.lit("staging").alias("source_table"), "*")
    model = fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(exact_sum("payment_value"), F.lit(0).cast("decimal(20,2)")).alias(
            "total_payment_value"
        ),
    ).select(F.lit("fact").alias("source_table"), "*")
    return staging.unionByName(model)


def _orphans(rows: DataFrame, orders: DataFrame) -> DataFrame:
    known = orders.select("order_id").distinct()
    return rows.join(known, "order_id", "left_anti")


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows (repeats included) whose order_id is in no order export row."""
    return _orphans(payments, orders).agg(
        F.count(F.lit(1)).alias("orphaned_payment_rows"),
        F.countDistinct("order_id").alias("orphaned_orders"),
    )


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows (repeats included) whose order_id is in no order export row, with their
    parseable price total."""
    return _orphans(items, orders).agg(
        F.count(F.lit(1)).alias("orphaned_item_rows"),
        F.countDistinct("order_id").alias("orphaned_orders"),
        _money_total("price").alias("orphaned_price"),
    )


def order_totals(items_fact: DataFrame, payments_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-order item totals (price + freight) and payment totals.

    Both facts leave their builds partitioned by order_id, so these rollups and
    the join that follows need no further shuffle.
    """
    items = items_fact.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(20,2)").alias("items_total")
    )
    pays = payments_fact.groupBy("order_id").agg(exact_sum("payment_value").alias("payments_total"))
    return items, pays


def reconcile_facts(items_fact: DataFrame, payments_fact: DataFrame, limit: int | None = 20,
                    tolerance: str = "0.01") -> DataFrame:
    """Orders in both facts whose totals differ by more than `tolerance`, largest gaps first."""
    items, pays = order_totals(items_fact, payments_fact)
    joined = items.join(pays, "order_id")
    diff = (F.col("items_total") - F.col("payments_total")).cast("decimal(21,2)")
    out = joined.select("order_id", "items_total", "payments_total", diff.alias("difference")).filter(
        F.abs("difference") > F.lit(tolerance).cast("decimal(3,2)")
    )
    ordered = out.orderBy(F.abs("difference").desc(), "order_id")
    return ordered.limit(limit) if limit is not None else ordered


def reconcile_orders_full(items_fact: DataFrame, payments_fact: DataFrame,
                          tolerance: str = "0.01") -> DataFrame:
    """Every order found in either fact whose totals differ by more than `tolerance`."""
    items, pays = order_totals(items_fact, payments_fact)
    zero = F.lit(0).cast("decimal(20,2)")
    joined = items.withColumn("_i", F.lit(True)).join(
        pays.withColumn("_p", F.lit(True)), "order_id", "full"
    )
    it = F.coalesce("items_total", zero)
    pt = F.coalesce("payments_total", zero)
    out = joined.select(
        "order_id",
        it.alias("items_total"),
        pt.alias("payments_total"),
        (it - pt).cast("decimal(21,2)").alias("difference"),
        F.when(F.col("_p").isNull(), "items_only").when(F.col("_i").isNull(), "payments_only")
        .otherwise("mismatch").alias("status"),
    )
    return out.filter(F.abs("difference") > F.lit(tolerance).cast("decimal(3,2)"))


def timestamp_bounds(orders: DataFrame) -> DataFrame:
    """Earliest and latest parsed lifecycle timestamp over every order row (NULLs ignored)."""
    names = [f"_t{i}" for i in range(len(LIFECYCLE_COLUMNS))]
    parsed = orders.select(*[parse_timestamp(c).alias(n) for c, n in zip(LIFECYCLE_COLUMNS, names)])
    extremes = parsed.agg(*[F.min(n).alias(f"{n}_lo") for n in names], *[F.max(n).alias(f"{n}_hi") for n in names])
    return extremes.select(
        F.least(*[f"{n}_lo" for n in names]).alias("true_global_min"),
        F.greatest(*[f"{n}_hi" for n in names]).alias("true_global_max"),
    )


def calendar_summary(calendar: DataFrame) -> DataFrame:
    """Calendar size and first and last day."""
    return calendar.agg(
        F.count(F.lit(1)).alias("total_records"), F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
    )


def unmapped_purchases(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order rows with a non-blank purchase value that maps to no calendar day."""
    return unmapped_dates(orders, calendar).select(F.col("unmapped_purchases").alias("unmapped_orders"))


def item_totals(fact: DataFrame) -> DataFrame:
    """Control totals of the item fact; total_revenue is price without freight."""
    zero = F.lit(0).cast("decimal(20,2)")
    return fact.agg(
        F.count(F.lit(1)).alias("total_fact_rows"),
        F.coalesce(exact_sum("price"), zero).alias("total_revenue"),
        F.coalesce(exact_sum("freight_value"), zero).alias("total_freight"),
    )


def payment_totals(fact: DataFrame) -> DataFrame:
    """Control totals of the payment fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_fact_rows"),
        F.coalesce(exact_sum("payment_value"), F.lit(0).cast("decimal(20,2)")).alias("total_payment_value"),
    )
