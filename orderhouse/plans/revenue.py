"""Revenue analyses: by month, quarter, category, seller, segment and payment type.

Per-entity figures are aggregated on the fact's own key first and joined to
the dimension afterwards, so the join sees one row per entity instead of one
per item, and a seller or product holding a large share of the items is
combined map-side rather than pulled into one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import exact_sum, live, pct, ratio, revenue
from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.plans.base import model, top
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import count_mean, money_mean, pct as sql_pct, with_model


def live_items(wh: Warehouse, excluded=EXCLUDED_STATUSES, categorized: bool = False) -> DataFrame:
    """Live item rows with their revenue as `rev`; with `categorized`, those of known products and their categories."""
    items = wh.categorized_items if categorized else wh.fact_order_items
    return items.filter(live("order_status", excluded)).withColumn("rev", revenue())


def sales_figures(prefix_orders: str = "total_orders", items: str = "total_items") -> list:
    """Distinct orders, rows and exact price, freight and revenue sums."""
    return [
        F.countDistinct("order_id").alias(prefix_orders),
        F.count(F.lit(1)).alias(items),
        exact_sum("price").alias("total_price"),
        exact_sum("freight_value").alias("total_freight"),
        F.sum("rev").alias("total_revenue"),
    ]


def _by_period(wh: Warehouse, keys: tuple[str, ...], excluded) -> DataFrame:
    items = live_items(wh, excluded)
    dated = wh.with_days(
        items, "purchase_date_key", ("year", "quarter", "month", "month_name"), prefix="purchase_"
    )
    grouped = dated.groupBy(*[F.col(f"purchase_{k}").alias(k) for k in keys])
    return grouped.agg(*sales_figures())


def revenue_by_month(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Monthly live revenue: distinct orders, items, price, freight and their total."""
    wh = model(spark, root, warehouse)
    df = _by_period(wh, ("year", "month", "month_name"), excluded)
    return df.orderBy(F.col("year").desc(), F.col("month").desc())


def revenue_by_year(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Yearly live revenue and its change on the calendar year before, in percent.

    The change is NULL after a year without sales or without revenue.
    """
    wh = model(spark, root, warehouse)
    years = _by_period(wh, ("year",), excluded)
    before = years.select((F.col("year") + 1).alias("year"), F.col("total_revenue").alias("_before"))
    change = F.col("total_revenue") - F.col("_before")
    return years.join(before, "year", "left").select(
        *years.columns, ratio(change, "_before", factor=100, den_scale=2).cast("decimal(20,2)").alias("revenue_pct_change")
    ).orderBy(F.col("year").desc())


def revenue_by_quarter(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Quarterly live revenue; an order counts once per quarter."""
    wh = model(spark, root, warehouse)
    df = _by_period(wh, ("year", "quarter"), excluded)
    return df.orderBy(F.col("year").desc(), F.col("quarter").desc())


REVENUE_BY_QUARTER_SQL = with_model("""
SELECT d.year, d.quarter, count(DISTINCT f.order_id) AS total_orders,
  count(*) AS total_items, CAST(sum(f.price) AS DECIMAL(20,2)) AS total_price,
  CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
  CAST(sum(f.rev) AS DECIMAL(21,2)) AS total_revenue
FROM live_items f JOIN dim_date d ON f.purchase_date_key = d.date_key
GROUP BY d.year, d.quarter
ORDER BY d.year DESC, d.quarter DESC
""")


def _with_averages(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_item_price", ratio("total_price", "total_items_sold")).withColumn(
        "avg_order_value", ratio("total_revenue", "total_orders")
    )


CATEGORY_COLUMNS = (
    "product_category_name_english", "product_category_name", "total_orders", "total_items_sold",
    "total_price", "total_freight", "total_revenue", "avg_item_price", "avg_order_value",
)


def revenue_by_category(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Live revenue per product, labelled with its two category names.

    One row per product (the product id itself is not shown), so rows of one
    category may look alike.
    """
    wh = model(spark, root, warehouse)
    per_product = live_items(wh, excluded).groupBy("product_key").agg(
        *sales_figures(items="total_items_sold")
    )
    products = wh.dim_products.select(
        "product_id", "product_category_name_english", "product_category_name"
    )
    joined = per_product.join(products, per_product["product_key"] == products["product_id"])
    return _with_averages(joined).select(*CATEGORY_COLUMNS).orderBy(F.col("total_revenue").desc())


REVENUE_BY_CATEGORY_SQL = with_model(f"""
, g AS (
  SELECT p.product_id, p.product_category_name_english, p.product_category_name,
    count(DISTINCT f.order_id) AS total_orders, count(*) AS total_items_sold,
    CAST(sum(f.price) AS DECIMAL(20,2)) AS total_price,
    CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
    CAST(sum(f.rev) AS DECIMAL(21,2)) AS total_revenue
  FROM live_items f JOIN dim_products p ON f.product_key = p.product_id
  GROUP BY 1, 2, 3
)
SELECT product_category_name_english, product_category_name, total_orders, total_items_sold,
  total_price, total_freight, total_revenue,
  {money_mean('total_price', 'total_items_sold')} AS avg_item_price,
  {money_mean('total_revenue', 'total_orders')} AS avg_order_value
FROM g ORDER BY total_revenue DESC
""")


def revenue_by_category_grouped(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Live revenue truly per category: one row per (English name, raw name)."""
    wh = model(spark, root, warehouse)
    grouped = live_items(wh, excluded, categorized=True).groupBy(
        "product_category_name_english", "product_category_name"
    ).agg(*sales_figures(items="total_items_sold"))
    return _with_averages(grouped).select(*CATEGORY_COLUMNS).orderBy(F.col("total_revenue").desc())


REVENUE_BY_CATEGORY_GROUPED_SQL = with_model(f"""
, g AS (
  SELECT p.product_category_name_english, p.product_category_name,
    count(DISTINCT f.order_id) AS total_orders, count(*) AS total_items_sold,
    CAST(sum(f.price) AS DECIMAL(20,2)) AS total_price,
    CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
    CAST(sum(f.rev) AS DECIMAL(21,2)) AS total_revenue
  FROM live_items f JOIN dim_products p ON f.product_key = p.product_id
  GROUP BY 1, 2
)
SELECT *, {money_mean('total_price', 'total_items_sold')} AS avg_item_price,
  {money_mean('total_revenue', 'total_orders')} AS avg_order_value
FROM g ORDER BY total_revenue DESC
""")


def revenue_by_seller(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int | None = 50, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """The sellers with the most live revenue (top `limit`), with averages."""
    wh = model(spark, root, warehouse)
    per_seller = live_items(wh, excluded).groupBy("seller_key").agg(
        *sales_figures(items="total_items_sold")
    )
    sellers = wh.dim_sellers.select("seller_id", "seller_city", "seller_state")
    joined = per_seller.join(sellers, per_seller["seller_key"] == sellers["seller_id"])
    out = _with_averages(joined).select(
        "seller_id", "seller_city", "seller_state", *CATEGORY_COLUMNS[2:]
    )
    return top(out, limit, F.col("total_revenue").desc(), F.col("seller_id").asc())


REVENUE_BY_SELLER_SQL = with_model(f"""
, g AS (
  SELECT s.seller_id, s.seller_city, s.seller_state,
    count(DISTINCT f.order_id) AS total_orders, count(*) AS total_items_sold,
    CAST(sum(f.price) AS DECIMAL(20,2)) AS total_price,
    CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
    CAST(sum(f.rev) AS DECIMAL(21,2)) AS total_revenue
  FROM live_items f JOIN dim_sellers s ON f.seller_key = s.seller_id
  GROUP BY 1, 2, 3
)
SELECT *, {money_mean('total_price', 'total_items_sold')} AS avg_item_price,
  {money_mean('total_revenue', 'total_orders')} AS avg_order_value
FROM g ORDER BY total_revenue DESC, seller_id LIMIT 50
""")


def order_value_by_segment(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Average order value and spend by customer, by category and by seller, in one result."""
    wh = model(spark, root, warehouse)
    items = live_items(wh, excluded)
    figures = [F.countDistinct("order_id").alias("order_count"), F.sum("rev").alias("total_spend")]

    per_customer = items.groupBy("customer_key").agg(*figures)
    customers = wh.dim_customers.select("customer_id", "customer_city")
    by_customer = per_customer.join(
        customers, per_customer["customer_key"] == customers["customer_id"]
    ).select(
        F.lit("by_customer").alias("segment_type"),
        F.col("customer_id").alias("segment_id"),
        F.col("customer_city").alias("segment_detail"),
        "order_count", "total_spend",
    )

    by_category = live_items(wh, excluded, categorized=True).groupBy(
        "product_category_name_english", "product_category_name"
    ).agg(*figures).select(
        F.lit("by_category").alias("segment_type"),
        F.col("product_category_name_english").alias("segment_id"),
        F.col("product_category_name").alias("segment_detail"),
        "order_count", F.col("total_spend").cast("decimal(21,2)").alias("total_spend"),
    )

    per_seller = items.groupBy("seller_key").agg(*figures)
    sellers = wh.dim_sellers.select("seller_id", "seller_city")
    by_seller = per_seller.join(sellers, per_seller["seller_key"] == sellers["seller_id"]).select(
        F.lit("by_seller").alias("segment_type"),
        F.col("seller_id").alias("segment_id"),
        F.col("seller_city").alias("segment_detail"),
        "order_count", "total_spend",
    )
    out = by_customer.unionByName(by_category).unionByName(by_seller).select(
        "segment_type", "segment_id", "segment_detail", "order_count",
        ratio("total_spend", "order_count").alias("avg_order_value"),
        F.col("total_spend").cast("decimal(21,2)").alias("total_spend"),
    )
    return out.orderBy("segment_type", F.col("avg_order_value").desc())


def payment_methods(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Use and value of each payment type, with its share of all payment rows."""
    wh = model(spark, root, warehouse)
    grouped = wh.fact_order_payments.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_payments"),
        exact_sum("payment_value").alias("total_payment_value"),
        F.sum("payment_installments").alias("_inst_sum"),
        F.count("payment_installments").alias("_inst_n"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        "payment_type", "total_orders", "total_payments", "total_payment_value",
        ratio("total_payment_value", "total_payments").alias("avg_payment_value"),
        ratio("_inst_sum", "_inst_n", num_scale=0).alias("avg_installments"),
        pct("total_payments", F.sum("total_payments").over(everything)).alias("pct_of_total"),
    ).orderBy(F.col("total_payment_value").desc())


PAYMENT_METHODS_SQL = with_model(f"""
, g AS (
  SELECT payment_type, count(DISTINCT order_id) AS total_orders, count(*) AS total_payments,
    CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
    sum(payment_installments) AS inst_sum, count(payment_installments) AS inst_n
  FROM fact_order_payments GROUP BY 1
)
SELECT payment_type, total_orders, total_payments, total_payment_value,
  {money_mean('total_payment_value', 'total_payments')} AS avg_payment_value,
  {count_mean('inst_sum', 'inst_n')} AS avg_installments,
  {sql_pct('total_payments', '(SELECT count(*) FROM fact_order_payments)')} AS pct_of_total
FROM g ORDER BY total_payment_value DESC
""")
