"""Product analyses: ranking, monthly category trends, attributes of best sellers,
seller share of each category.

Per-product figures are combined on product_key before the product dimension
is joined, so the join sees one row per product however many items it sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import exact_sum, pct, ratio
from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.operators.ranking import global_position
from orderhouse.plans.base import model, top
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import money_mean, money_pct, with_model
from orderhouse.plans.revenue import live_items, sales_figures


def sold_products(wh: Warehouse, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Live sales figures of every product that sold and is in the product dimension."""
    per_product = live_items(wh, excluded).groupBy("product_key").agg(
        *sales_figures(items="units_sold")
    )
    products = wh.dim_products.select("product_id", "product_category_name_english")
    joined = per_product.join(products, per_product["product_key"] == products["product_id"])
    return joined.select(
        "product_key", "product_category_name_english", "total_orders", "units_sold",
        "total_price", "total_freight", "total_revenue",
        ratio("total_price", "units_sold").alias("avg_price"),
    )


def best_first() -> tuple:
    return F.desc("total_revenue"), F.asc("product_key")


def product_ranking(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int | None = 50, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """The products with the most live revenue (top `limit`, or all), ranked 1, 2, ..."""
    sold = sold_products(model(spark, root, warehouse), excluded)
    if limit is None:
        ranked = global_position(sold, *best_first(), name="revenue_rank").drop("revenue_rank_total")
        return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int")).orderBy("revenue_rank")
    # The window runs over the `limit` rows kept, never over the fact.
    return top(sold, limit, *best_first()).withColumn(
        "revenue_rank", F.row_number().over(Window.orderBy(*best_first()))
    ).orderBy("revenue_rank")


def bottom_products(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int = 50, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """The sold products with the least live revenue, weakest first, ranked as in product_ranking.

    Only the `limit` weakest are sorted out; their ranks count down from the number of
    products sold.
    """
    sold = sold_products(model(spark, root, warehouse), excluded)
    worst_first = (F.asc("total_revenue"), F.desc("product_key"))
    total = sold.agg(F.count(F.lit(1)).alias("_sold"))
    weakest = top(sold, limit, *worst_first).withColumn("_place", F.row_number().over(Window.orderBy(*worst_first)))
    # One row meets at most `limit` rows.
    return weakest.crossJoin(F.broadcast(total)).withColumn(
        "revenue_rank", (F.col("_sold") - F.col("_place") + 1).cast("int")
    ).drop("_place", "_sold").orderBy(F.desc("revenue_rank"))


BOTTOM_PRODUCTS_SQL = with_model(f"""
, g AS (
  SELECT f.product_key, p.product_category_name_english, count(DISTINCT f.order_id) AS total_orders, count(*) AS units_sold,
    CAST(sum(f.price) AS DECIMAL(20,2)) AS total_price, CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
    CAST(sum(f.rev) AS DECIMAL(21,2)) AS total_revenue
  FROM live_items f JOIN dim_products p ON f.product_key = p.product_id GROUP BY 1, 2
)
SELECT *, {money_mean('total_price', 'units_sold')} AS avg_price,
  CAST(row_number() OVER (ORDER BY total_revenue DESC, product_key) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank DESC LIMIT 50
""")


def category_trends(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Monthly orders, units, revenue and mean price of live items per English category."""
    wh = model(spark, root, warehouse)
    items = live_items(wh, excluded, categorized=True)
    dated = wh.with_days(items, "purchase_date_key", ("year", "month", "month_name"))
    grouped = dated.groupBy("year", "month", "month_name", "product_category_name_english").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("rev").cast("decimal(21,2)").alias("revenue"),
        exact_sum("price").alias("_price"),
    )
    return grouped.select(
        "year", "month", "month_name", "product_category_name_english", "orders", "units_sold",
        "revenue", ratio("_price", "units_sold").alias("avg_price"),
    ).orderBy("year", "month", F.col("revenue").desc())


def product_attributes(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    min_units: int = 5, limit: int | None = 50, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Physical attributes of the best-selling products with more than `min_units` live units."""
    wh = model(spark, root, warehouse)
    per_product = live_items(wh, excluded).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("units_sold"),
        exact_sum("price").alias("_price"),
        F.sum("rev").cast("decimal(21,2)").alias("total_revenue"),
    ).filter(F.col("units_sold") > min_units)
    products = wh.dim_products
    joined = per_product.join(products, per_product["product_key"] == products["product_id"])
    out = joined.select(
        "product_id", "product_category_name_english", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty", "units_sold",
        ratio("_price", "units_sold").alias("avg_price"), "total_revenue",
    )
    return top(out, limit, F.col("units_sold").desc(), F.col("product_id").asc())


def seller_category_share(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    limit: int | None = 100, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Each seller's live revenue per category and its share of the category (top `limit`).

    Category totals are an aggregate with one row per category, joined back
    to the (seller, category) rows, so no window holds a whole category.
    """
    wh = model(spark, root, warehouse)
    pairs = live_items(wh, excluded, categorized=True).groupBy("seller_key", "product_category_name_english").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("rev").cast("decimal(21,2)").alias("revenue"),
        exact_sum("price").alias("_price"),
    )
    totals = pairs.groupBy("product_category_name_english").agg(
        F.sum("revenue").alias("_category_revenue")
    )
    shared = pairs.join(totals, "product_category_name_english")
    sellers = wh.dim_sellers.select("seller_id", "seller_city", "seller_state")
    joined = shared.join(sellers, shared["seller_key"] == sellers["seller_id"])
    out = joined.select(
        "seller_id", "seller_city", "seller_state", "product_category_name_english", "orders",
        "units_sold", "revenue", ratio("_price", "units_sold").alias("avg_price"),
        pct("revenue", "_category_revenue", scale=2).alias("pct_category_market_share"),
    )
    return top(
        out, limit, F.col("revenue").desc(), F.col("seller_id").asc(),
        F.col("product_category_name_english").asc(),
    )


SELLER_CATEGORY_SHARE_SQL = with_model(f"""
, pairs AS (
  SELECT f.seller_key, p.product_category_name_english, count(DISTINCT f.order_id) AS orders,
    count(*) AS units_sold, CAST(sum(f.rev) AS DECIMAL(21,2)) AS revenue, sum(f.price) AS price
  FROM live_items f JOIN dim_products p ON f.product_key = p.product_id GROUP BY 1, 2
), tot AS (
  SELECT product_category_name_english, sum(revenue) AS cat_rev FROM pairs GROUP BY 1
)
SELECT s.seller_id, s.seller_city, s.seller_state, pairs.product_category_name_english, orders,
  units_sold, revenue, {money_mean('price', 'units_sold')} AS avg_price,
  {money_pct('revenue', 'cat_rev')} AS pct_category_market_share
FROM pairs JOIN tot USING (product_category_name_english)
JOIN dim_sellers s ON pairs.seller_key = s.seller_id
ORDER BY revenue DESC, s.seller_id, pairs.product_category_name_english LIMIT 100
""")
