"""Market-basket analyses: frequent category sets and co-purchased product pairs.

Category sets of any size are mined with Spark ML's parallel FP-growth; there are
few categories. Product pairs are counted directly, because products are many.
Thresholds are exact: a set is kept when at least the given number of baskets
contain all of it.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import live
from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import with_model


def frequent_sets(baskets: DataFrame, min_baskets: int, total: int) -> DataFrame:
    """Itemsets (column `items`) contained in at least `min_baskets` of `total` baskets.

    Columns: items (sorted array), size, baskets.
    """
    # FP-growth keeps sets with count >= ceil(minSupport * total); half a basket
    # below the wanted count makes that ceiling exactly min_baskets.
    support = (min_baskets - 0.5) / total
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0)
    found = fp.fit(baskets.select("items")).freqItemsets
    return found.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
    )


def category_baskets(wh: Warehouse, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """One basket per live order with product rows: its distinct English categories."""
    items = wh.fact_order_items.filter(live("order_status", excluded))
    products = wh.dim_products.select("product_id", "product_category_name_english")
    labelled = items.join(products, items["product_key"] == products["product_id"])
    return labelled.groupBy("order_id").agg(
        F.collect_set("product_category_name_english").alias("items")
    )


def frequent_category_sets(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    min_support: int | None = None, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Every set of two or more categories bought together in at least `min_support`
    live baskets (default: 0.05% of baskets, at least 2)."""
    wh = model(spark, root, warehouse)
    baskets = category_baskets(wh, excluded)
    total = baskets.count()
    if total == 0:
        return spark.createDataFrame(
            [], "category_set array<string>, set_size int, baskets long, support double"
        )
    threshold = min_support if min_support is not None else max(2, math.ceil(0.0005 * total))
    sets = frequent_sets(baskets, threshold, total)
    return sets.filter(F.col("size") >= 2).select(
        F.col("items").alias("category_set"),
        F.col("size").cast("int").alias("set_size"),
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
    ).orderBy(F.col("baskets").desc(), "category_set")


def product_copurchase_pairs(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    min_orders: int = 2, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Pairs of different products bought together in at least `min_orders` live orders.

    Products in fewer orders than that can't be in such a pair and go first. Pairs
    are formed inside each order, whose size is bounded by what one buyer orders,
    and counted with partial sums.
    """
    wh = model(spark, root, warehouse)
    bought = (
        wh.fact_order_items.filter(live("order_status", excluded) & F.col("product_key").isNotNull())
        .select("order_id", F.col("product_key").alias("product")).distinct()
    )
    orders = bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    baskets = bought.join(orders.select("product"), "product", "left_semi").groupBy("order_id").agg(
        F.array_sort(F.collect_list("product")).alias("items")
    ).filter(F.size("items") > 1)
    # Each product with those after it in the order's sorted list.
    first = baskets.select("items", F.posexplode("items").alias("place", "product_a"))
    pairs = first.select(
        "product_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("product_b")
    ).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).filter(
        F.col("orders_together") >= min_orders
    )
    a = orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )


# Plain-SQL statement of the pair counts (DuckDB), for tests: a self-join of
# order-product rows, practical only on small data.
PRODUCT_COPURCHASE_PAIRS_SQL = with_model("""
, op AS (SELECT DISTINCT order_id, product_key FROM live_items),
cnt AS (SELECT product_key, count(*) AS n FROM op GROUP BY 1)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together,
  ca.n AS orders_a, cb.n AS orders_b
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_key < b.product_key
JOIN cnt ca ON ca.product_key = a.product_key JOIN cnt cb ON cb.product_key = b.product_key
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
""")
