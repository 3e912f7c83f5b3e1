"""Seasonality analyses: weekday, month and quarter patterns, weekend share and
month-over-month trend breaks.

All three work on one row per live order with its purchase day's attributes;
an order has one purchase day, so orders are counted as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import pct, ratio
from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.plans.base import model
from orderhouse.plans.customers import order_rows
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import money_mean, pct as sql_pct, with_model


def _dated(wh: Warehouse, how: str = "inner", excluded=EXCLUDED_STATUSES) -> DataFrame:
    orders = order_rows(wh, excluded=excluded)
    return wh.with_days(
        orders, "purchase_date_key",
        ("year", "quarter", "month", "month_name", "day_of_week", "day_name"), how=how,
    )


def _figures():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("rev").cast("decimal(21,2)").alias("revenue"),
    ]


def seasonality(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Live orders, items and revenue by weekday, by month (years pooled) and by quarter."""
    wh = model(spark, root, warehouse)
    dated = _dated(wh, excluded=excluded)
    by_day = dated.groupBy("day_name").agg(*_figures()).select(
        F.lit("by_day_of_week").alias("period_type"), F.col("day_name").alias("period_label"),
        F.lit(None).cast("int").alias("period_number"), "orders", "items", "revenue",
    )
    by_month = dated.groupBy("month", "month_name").agg(*_figures()).select(
        F.lit("by_month").alias("period_type"), F.col("month_name").alias("period_label"),
        F.col("month").cast("int").alias("period_number"), "orders", "items", "revenue",
    )
    by_quarter = dated.groupBy("year", "quarter").agg(*_figures()).select(
        F.lit("by_quarter").alias("period_type"),
        F.concat(F.lit("Q"), F.col("quarter"), F.lit(" "), F.col("year")).alias("period_label"),
        F.col("quarter").cast("int").alias("period_number"), "orders", "items", "revenue",
    )
    out = by_day.unionByName(by_month).unionByName(by_quarter)
    return out.withColumn("avg_order_value", ratio("revenue", "items")).orderBy("period_type")


def weekend_vs_weekday(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Live orders, items and revenue per weekday, tagged weekend or weekday, with share
    of all live orders (orders without a purchase day included in the total)."""
    wh = model(spark, root, warehouse)
    dated = _dated(wh, how="left", excluded=excluded)
    grouped = dated.groupBy("day_of_week", "day_name").agg(*_figures())
    all_orders = F.sum("orders").over(Window.partitionBy())
    with_total = grouped.withColumn("_all", all_orders).filter(F.col("day_of_week").isNotNull())
    return with_total.select(
        F.when(F.col("day_of_week").isin(1, 7), "Weekend").otherwise("Weekday").alias("day_type"),
        "day_name", "orders", "items", "revenue",
        ratio("revenue", "items").alias("avg_order_value"),
        pct("orders", "_all").alias("pct_of_total_orders"),
        "day_of_week",
    ).orderBy("day_of_week").drop("day_of_week")


def trend_breaks(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    threshold_pct: int = 20, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Month-over-month change in live revenue and orders, flagging shifts above
    `threshold_pct` percent. Each month is compared with the previous month that
    has sales; gaps are not filled."""
    wh = model(spark, root, warehouse)
    orders = _dated(wh, excluded=excluded)
    monthly = orders.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_key").alias("unique_customers"),
        F.sum("rev").cast("decimal(21,2)").alias("revenue"),
    )
    # The window runs over one row per month (bounded by the calendar), not over orders.
    months = Window.orderBy("year", "month")
    prev_rev = F.lag("revenue").over(months)
    prev_orders = F.lag("orders").over(months)
    with_prev = monthly.select("*", prev_rev.alias("_pr"), prev_orders.alias("_po"),
                               F.row_number().over(months).alias("_i"))
    rev_change = F.col("revenue") - F.col("_pr")
    order_change = F.col("orders") - F.col("_po")
    # Changes above threshold_pct percent, tested on exact values: 100|d| > t|p|.
    big_rev = (F.col("_pr") != 0) & (F.abs(rev_change) * 100 > F.abs(F.col("_pr")) * threshold_pct)
    big_orders = (F.col("_po") != 0) & (F.abs(order_change) * 100 > F.abs(F.col("_po")) * threshold_pct)
    return with_prev.filter(F.col("_i") > 1).select(
        "year", "month", "month_name", "orders", "unique_customers", "revenue",
        ratio("revenue", "orders").alias("avg_order_value"),
        ratio(rev_change, "_pr", factor=100, den_scale=2).alias("revenue_pct_change"),
        ratio(order_change, "_po", factor=100, num_scale=0).alias("order_volume_pct_change"),
        F.when(big_rev, "Significant Shift").when(big_orders, "Volume Shift").otherwise("Normal").alias(
            "trend_status"
        ),
    ).orderBy(F.col("year").desc(), F.col("month").desc())


TREND_BREAKS_SQL = with_model(f"""
, m AS (
  SELECT d.year, d.month, d.month_name, count(DISTINCT f.order_id) AS orders,
    count(DISTINCT f.customer_key) AS unique_customers, CAST(sum(f.rev) AS DECIMAL(21,2)) AS revenue
  FROM live_items f JOIN dim_date d ON f.purchase_date_key = d.date_key GROUP BY 1, 2, 3
), w AS (
  SELECT *, lag(revenue) OVER (ORDER BY year, month) AS pr, lag(orders) OVER (ORDER BY year, month) AS po,
    row_number() OVER (ORDER BY year, month) AS i
  FROM m
)
SELECT year, month, month_name, orders, unique_customers, revenue,
  {money_mean('revenue', 'orders')} AS avg_order_value,
  {'(CASE WHEN pr <> 0 THEN ' + "CAST(sign(CAST((revenue - pr) * 100 AS HUGEINT) * 10000) * sign(pr) * ((2 * abs(CAST((revenue - pr) * 100 AS HUGEINT) * 10000) + abs(CAST(pr * 100 AS HUGEINT))) // (2 * abs(CAST(pr * 100 AS HUGEINT)))) AS DECIMAL(28,0)) * 0.01 END)"} AS revenue_pct_change,
  {'(CASE WHEN po <> 0 THEN ' + "CAST(sign(CAST(orders - po AS HUGEINT)) * ((2 * abs(CAST(orders - po AS HUGEINT)) * 10000 + po) // (2 * po)) AS DECIMAL(28,0)) * 0.01 END)"} AS order_volume_pct_change,
  CASE WHEN pr <> 0 AND abs(revenue - pr) * 100 > abs(pr) * 20 THEN 'Significant Shift'
    WHEN po <> 0 AND abs(orders - po) * 100 > abs(po) * 20 THEN 'Volume Shift' ELSE 'Normal' END AS trend_status
FROM w WHERE i > 1 ORDER BY year DESC, month DESC
""")
