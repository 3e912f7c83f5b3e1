"""Publish the answers to the standing business questions as one set of tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.constraints import _union
from orderhouse.operators.storage import TableStore, run_folder
from orderhouse.plans import customers, fulfilment, payments, products, revenue, seasonality, sellers
from orderhouse.plans.model import StoredWarehouse, Warehouse
from orderhouse.plans.warehouse import build_warehouse

# The questions by number, from 1.
QUESTIONS = (
    revenue.revenue_by_month, revenue.revenue_by_category, revenue.revenue_by_seller, revenue.order_value_by_segment,
    revenue.payment_methods, customers.customer_acquisition, customers.repeat_purchase_segments, customers.customer_geography,
    customers.customer_lifetime_value, customers.customer_churn, fulfilment.order_status_mix, fulfilment.delivery_vs_estimate,
    fulfilment.on_time_rate, fulfilment.fulfillment_cycle, fulfilment.shipping_delays, products.product_ranking,
    products.category_trends, products.product_attributes, products.seller_category_share, sellers.seller_geography,
    sellers.seller_reliability, sellers.seller_scaling, sellers.freight_ratio, payments.payment_value_bands,
    payments.multi_payment_orders, payments.payment_risk, payments.installments, seasonality.seasonality,
    seasonality.weekend_vs_weekday, seasonality.trend_breaks,
)


def publish_business_answers(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, build: str | None = None,
    out_dir: str | None = None, as_of: dt.date | str | None = None,
) -> DataFrame:
    """Answer the thirty questions from a stored build, each as a table under its job's name.

    `build` is the folder of a finished warehouse build; without one, the exports in
    `root` are built first. All answers appear in `out_dir` in one step and replace
    earlier ones, so a reader never sees answers of two runs together; read them with
    `TableStore(spark, out_dir).read(name)`. `as_of` is the day customer churn is told
    for, today by default. Returns one row per question with the rows stored.
    """
    if build is None:
        build = run_folder(spark, "warehouse")
        build_warehouse(spark, root, warehouse=warehouse, out_dir=build)
    stored = StoredWarehouse.open(spark, build)
    store = TableStore(spark, out_dir or run_folder(spark, "answers"))
    staged = []
    with stored.dealt_by_order() as dealt:
        for job in QUESTIONS:
            answer = partial(job, as_of=as_of) if job is customers.customer_churn and as_of else job
            # Answers are short lists; one file keeps their order.
            staged.append(store.stage(answer(spark, None, warehouse=dealt).coalesce(1), job.__name__))
    store.publish(*staged)
    return _union([
        store.read(table).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(number).alias("question"), F.lit(table.name).alias("table_name"), "row_count")
        for number, table in enumerate(staged, 1)
    ])
