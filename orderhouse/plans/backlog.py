"""How many orders were waiting at each stage on each calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions.measures import EXCLUDED_STATUSES, live
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import with_model

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue_orders")


def daily_order_backlog(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """Open orders per calendar day: awaiting approval, awaiting the carrier, in transit, overdue.

    Every order says once on which day it enters a stage and on which it leaves. Those
    changes are added up per day, at most one row for each day of the calendar, and
    running totals give the orders that are there. No row per order and day is formed.
    """
    wh = model(spark, root, warehouse)
    day = lambda name: F.to_date(f"{name}_ts")
    orders = wh.orders.where(live("order_status", excluded)).select(
        "order_status", day("purchase").alias("bought"), day("approved").alias("approved"), day("carrier_delivered").alias("handed"),
        day("customer_delivered").alias("got"), day("estimated_delivery").alias("promised"),
    ).where("bought is not null and not (order_status = 'delivered' and got is null)")
    # A stage lasts from its first day to the day before its end; without an end it goes on.
    from_day = lambda c: F.when(F.col(c).isNotNull(), F.greatest("bought", c))
    spans = (
        (F.col("bought"), F.least("approved", "handed", "got")),
        (from_day("approved"), F.least("handed", "got")),
        (from_day("handed"), F.col("got")),
        (F.when(F.col("promised").isNotNull(), F.greatest("bought", F.date_add("promised", 1))), F.col("got")),
    )
    changes = F.flatten(F.array(*[
        F.when(start.isNotNull() & (end.isNull() | (start < end)), F.array(
            F.struct(start.alias("full_date"), F.lit(stage).alias("stage"), F.lit(1).alias("change")),
            F.struct(end.alias("full_date"), F.lit(stage).alias("stage"), F.lit(-1).alias("change")),
        )).otherwise(F.array().cast("array<struct<full_date: date, stage: string, change: int>>"))
        for stage, (start, end) in zip(STAGES, spans)
    ]))
    daily = orders.select(F.inline(changes)).where("full_date is not null").groupBy("full_date").agg(
        *[F.sum(F.when(F.col("stage") == stage, F.col("change"))).alias(stage) for stage in STAGES]
    )
    # The calendar has at most 36,525 days, so one window over all of it is small.
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = wh.dim_date.select("full_date").join(daily, "full_date", "left")
    totals = days.select("full_date", *[F.coalesce(F.sum(stage).over(so_far), F.lit(0)).alias(stage) for stage in STAGES])
    return totals.select(
        "full_date", *STAGES[:3], (F.col(STAGES[0]) + F.col(STAGES[1]) + F.col(STAGES[2])).alias("open_orders"), STAGES[3]
    ).orderBy("full_date")


# Counts every order on every day it is open.
DAILY_ORDER_BACKLOG_SQL = with_model("""
, o AS (
  SELECT CAST(purchase_ts AS DATE) AS p, CAST(approved_ts AS DATE) AS a, CAST(carrier_delivered_ts AS DATE) AS c,
    CAST(customer_delivered_ts AS DATE) AS g, CAST(estimated_delivery_ts AS DATE) AS e
  FROM orders_cur WHERE order_status <> 'cancelled' AND purchase_ts IS NOT NULL
    AND NOT (order_status = 'delivered' AND customer_delivered_ts IS NULL)
), per_day AS (
  SELECT full_date,
    count(*) FILTER (WHERE NOT coalesce(c <= full_date, false) AND NOT coalesce(a <= full_date, false)) AS awaiting_approval,
    count(*) FILTER (WHERE NOT coalesce(c <= full_date, false) AND coalesce(a <= full_date, false)) AS awaiting_carrier,
    count(*) FILTER (WHERE coalesce(c <= full_date, false)) AS in_transit,
    count(*) AS open_orders, count(*) FILTER (WHERE e < full_date) AS overdue_orders
  FROM dim_date JOIN o ON p <= full_date AND coalesce(g, DATE '9999-01-01') > full_date GROUP BY 1
)
SELECT d.full_date, coalesce(awaiting_approval, 0) AS awaiting_approval, coalesce(awaiting_carrier, 0) AS awaiting_carrier,
  coalesce(in_transit, 0) AS in_transit, coalesce(open_orders, 0) AS open_orders, coalesce(overdue_orders, 0) AS overdue_orders
FROM dim_date d LEFT JOIN per_day USING (full_date) ORDER BY 1
""")
