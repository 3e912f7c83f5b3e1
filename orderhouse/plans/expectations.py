"""Expected purchases of known buyers over a coming period.

Buyers differ in how often they buy, and one purchase says little about one
buyer. So each buyer's own rate is drawn towards that of all buyers, the more
the shorter the own record. How far, and how the season counts, is learned from
the same days of an earlier year.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.operators import storage
from orderhouse.plans.base import model
from orderhouse.plans.customers import dated_orders
from orderhouse.plans.model import Warehouse


def purchase_days(wh: Warehouse, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """The distinct days on which each person bought: (customer_unique_id, day)."""
    orders = dated_orders(wh, excluded=excluded)
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    return orders.join(people, orders["customer_key"] == people["customer_id"]).select(
        "customer_unique_id", F.col("full_date").alias("day")).distinct()


def fitted_rate(records: DataFrame) -> tuple[float, float, float] | None:
    """(own, age, scale) for which scale * (own + repeat_days) / (age + age_days) fits `bought` best.

    `records` has repeat_days, age_days and bought, one row per buyer. Purchases count
    as Poisson. Their likelihood needs only sums per repeat_days and per age_days, so
    no more rows than a calendar has days leave the executors for either. None without
    buyers.
    """
    sums = records.groupingSets([["repeat_days"], ["age_days"]], "repeat_days", "age_days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("repeat_days").alias("repeats"), F.sum("bought").alias("bought"),
        F.grouping("age_days").alias("by_repeats"),
    ).select("by_repeats", F.coalesce("repeat_days", "age_days"), "n", "repeats", "bought").collect()
    if not sums:
        return None
    column = lambda by_repeats, i: np.array([r[i] or 0 for r in sums if r[0] == by_repeats], dtype=float)
    repeats, bought_by_repeats = column(1, 1), column(1, 4)
    ages, buyers, repeats_by_age, bought_by_age = (column(0, i) for i in (1, 2, 3, 4))
    total = bought_by_age.sum()

    def expected(own: float, age: float) -> float:
        return float(((own * buyers + repeats_by_age) / (age + ages)).sum())

    def likelihood(at: tuple[float, float]) -> float:
        own, age = np.exp(at)
        return float(bought_by_repeats @ np.log(own + repeats) - bought_by_age @ np.log(age + ages) - total * np.log(expected(own, age)))

    best, step = (-2.0, 5.0), 0.5
    steps = [(i, j) for i in range(-10, 11) for j in range(-10, 11)]
    while step > 1e-4:
        best = max(((float(np.clip(best[0] + i * step, -12, 6)), float(np.clip(best[1] + j * step, 0, 10))) for i, j in steps), key=likelihood)
        step /= 4
    own, age = map(float, np.exp(best))
    return own, age, float(total / expected(own, age))


def expected_future_purchases(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None,
    cutoff: str | dt.date = "2019-07-01", horizon: int = 184, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """How many days each buyer before `cutoff` will buy on in the `horizon` days from then.

    Only purchases before `cutoff` count. Without any buyer a year or more earlier
    there is nothing to learn from, and each buyer's own rate continues.
    """
    start = dt.date.fromisoformat(str(cutoff))
    earlier = start - dt.timedelta(days=365 * -(-horizon // 365))
    day = F.col("day")
    known = day < F.lit(earlier)
    window = (day >= F.lit(earlier)) & (day < F.lit(earlier + dt.timedelta(days=horizon)))
    records = storage.set_down(purchase_days(model(spark, root, warehouse), excluded).filter(day < F.lit(start)).groupBy("customer_unique_id").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("repeat_days"),
        F.datediff(F.max(day), F.min(day)).alias("recency_days"),
        F.datediff(F.lit(start), F.min(day)).alias("age_days"),
        (F.count(F.when(known, 1)) - 1).alias("repeat_days_then"),
        F.count(F.when(window, 1)).alias("bought_then"),
    ), "purchase-records")
    then = records.filter("repeat_days_then >= 0").select(
        F.col("repeat_days_then").alias("repeat_days"), (F.col("age_days") - (start - earlier).days).alias("age_days"), F.col("bought_then").alias("bought"))
    own, age, scale = fitted_rate(then) or (0.0, 0.0, float(horizon))
    return records.select(
        "customer_unique_id", "repeat_days", "recency_days", "age_days",
        (F.lit(scale) * (F.lit(own) + F.col("repeat_days")) / (F.lit(age) + F.col("age_days"))).alias("expected_purchases"),
    )
