"""Delivery analyses: routes between states, distance bands, and who causes delays.

A shipment is one seller's part of an order, a distinct (order_id, seller_key).
Shipments are formed by aggregating the item fact on (order_id, seller_key),
which its order_id partitioning already groups, before any dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import band, parse_date, parse_money, pct, ratio
from orderhouse.operators.facts import distinct_items
from orderhouse.operators.joins import salted_lookup
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import count_mean, money, pct as sql_pct, ts, with_model

EARTH_RADIUS_KM = 6371.0

DISTANCE_BANDS = ((100, "0-100 km"), (500, "100-500 km"), (1000, "500-1000 km"))


def shipments(wh: Warehouse) -> DataFrame:
    """Shipments whose purchase, delivery and estimated days are all in the calendar,
    with delivery days and whether they arrived after the estimate."""
    dated = wh.items_with_dates("purchase", "customer_delivered", "estimated_delivery")
    per = dated.groupBy("order_id", "seller_key", "customer_key").agg(
        F.max(F.datediff("customer_delivered_full_date", "purchase_full_date")).alias("delivery_days"),
        F.max(
            (F.col("customer_delivered_full_date") > F.col("estimated_delivery_full_date")).cast("int")
        ).alias("late"),
    )
    return per


def _with_parties(wh: Warehouse, ships: DataFrame, *extra: str) -> DataFrame:
    sellers = wh.dim_sellers.select(
        "seller_id", "seller_state", *[F.col(c).alias(f"seller_{c}") for c in extra]
    )
    customers = wh.dim_customers.select(
        "customer_id", "customer_state", *[F.col(c).alias(f"customer_{c}") for c in extra]
    )
    with_seller = salted_lookup(ships, sellers, "seller_key", "seller_id", ("order_id",))
    return with_seller.join(customers, with_seller["customer_key"] == customers["customer_id"])


def _delivery_figures():
    return [
        F.count(F.lit(1)).alias("shipments"),
        F.sum("delivery_days").alias("_days"),
        F.sum("late").alias("_late"),
    ]


def route_delivery_performance(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delivery time and late share of shipments per seller state to customer state route."""
    wh = model(spark, root, warehouse)
    routed = _with_parties(wh, shipments(wh))
    grouped = routed.groupBy("seller_state", "customer_state").agg(*_delivery_figures())
    return grouped.select(
        "seller_state", "customer_state", "shipments",
        ratio("_days", "shipments", num_scale=0).alias("avg_delivery_days"),
        pct("_late", "shipments").alias("late_pct"),
    ).orderBy(F.col("shipments").desc(), "seller_state", "customer_state")


SHIPMENTS_SQL = """
, ships AS (
  SELECT f.order_id, f.seller_key, f.customer_key, max(a.full_date - p.full_date) AS days,
    max(CASE WHEN a.full_date > e.full_date THEN 1 ELSE 0 END) AS late
  FROM fact_order_items f JOIN dim_date p ON f.purchase_date_key = p.date_key
  JOIN dim_date a ON f.customer_delivered_date_key = a.date_key
  JOIN dim_date e ON f.estimated_delivery_date_key = e.date_key
  GROUP BY 1, 2, 3
)"""

ROUTE_DELIVERY_PERFORMANCE_SQL = with_model(SHIPMENTS_SQL + f"""
, g AS (
  SELECT s.seller_state, c.customer_state, count(*) AS shipments, sum(days) AS days, sum(late) AS late
  FROM ships JOIN dim_sellers s ON ships.seller_key = s.seller_id
  JOIN dim_customers c ON ships.customer_key = c.customer_id GROUP BY 1, 2
)
SELECT seller_state, customer_state, shipments, {count_mean('days', 'shipments')} AS avg_delivery_days,
  {sql_pct('late', 'shipments')} AS late_pct
FROM g ORDER BY shipments DESC, seller_state NULLS FIRST, customer_state NULLS FIRST
""")


def great_circle_km(lat1, lng1, lat2, lng2):
    """Haversine distance in km on a sphere of radius 6371 km (degrees in)."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def delivery_distance_bands(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delivery time and late share of shipments banded by seller-to-customer distance."""
    wh = model(spark, root, warehouse)
    routed = _with_parties(wh, shipments(wh), "latitude", "longitude")
    located = routed.filter(
        F.col("seller_latitude").isNotNull() & F.col("seller_longitude").isNotNull()
        & F.col("customer_latitude").isNotNull() & F.col("customer_longitude").isNotNull()
    ).withColumn(
        "distance_km",
        great_circle_km(
            F.col("seller_latitude"), F.col("seller_longitude"),
            F.col("customer_latitude"), F.col("customer_longitude"),
        ),
    )
    grouped = located.groupBy(band("distance_km", DISTANCE_BANDS, "1000+ km").alias("distance_band")).agg(
        *_delivery_figures(), F.avg("distance_km").alias("avg_distance_km")
    )
    return grouped.select(
        "distance_band", "shipments", "avg_distance_km",
        ratio("_days", "shipments", num_scale=0).alias("avg_delivery_days"),
        pct("_late", "shipments").alias("late_pct"),
    ).orderBy("distance_band")


DELIVERY_DISTANCE_BANDS_SQL = with_model(SHIPMENTS_SQL + f"""
, loc AS (
  SELECT ships.*, 2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(CAST(c.latitude AS DOUBLE)) - radians(CAST(s.latitude AS DOUBLE))) / 2), 2)
      + cos(radians(CAST(s.latitude AS DOUBLE))) * cos(radians(CAST(c.latitude AS DOUBLE)))
      * pow(sin((radians(CAST(c.longitude AS DOUBLE)) - radians(CAST(s.longitude AS DOUBLE))) / 2), 2)))) AS km
  FROM ships JOIN dim_sellers s ON ships.seller_key = s.seller_id
  JOIN dim_customers c ON ships.customer_key = c.customer_id
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
), g AS (
  SELECT CASE WHEN km < 100 THEN '0-100 km' WHEN km < 500 THEN '100-500 km' WHEN km < 1000 THEN '500-1000 km'
    ELSE '1000+ km' END AS distance_band, count(*) AS shipments, avg(km) AS avg_distance_km,
    sum(days) AS days, sum(late) AS late
  FROM loc GROUP BY 1
)
SELECT distance_band, shipments, avg_distance_km, {count_mean('days', 'shipments')} AS avg_delivery_days,
  {sql_pct('late', 'shipments')} AS late_pct
FROM g ORDER BY distance_band
""")


def late_delivery_causes(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Per seller, how many late items had been on time with the shipping limit kept.

    An item's overrun is the days from its limit to its handover to the carrier. The
    seller caused the delay if the overrun explains all days late, shared in it if it
    explains some, and had no part in it without an overrun. Items without a limit or
    a handover day stay unknown.
    """
    wh = model(spark, root, warehouse)
    items = distinct_items(wh.export("src_order_items")).filter(
        parse_money("price").isNotNull() & parse_money("freight_value").isNotNull()
    ).select("order_id", F.col("seller_id").alias("seller_key"), parse_date("shipping_limit_date").alias("_limit"))
    late = wh.orders.select(
        "order_id", F.to_date("carrier_delivered_ts").alias("_handover"),
        F.datediff(F.to_date("customer_delivered_ts"), F.to_date("estimated_delivery_ts")).alias("_late"),
    ).filter("_late > 0")
    overrun = F.datediff("_handover", "_limit")
    counted = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return items.join(late, "order_id").groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("late_items"),
        counted((overrun > 0) & (overrun >= F.col("_late")), "seller_items"),
        counted((overrun > 0) & (overrun < F.col("_late")), "shared_items"),
        counted(overrun <= 0, "other_items"),
        counted(overrun.isNull(), "unknown_items"),
    )


LATE_DELIVERY_CAUSES_SQL = with_model(f"""
, limits AS (
  SELECT DISTINCT ON (order_id, order_item_id) order_id, seller_id AS seller_key, CAST({ts('shipping_limit_date')} AS DATE) AS until
  FROM src_order_items WHERE {money('price')} IS NOT NULL AND {money('freight_value')} IS NOT NULL
), late AS (
  SELECT seller_key, CAST(carrier_delivered_ts AS DATE) - until AS overrun,
    CAST(customer_delivered_ts AS DATE) - CAST(estimated_delivery_ts AS DATE) AS days
  FROM limits JOIN orders_cur USING (order_id)
)
SELECT seller_key, count(*) AS late_items,
  count(*) FILTER (WHERE overrun > 0 AND overrun >= days) AS seller_items,
  count(*) FILTER (WHERE overrun > 0 AND overrun < days) AS shared_items,
  count(*) FILTER (WHERE overrun <= 0) AS other_items,
  count(*) FILTER (WHERE overrun IS NULL) AS unknown_items
FROM late WHERE days > 0 GROUP BY 1
""")
