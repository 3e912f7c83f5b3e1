"""Dimension builds: products, zip geolocation, customers, sellers and the calendar.

Each build is a pure DataFrame-to-DataFrame function over the all-string exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from orderhouse.functions import clean, date_key, parse_coordinate, parse_date, parse_whole, ratio
from orderhouse.functions.columns import LATITUDE, LONGITUDE
from orderhouse.operators.orders import LIFECYCLE_COLUMNS

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July", "August", "September",
    "October", "November", "December",
)

# English day names in day-of-week order, Sunday (1) first.
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Raw product measure columns and their model names.
PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)

UNKNOWN_CATEGORY = "unknown"


def typed_products(products: DataFrame) -> DataFrame:
    """One row per product_id with its category and typed measures."""
    return products.dropDuplicates(["product_id"]).select(
        "product_id",
        clean("product_category_name").alias("product_category_name"),
        *[parse_whole(raw, non_negative=True).alias(name) for raw, name in PRODUCT_MEASURES],
    )


def named_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Typed products with an English category name: the translation's, else the raw name, else 'unknown'.

    The translation list is small and does not grow with the data, so it is
    broadcast; a name given twice counts once.
    """
    names = translation.select(
        F.col("product_category_name").alias("_raw_name"), "product_category_name_english"
    ).dropDuplicates(["_raw_name"])
    joined = products.join(
        F.broadcast(names), products["product_category_name"] == names["_raw_name"], "left"
    )
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(
            "product_category_name_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)
        ).alias("product_category_name_english"),
        *[name for _, name in PRODUCT_MEASURES],
    )


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product_id with typed measures and an English category name."""
    return named_products(typed_products(products), translation)


def geolocation_partials(geolocation: DataFrame) -> DataFrame:
    """Per trimmed zip prefix: sums and counts of the 8-place coordinates and the
    greatest trimmed city and state. Partials of disjoint row sets merge by
    adding sums and counts and taking maxima."""
    lat = parse_coordinate("geolocation_lat")
    lng = parse_coordinate("geolocation_lng")
    return geolocation.groupBy(
        clean("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix")
    ).agg(
        F.sum(lat).alias("lat_sum"),
        F.count(lat).alias("lat_n"),
        F.sum(lng).alias("lng_sum"),
        F.count(lng).alias("lng_n"),
        F.max(clean("geolocation_city")).alias("geolocation_city"),
        F.max(clean("geolocation_state")).alias("geolocation_state"),
    )


def merge_geolocation_partials(partials: DataFrame) -> DataFrame:
    """Combine partials of several row sets into one partial per zip prefix."""
    return partials.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("lat_sum").alias("lat_sum"), F.sum("lat_n").alias("lat_n"),
        F.sum("lng_sum").alias("lng_sum"), F.sum("lng_n").alias("lng_n"),
        F.max("geolocation_city").alias("geolocation_city"),
        F.max("geolocation_state").alias("geolocation_state"),
    )


def finish_geolocation(partials: DataFrame) -> DataFrame:
    """Mean coordinates, rounded to 8 places, from one partial per zip prefix."""
    return partials.select(
        "geolocation_zip_code_prefix",
        ratio("lat_sum", "lat_n", digits=8, num_scale=8).try_cast(LATITUDE).alias("geolocation_lat"),
        ratio("lng_sum", "lng_n", digits=8, num_scale=8).try_cast(LONGITUDE).alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per trimmed zip prefix with mean coordinates and the greatest city and state.

    Each coordinate is rounded to 8 places before averaging; the mean is rounded
    to 8 places again. All aggregates combine map-side, so a zip holding a large
    share of the rows costs no more than any other.
    """
    return finish_geolocation(geolocation_partials(geolocation))


def with_coordinates(party: DataFrame, zip_column: str, geo: DataFrame) -> DataFrame:
    """Customers or sellers with the coordinates of their exact zip prefix."""
    coords = geo.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
    )
    return (
        party.join(coords, party[zip_column] == coords["_zip"], "left")
        .drop("_zip")
    )


CUSTOMER_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
)
SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def trimmed(party: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The given columns without surrounding white space; blank values are NULL."""
    return party.select(*[clean(c).alias(c) for c in columns])


def dim_customers(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Every customer, trimmed, with the coordinates of its exact zip prefix."""
    return with_coordinates(trimmed(customers, CUSTOMER_COLUMNS), "customer_zip_code_prefix", geo)


def dim_sellers(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Every seller, trimmed, with the coordinates of its exact zip prefix."""
    return with_coordinates(trimmed(sellers, SELLER_COLUMNS), "seller_zip_code_prefix", geo)


def calendar_bounds(orders: DataFrame) -> DataFrame:
    """Earliest and latest lifecycle day over every order row (one row: lo, hi).

    One scan of the five columns; blank and unparseable values are ignored.
    """
    names = [f"_d{i}" for i in range(len(LIFECYCLE_COLUMNS))]
    days = orders.select(*[parse_date(c).alias(n) for c, n in zip(LIFECYCLE_COLUMNS, names)])
    # Each column is parsed once; the per-column extremes combine afterwards.
    extremes = days.agg(*[F.min(n).alias(f"{n}_lo") for n in names], *[F.max(n).alias(f"{n}_hi") for n in names])
    return extremes.select(
        F.least(*[f"{n}_lo" for n in names]).alias("lo"),
        F.greatest(*[f"{n}_hi" for n in names]).alias("hi"),
    )


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def explicit_bounds(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """A bounds row from given first and last days."""
    return spark.createDataFrame([(_as_date(start), _as_date(end))], "lo date, hi date")


def day_attributes(day) -> dict:
    """Calendar attributes of a date column, typed as in the calendar table."""
    month = F.month(day)
    dow = F.dayofweek(day)
    return {
        "date_key": date_key(day),
        "full_date": day,
        "year": F.year(day),
        "quarter": F.quarter(day).cast("tinyint"),
        "month": month.cast("tinyint"),
        "month_name": F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month),
        "day_of_month": F.dayofmonth(day).cast("tinyint"),
        "day_of_week": dow.cast("tinyint"),
        "day_name": F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow),
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0).cast("tinyint"),
    }


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day from lo to hi inclusive, with calendar attributes.

    Two-digit years span 1970 to 2069, so the calendar never exceeds 36,525
    rows; joins may broadcast it.
    """
    days = bounds.select(F.explode(F.sequence(F.col("lo").cast(DateType()), F.col("hi").cast(DateType()))).alias("full_date"))
    return days.select(*[expr.alias(name) for name, expr in day_attributes(F.col("full_date")).items()])
