"""One standard name for every spelling of a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.functions import clean
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.model_sql import clean as sql_clean

SOURCES = (
    ("src_customers", "customer_city", "customer_state"),
    ("src_sellers", "seller_city", "seller_state"),
    ("src_geolocation", "geolocation_city", "geolocation_state"),
)


def same_city(city: str) -> Column:
    """A value that is equal for all spellings of a city.

    The collation ignores case and accents in any Unicode normal form; a run of white
    space reads as one space.
    """
    return F.collate(F.regexp_replace(city, r"\s+", " "), "UNICODE_CI_AI")


def standardize_city_names(spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None) -> DataFrame:
    """Every (state, city) spelling with its rows and the city's most frequent spelling.

    Rows are first counted per spelling, so the names are compared over the few
    spellings there are, not over customers or coordinates.
    """
    wh = model(spark, root, warehouse)
    rows = None
    for table, city, state in SOURCES:
        part = wh.export(table).select(clean(state).alias("state"), clean(city).alias("city")).where("city is not null")
        rows = part if rows is None else rows.unionByName(part)
    spellings = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("row_count"))
    best = Window.partitionBy("state", "_same").orderBy(F.desc("row_count"), "city")
    return spellings.withColumn("_same", same_city("city")).select(
        "state", "city", "row_count", F.first("city").over(best).alias("standard_city")
    )


STANDARDIZE_CITY_NAMES_SQL = f"""
WITH s AS (
  SELECT state, city, count(*) AS row_count FROM ({" UNION ALL ".join(
      f"SELECT {sql_clean(state)} AS state, {sql_clean(city)} AS city FROM {table}" for table, city, state in SOURCES)})
  WHERE city IS NOT NULL GROUP BY 1, 2
)
SELECT state, city, row_count, first_value(city) OVER (
  PARTITION BY state, strip_accents(lower(nfc_normalize(regexp_replace(city, '\\s+', ' ', 'g')))) ORDER BY row_count DESC, city
) AS standard_city FROM s
"""
