"""Helpers shared by the analysis jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from orderhouse.plans.model import Warehouse


def model(spark: SparkSession, root: str | None, warehouse: Warehouse | None = None) -> Warehouse:
    """The given model, or the model over the exports stored under `root`."""
    if warehouse is not None:
        return warehouse
    if root is None:
        raise ValueError("either an export folder or a Warehouse is required")
    return Warehouse.load(spark, root)


def top(df: DataFrame, limit: int | None, *order: Column) -> DataFrame:
    """Rows sorted by `order`, the first `limit` of them when limit is given.

    Sort-then-limit plans as a single TakeOrderedAndProject: each task keeps its
    own best `limit` rows and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered
