"""Business definitions used by the analyses: live rows, revenue and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderhouse.functions.columns import col

# Order statuses that take an item out of the "live" revenue figures.
EXCLUDED_STATUSES = ("cancelled",)

REVENUE = DecimalType(11, 2)


def live(status: Column | str = "order_status", excluded: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """Rows counted as sales: status known and not excluded (NULL drops out)."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*excluded)


def revenue(price: str = "price", freight: str = "freight_value") -> Column:
    """Item revenue: price plus freight."""
    return (F.col(price) + F.col(freight)).cast(REVENUE)


def band(value: Column | str, edges: Sequence[tuple[object, str]], otherwise: str) -> Column:
    """Label a value by the first `value < edge` that holds, else `otherwise`."""
    v = col(value)
    expr = None
    for edge, label in edges:
        expr = F.when(v < edge, label) if expr is None else expr.when(v < edge, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)
