"""Lasting moves in each category's monthly revenue, told apart from month-to-month noise."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orderhouse.functions.measures import EXCLUDED_STATUSES
from orderhouse.plans.base import model
from orderhouse.plans.model import Warehouse
from orderhouse.plans.products import category_trends


def level_starts(values: Sequence[int]) -> list[int]:
    """Where each run of the cheapest division of a series begins.

    A division costs the squared deviations from each run's mean, and a charge per cut
    that grows with the noise between successive values and the logarithm of the
    series' length. Of equally cheap ones the fewest, then the earliest cuts count. All
    sums are exact, so equal costs are seen as equal.
    """
    n = len(values)
    total, squares = [0, *accumulate(values)], [0, *accumulate(v * v for v in values)]
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * max(n - 1, 1))
    charge = 2 * Fraction(math.log(n)) * noise
    # The best division of every beginning of the series: (cost, cuts, where they are).
    best: list[tuple] = [(-charge, -1, ())]
    for end in range(1, n + 1):
        best.append(min(
            (cost + charge + squares[end] - squares[start] - Fraction((total[end] - total[start]) ** 2, end - start), cuts + 1, (*at, start))
            for start, (cost, cuts, at) in enumerate(best)
        ))
    return list(best[n][2])


def _rounded(value: Fraction) -> Decimal:
    """Two decimals, half away from zero."""
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"], ignore_index=True)
    cents = [int(v.scaleb(2)) for v in months["revenue"]]
    starts, rows, before = level_starts(cents), [], None
    for start, end in zip(starts, [*starts[1:], len(cents)]):
        mean = Fraction(sum(cents[start:end]), 100 * (end - start))
        change = _rounded(100 * (mean - before) / before) if before else None
        rows.append((months.at[0, "product_category_name_english"], months.at[start, "year"], months.at[start, "month"], end - start, _rounded(mean), change))
        before = mean
    return pd.DataFrame(rows, columns=["product_category_name_english", "start_year", "start_month", "months", "mean_revenue", "change_pct"])


def revenue_level_shifts(
    spark: SparkSession, root: str | None, *, warehouse: Warehouse | None = None, excluded=EXCLUDED_STATUSES,
) -> DataFrame:
    """The runs of months in which each category's revenue kept one level.

    One row per run: its first month, its length, its mean revenue and the change on the
    run before. Revenue is added up per category and month first; a category then has at
    most one row per calendar month, so its series is small at any data size.
    """
    monthly = category_trends(spark, root, warehouse=model(spark, root, warehouse), excluded=excluded)
    return monthly.select("product_category_name_english", "year", "month", "revenue").groupBy("product_category_name_english").applyInPandas(
        _levels, "product_category_name_english string, start_year int, start_month tinyint, months int, "
                 "mean_revenue decimal(20,2), change_pct decimal(20,2)",
    )
