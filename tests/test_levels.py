"""Runs of equal revenue level against every way to cut short series."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

from orderhouse.plans.levels import level_starts, revenue_level_shifts
from orderhouse.plans.products import category_trends
from tests.conftest import data_dir


def cheapest_of_all(values):
    n = len(values)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * max(n - 1, 1))

    def cost(starts):
        total = (len(starts) - 1) * 2 * Fraction(math.log(n)) * noise
        for lo, hi in zip(starts, [*starts[1:], n]):
            mean = Fraction(sum(values[lo:hi]), hi - lo)
            total += sum((v - mean) ** 2 for v in values[lo:hi])
        return total, len(starts), starts

    return list(min(cost((0, *cuts)) for k in range(n) for cuts in combinations(range(1, n), k))[2])


def test_cuts_equal_trying_every_division():
    rng = random.Random(3)
    series = [[rng.choice([0, 100, 100, 900]) + rng.randint(0, spread) for _ in range(rng.randint(1, 9))] for spread in (0, 1, 50) for _ in range(25)]
    for values in [*series, [5] * 8, [7]]:
        assert level_starts(values) == cheapest_of_all(values), values
        assert level_starts([3 * v for v in values]) == level_starts(values)


def test_a_planted_shift_is_found():
    rng = random.Random(1)
    values = [1000 + rng.randint(-40, 40) for _ in range(14)] + [1600 + rng.randint(-40, 40) for _ in range(12)] + [900 + rng.randint(-40, 40) for _ in range(10)]
    assert level_starts(values) == [0, 14, 26]


def test_runs_cover_every_month(spark):
    root = data_dir("sf0.01")
    runs = revenue_level_shifts(spark, root)
    months = category_trends(spark, root)
    covered = {r[0]: r[1] for r in runs.groupBy("product_category_name_english").sum("months").collect()}
    assert covered == {r[0]: r[1] for r in months.groupBy("product_category_name_english").count().collect()}
