"""Parsing and exact rounding rules on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderhouse.functions import parse_money, parse_timestamp, parse_whole, pct, ratio
from orderhouse.operators.ranking import equal_groups, global_position


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps(spark):
    values = [
        "05-02-18 08:05", "5-2-18 8:05", " 31-12-19 23:59 ", "31-02-18 10:00", "01-01-69 00:00",
        "01-01-70 00:00", "15-06-95 12:30", "", "   ", None, "2018-02-05 08:05", "05-02-18 24:00",
        "05-02-18 8:5", "05/02/18 08:05", "5-2-2018 8:05",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2018, 2, 5, 8, 5), dt.datetime(2018, 2, 5, 8, 5), dt.datetime(2019, 12, 31, 23, 59),
        None, dt.datetime(2069, 1, 1), dt.datetime(1970, 1, 1), dt.datetime(1995, 6, 15, 12, 30),
        None, None, None, None, None, None, None, None,
    ]


def test_money_and_whole_numbers(spark):
    money = one_column(spark, ["12.50", " 7 ", "1234,50", "", None, "-3.10", "1e3", "0.00"], parse_money)
    assert money == [Decimal("12.50"), Decimal("7.00"), None, None, None, Decimal("-3.10"), None, Decimal("0.00")]
    whole = one_column(spark, ["40", " 3", "-2", "4.0", "", None, "x"], lambda c: parse_whole(c, True))
    assert whole == [40, 3, None, None, None, None, None]


def exact(num: Fraction) -> Decimal:
    q = Decimal(num.numerator) / Decimal(num.denominator)
    return q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if num >= 0 else -(
        (-q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_ratio_is_exact_rational_rounding(spark):
    rnd = random.Random(5)
    rows = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 10**6)) for _ in range(400)]
    rows += [(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.00"), 0), (Decimal("0.015"), 1)]
    df = spark.createDataFrame(rows, "n decimal(20,3), d long")
    got = df.select(ratio(F.col("n").cast("decimal(20,2)"), "d").alias("r")).collect()
    for (n, d), (r,) in zip(rows, got):
        n2 = Decimal(n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r == (None if d == 0 else exact(Fraction(n2) / d)), (n, d, r)


def test_percent_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [
        Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00"), None]


def test_equal_groups_match_a_plain_split(spark):
    for n in (1, 4, 5, 7, 23):
        df = spark.range(n).select((F.col("id") * 37 % 101).alias("v"))
        ranked = global_position(df, F.col("v").asc(), name="p")
        got = sorted(r for r in ranked.select("p", equal_groups(F.col("p"), F.col("p_total"))).collect())
        sizes = [n // 5 + (1 if g < n % 5 else 0) for g in range(5)]
        expect = [g + 1 for g in range(5) for _ in range(sizes[g])]
        assert [r[0] for r in got] == list(range(1, n + 1))
        assert [r[1] for r in got] == expect
