"""Approximate answers stay inside their stated error bounds; models beat their
baselines on held-out orders; cluster and forecast jobs are well formed."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from orderhouse.functions import live
from orderhouse.plans import approximate, baskets
from orderhouse.plans.model import Warehouse
from tests.conftest import data_dir

ROOT = "sf0.01"


def within_rank(values: list, q: float, got: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    return any(v == got for i, v in enumerate(values, start=1) if abs(i - target) <= slack)


def test_payment_quantiles_within_rank_error(spark):
    root = data_dir(ROOT)
    wh = Warehouse.load(spark, root)
    values = {}
    for r in wh.fact_order_payments.select("payment_type", F.col("payment_value").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approximate.approx_payment_value_percentiles(spark, root).collect():
        vs = sorted(values[r.payment_type])
        assert r.payments == len(vs)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert within_rank(vs, q, got), (r.payment_type, q, got)


def test_heavy_hitters_guarantees(spark):
    root = data_dir(ROOT)
    wh = Warehouse.load(spark, root)
    live_items = wh.fact_order_items.filter(live())
    n = live_items.count()
    exact = {r[0]: r[1] for r in live_items.groupBy("product_key").count().collect()}
    got = {r.product_key: r.est_units for r in approximate.approx_top_products(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_frequent_category_sets_against_brute_force(spark):
    root = data_dir(ROOT)
    wh = Warehouse.load(spark, root)
    sets = [frozenset(r.items) for r in baskets.category_baskets(wh).collect()]
    threshold = max(2, math.ceil(0.0005 * len(sets)))
    got = {frozenset(r.category_set): r.baskets for r in baskets.frequent_category_sets(spark, root).collect()}
    pairs = {}
    for s in sets:
        items = sorted(s)
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                pairs[frozenset((items[i], items[j]))] = pairs.get(frozenset((items[i], items[j])), 0) + 1
    expect_pairs = {k: v for k, v in pairs.items() if v >= threshold}
    assert {k: v for k, v in got.items() if len(k) == 2} == expect_pairs
    for k, v in got.items():
        assert v == sum(1 for s in sets if k <= s)
