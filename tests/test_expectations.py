"""Expected purchases: quality on days held out, and the fit on records with known rates."""

from __future__ import annotations

import datetime as dt

import numpy as np

from orderhouse.plans.expectations import expected_future_purchases, fitted_rate, purchase_days
from orderhouse.plans.model import Warehouse
from tests.conftest import data_dir


def test_forecast_beats_the_mean_and_the_plain_rate(spark):
    root = data_dir("sf0.01")
    days = purchase_days(Warehouse.load(spark, root)).toPandas()
    start, end = dt.date(2019, 7, 1), dt.date(2020, 1, 1)
    past = days[days.day < start].groupby("customer_unique_id").day.agg(["min", "max", "count"])
    actual = days[(days.day >= start) & (days.day < end)].groupby("customer_unique_id").day.count().reindex(past.index).fillna(0)
    found = expected_future_purchases(spark, root).toPandas().set_index("customer_unique_id").reindex(past.index)
    assert (found.repeat_days == past["count"] - 1).all()
    assert (found.recency_days == [(b - a).days for a, b in zip(past["min"], past["max"])]).all()
    assert (found.age_days == [(start - a).days for a in past["min"]]).all()
    assert (found.expected_purchases >= 0).all()
    assert ((found.expected_purchases - actual) ** 2).mean() < actual.var(ddof=0)
    plain = (found.repeat_days / found.age_days * 184).sum()
    assert abs(found.expected_purchases.sum() - actual.sum()) < abs(plain - actual.sum())


def test_without_an_earlier_year_the_own_rate_continues(spark):
    found = expected_future_purchases(spark, data_dir("sf0.01"), cutoff="2017-06-01", horizon=30).toPandas()
    assert len(found) and np.allclose(found.expected_purchases, found.repeat_days / found.age_days * 30)


def test_fit_is_the_likeliest_and_keeps_the_total(spark):
    rng = np.random.default_rng(2)
    age = rng.integers(1, 900, 4000)
    rate = rng.gamma(0.5, 1 / 300, 4000)
    repeats, bought = rng.poisson(rate * age), rng.poisson(rate * 184)
    rows = spark.createDataFrame([(int(a), int(b), int(c)) for a, b, c in zip(repeats, age, bought)], "repeat_days int, age_days int, bought int")

    def expected(own, days, scale):
        return scale * (own + repeats) / (days + age)

    def likelihood(own, days):
        means = expected(own, days, 1.0)
        means *= bought.sum() / means.sum()
        return (bought * np.log(means) - means).sum()

    own, days, scale = fitted_rate(rows)
    assert np.isclose(expected(own, days, scale).sum(), bought.sum())
    assert all(likelihood(own, days) >= likelihood(own * a, days * b) - 1e-6 for a in (0.5, 0.9, 1, 1.1, 2) for b in (0.5, 0.9, 1, 1.1, 2))
    assert 0.3 < own < 0.8 and 150 < days < 600
    assert fitted_rate(rows.limit(0)) is None
