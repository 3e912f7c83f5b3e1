"""A hand-made marketplace, small enough to work every figure out by hand.

All rows below are made up for the test. Expected values were computed by hand
from the rules each job documents.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderhouse.plans import baskets, fulfilment, revenue, seasonality
from orderhouse.plans import warehouse as W
from orderhouse.plans.model import Warehouse
from orderhouse.sources import EXPORT_COLUMNS

ROWS = {
    "src_orders": [
        "o1,c1,delivered,06-01-18 09:15,06-01-18 10:00,08-01-18 14:30,12-01-18 16:45,15-01-18 00:00",
        "o2,c1,delivered,5-2-18 8:05,,07-02-18 11:00,20-02-18 12:00,12-02-18 00:00",
        "o3,c2,cancelled,10-02-18 23:59,11-02-18 00:10,,,01-03-18 00:00",
        "o4,c3,shipped,02-04-18 12:00,02-04-18 12:30,03-04-18 09:00,,20-04-18 00:00",
        "o5,c3,processing,03-04-18 07:00,,,,25-04-18 00:00",
    ],
    "src_order_items": [
        "o1,1,p1,s1,,100.00,10.00",
        "o1,2,p2,s2,,50.00,5.00",
        "o2,1,p1,s1,,100.00,12.50",
        "o3,1,p3,s2,,20.00,2.00",
        "o3,2,p3,s2,,20.00,2.00",
        "o4,1,p3,s1,,30.00,3.00",
        "o9,1,p1,s1,,7.00,1.00",
    ],
    "src_order_payments": [
        "o1,1,credit_card,3,150.00",
        "o1,2,voucher,1,15.00",
        "o2,1,boleto,,112.51",
        "o3,1,credit_card,0,44.00",
        "o4,1,debit_card,1,38.00",
        "o5,1,boleto,1,60.00",
        "o9,1,voucher,1,8.00",
    ],
    "src_customers": [
        "c1,u1,01001,sao paulo,SP",
        "c2,u2,20010,rio| centro,RJ",
        "c3,u1,99999,sem mapa,MG",
    ],
    "src_sellers": ["s1,01001,sao paulo,SP", "s2,88888,sem mapa,PR"],
    "src_products": [
        "p1,livros,20,300,2,500,20,3,14",
        "p2,jogos,15,120,1,250,10,10,10",
        "p3,,,,,,,,",
    ],
    "src_category_translation": ["livros,books"],
    "src_geolocation": [
        "01001,-23.50,-46.60,sao paulo,SP",
        "01001,-23.60,-46.70,Sao Paulo,SP",
        "20010,-22.900000004,-43.200000005,rio de janeiro,RJ",
    ],
}


@pytest.fixture(scope="module")
def shop(spark):
    root = tempfile.mkdtemp(prefix="orderhouse-fixture-")
    for name, lines in ROWS.items():
        cols = EXPORT_COLUMNS[name]
        values = [[(v.replace("|", ",") if v != "" else "") for v in line.split(",")] for line in lines]
        table = pa.table({c: [row[i] for row in values] for i, c in enumerate(cols)})
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    return root, Warehouse.load(spark, root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_products_fall_back_to_raw_name_then_unknown(shop):
    _, wh = shop
    got = {r.product_id: r for r in wh.dim_products.collect()}
    assert got["p1"].product_category_name_english == "books"
    assert got["p2"].product_category_name_english == "jogos"
    assert got["p3"].product_category_name_english == "unknown"
    assert got["p3"].product_weight_g is None and got["p1"].product_name_length == 20


def test_geolocation_means_round_twice_and_take_greatest_city(shop):
    _, wh = shop
    got = {r.geolocation_zip_code_prefix: r for r in wh.dim_geolocation.collect()}
    assert got["01001"].geolocation_lat == Decimal("-23.55000000")
    assert got["01001"].geolocation_lng == Decimal("-46.65000000")
    assert got["01001"].geolocation_city == "sao paulo"
    assert got["20010"].geolocation_lat == Decimal("-22.90000000")
    assert got["20010"].geolocation_lng == Decimal("-43.20000001")


def test_parties_without_coordinates_stay(shop):
    _, wh = shop
    c3 = wh.dim_customers.filter("customer_id = 'c3'").first()
    s2 = wh.dim_sellers.filter("seller_id = 's2'").first()
    assert c3.latitude is None and s2.longitude is None
    assert wh.dim_customers.count() == 3


def test_calendar_spans_unpadded_and_blank_dates(shop):
    _, wh = shop
    lo, hi = wh.calendar_bounds.first()
    assert (str(lo), str(hi)) == ("2018-01-06", "2018-04-25")
    assert wh.dim_date.count() == 110


def test_item_reconciliation_shows_the_orphan(spark, shop):
    root, wh = shop
    got = {r.source_table: r for r in W.reconcile_items(spark, root, warehouse=wh).collect()}
    assert (got["staging"].row_count, got["staging"].total_price, got["staging"].total_freight) == (
        7, Decimal("327.00"), Decimal("35.50"))
    assert (got["fact"].row_count, got["fact"].total_price, got["fact"].total_freight) == (
        6, Decimal("320.00"), Decimal("34.50"))


def test_payment_reconciliation_and_orphans(spark, shop):
    root, wh = shop
    got = {r.source_table: r for r in W.reconcile_payments(spark, root, warehouse=wh).collect()}
    assert (got["staging"].row_count, got["staging"].total_payment_value) == (7, Decimal("427.51"))
    assert (got["fact"].row_count, got["fact"].total_payment_value) == (6, Decimal("419.51"))
    assert W.audit_orphan_payments(spark, root, warehouse=wh).first().orphaned_payment_rows == 1


def test_fact_reconciliation_tolerates_one_cent(spark, shop):
    root, wh = shop
    assert rows(W.reconcile_facts(spark, root, warehouse=wh)) == [
        ("o4", Decimal("33.00"), Decimal("38.00"), Decimal("-5.00"))
    ]


def test_monthly_revenue_excludes_cancelled(spark, shop):
    root, wh = shop
    got = [(r.month, r.total_revenue) for r in revenue.revenue_by_month(spark, root, warehouse=wh).collect()]
    assert got == [(4, Decimal("33.00")), (2, Decimal("112.50")), (1, Decimal("165.00"))]


def test_delivery_bands(spark, shop):
    root, wh = shop
    got = rows(fulfilment.delivery_vs_estimate(spark, root, warehouse=wh).select(
        "order_id", "days_difference", "delivery_status"))
    assert got == [("o2", 8, "Late (8+ days)"), ("o1", -3, "Early"), ("o1", -3, "Early")]


def test_fulfilment_cycle_repeats_orders_per_item(spark, shop):
    root, wh = shop
    assert rows(fulfilment.fulfillment_cycle(spark, root, warehouse=wh)) == [("o1", 0, 2, 4, 6)] * 2


def test_trend_breaks_compare_with_previous_month_with_sales(spark, shop):
    root, wh = shop
    got = {r.month: r.revenue_pct_change for r in seasonality.trend_breaks(spark, root, warehouse=wh).collect()}
    assert got == {2: Decimal("-31.82"), 4: Decimal("-70.67")}


def test_explicit_calendar_bounds_drop_and_report_outside_days(spark, shop):
    root, _ = shop
    short = Warehouse.load(spark, root, calendar=("2018-01-01", "2018-02-28"))
    months = [r.month for r in revenue.revenue_by_month(spark, root, warehouse=short).collect()]
    assert months == [2, 1]
    unmapped = W.audit_unmapped_dates(spark, root, warehouse=short).first()
    assert unmapped.unmapped_purchases == 2 and unmapped.unmapped_estimates == 3
    assert short.dim_date.count() == 59


def text(df, *columns):
    """The rows in their order, values as text."""
    return [tuple(str(v) for v in r) for r in (df.select(*columns) if columns else df).collect()]


# (job, options, columns, rows), worked out by hand from ROWS; in order where a job sorts its rows.
UNSORTED = (fulfilment.on_time_rate, seasonality.seasonality)


def changed(spark, wh, name, column, values):
    """The shop with other values of one export column, by the first column's value."""
    exports = dict(wh.exports)
    key = exports[name].columns[0]
    cases = F.coalesce(*[F.when(F.col(key) == k, F.lit(v)) for k, v in values.items()], F.col(column))
    exports[name] = exports[name].withColumn(column, cases)
    return Warehouse(spark, exports)


def test_pairs_of_two_large_orders(spark, shop):
    root, wh = shop
    rows = [(o, str(i), f"p{i:02}", "s1", "", "1.00", "0.00") for o in ("o1", "o2") for i in range(21)]
    exports = dict(wh.exports, src_order_items=spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS["src_order_items"])))
    pairs = baskets.product_copurchase_pairs(spark, root, warehouse=Warehouse(spark, exports))
    assert pairs.count() == 210 and pairs.filter("orders_together <> 2 or product_a >= product_b").count() == 0


def test_checks_find_what_is_wrong(spark, shop):
    root, wh = shop
    missing = changed(spark, wh, "src_order_items", "product_id", {"o1": "p8"})
    assert text(W.check_references(spark, root, warehouse=missing)) == [("fact_order_items", "product_key", "p8", "2", "warning")]
    bad = changed(spark, wh, "src_products", "product_weight_g", {"p1": "heavy", "p2": "-5"})
    found = set(text(W.check_columns(spark, root, warehouse=bad)))
    assert ("dim_products", "product_weight_g", "unparsed", "2") in found
    twice = dict(wh.exports, src_sellers=wh.exports["src_sellers"].unionByName(wh.exports["src_sellers"].limit(1)))
    assert [r[:1] + r[-1:] for r in text(W.check_unique(spark, root, warehouse=Warehouse(spark, twice)))][0][1] == "2"


def test_quarantine_splits_every_export(spark, shop, scratch_dir):
    root, wh = shop
    bad = changed(spark, wh, "src_order_items", "price", {"o2": "12,5", "o4": ""})
    assert text(W.quarantine_bad_rows(spark, root, warehouse=bad, out_dir=scratch_dir)) == [("src_order_items", "bad_money", "2")]
    stored = spark.read.parquet(f"{scratch_dir}/src_order_items")
    assert stored.filter("bad = 'true'").count() == 2 and stored.filter("bad = 'false'").count() == 5
