"""Stored builds: deliveries cut anywhere give the same model as one build, refused and
interrupted writes change nothing, and every change appears in one step."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderhouse.operators.storage import TableStore, stage_by_month
from orderhouse.plans import declared, warehouse as W
from orderhouse.plans.model import MODEL_TABLES, StoredWarehouse, Warehouse
from orderhouse.plans.refresh import refresh_warehouse
from orderhouse.sources import ARRIVAL_FILE, ARRIVAL_ROW, EXPORT_COLUMNS, STAGING_NAMES, read_export
from tests.conftest import data_dir


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def cut(spark, root, seed):
    """The exports as two deliveries, each table cut at a place of its own."""
    places, parts = random.Random(seed), ({}, {})
    for name in EXPORT_COLUMNS:
        rows = read_export(spark, root, name, with_arrival=True)
        at = places.choice([0.0, places.random(), places.random(), 1.0]) * rows.count()
        parts[0][name], parts[1][name] = rows.where(F.col(ARRIVAL_ROW) < at), rows.where(F.col(ARRIVAL_ROW) >= at)
    return [Warehouse(spark, p) for p in parts]


@pytest.mark.parametrize("scale, seed", [("sf0.001", 1), ("odd", 2), ("odd", 3)])
def test_two_deliveries_equal_one_build(spark, scratch_dir, scale, seed):
    root = data_dir(scale)
    whole, (first, second) = Warehouse.load(spark, root), cut(spark, root, seed)
    W.build_warehouse(spark, None, warehouse=first, out_dir=scratch_dir)
    before = StoredWarehouse.open(spark, scratch_dir)
    old_items = before.fact_order_items.count()
    got = refresh_warehouse(spark, None, warehouse=second, folder=scratch_dir)
    assert before.fact_order_items.count() == old_items  # an opened build stays as it was
    after = StoredWarehouse.open(spark, scratch_dir)
    for name in MODEL_TABLES:
        assert same_rows(getattr(after, name), getattr(whole, name)), name
    assert same_rows(after.item_quarantine, whole.item_quarantine)
    totals = sorted(map(tuple, got.collect()))
    for again in (second, first):
        assert sorted(map(tuple, refresh_warehouse(spark, None, warehouse=again, folder=scratch_dir).collect())) == totals
    assert TableStore(spark, scratch_dir).record().version == 2


def test_a_build_writes_each_row_once(spark, scratch_dir):
    first = cut(spark, data_dir("odd"), 2)[0]
    W.build_warehouse(spark, None, warehouse=first, out_dir=scratch_dir)
    store = TableStore(spark, scratch_dir)
    tables = store.record().tables
    for name, columns in EXPORT_COLUMNS.items():
        staging, judged = tables[f"staging/{STAGING_NAMES[name]}"], tables[f"rows/{name}"]
        assert set(staging.parts.values()) == set(judged.parts.values())
        assert same_rows(store.read(staging), first.exports[name].select(*columns))
    # Rows without an order lie beside their fact, and no reader of the fact sees them.
    for fact, waiting, typed in (("fact_order_items", "order_items", first._items.waiting), ("fact_order_payments", "order_payments", first._payments.waiting)):
        apart = tables[f"waiting/{waiting}"]
        assert all(part.startswith(f"model/{fact}/") for part in apart.parts.values())
        assert same_rows(store.read(apart), typed)
        assert same_rows(store.read(tables[f"model/{fact}"]), getattr(first, fact))


def test_a_stopped_refresh_leaves_the_build_as_it_was(spark, scratch_dir, monkeypatch):
    root = data_dir("sf0.001")
    first, second = cut(spark, root, 5)
    W.build_warehouse(spark, None, warehouse=first, out_dir=scratch_dir)
    store = TableStore(spark, scratch_dir)
    record, stage = store.record(), TableStore.stage
    steps = {"n": 0}

    def stopping(self, *args, **how):
        steps["n"] += 1
        if steps["n"] > allowed:
            raise KeyboardInterrupt
        return stage(self, *args, **how)

    monkeypatch.setattr(TableStore, "stage", stopping)
    for allowed in (0, 3, 9):
        steps["n"] = 0
        with pytest.raises(KeyboardInterrupt):
            refresh_warehouse(spark, None, warehouse=second, folder=scratch_dir)
        assert store.record() == record
    monkeypatch.setattr(TableStore, "stage", stage)
    refresh_warehouse(spark, None, warehouse=second, folder=scratch_dir)
    assert same_rows(StoredWarehouse.open(spark, scratch_dir).fact_order_items, Warehouse.load(spark, root).fact_order_items)


def test_unaffected_months_keep_their_files(spark, scratch_dir):
    root = data_dir("sf0.001")
    exports = {n: read_export(spark, root, n, with_arrival=True) for n in EXPORT_COLUMNS}
    W.build_warehouse(spark, None, warehouse=Warehouse(spark, exports), out_dir=scratch_dir)
    store = TableStore(spark, scratch_dir)
    before = store.record().tables["model/fact_order_items"].parts
    one = exports["src_orders"].where("order_purchase_timestamp like '%-03-18 %'").limit(1).withColumn("order_status", F.lit("returned"))
    late = {n: df.limit(0) for n, df in exports.items()} | {"src_orders": one}
    refresh_warehouse(spark, None, warehouse=Warehouse(spark, late), folder=scratch_dir)
    after = store.record().tables["model/fact_order_items"].parts
    assert {k for k in before if before[k] != after.get(k)} == {"purchase_month=201803"}


def test_a_table_that_breaks_its_declaration_is_refused(spark, scratch_dir):
    root = data_dir("sf0.001")
    wh = Warehouse.load(spark, root)
    good = {r.table_name: r for r in stored_report(spark, wh, scratch_dir)}
    assert all(r.stored and r.bad_rows == 0 for r in good.values()) and len(good) == 7
    sellers = wh.dim_sellers
    one = sellers.limit(1)
    long_city, twice = one.withColumn("seller_city", F.repeat(F.lit("é"), 101)), one
    broken = sellers.unionByName(twice).unionByName(long_city).unionByName(one.withColumn("seller_id", F.lit(None).cast("string")))
    changed = wh.given(dim_sellers=broken, dim_date=wh.dim_date.withColumn("year", F.col("year").cast("long")))
    report = {r.table_name: r for r in stored_report(spark, changed, scratch_dir)}
    n = sellers.count()
    assert tuple(report["dim_sellers"])[1:] == (n + 3, 4, False)
    assert not report["dim_date"].stored and report["dim_products"].stored
    store = TableStore(spark, scratch_dir)
    assert same_rows(store.read("dim_sellers"), sellers)
    for name in MODEL_TABLES:
        read = store.read(name)
        assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in read.schema) == declared.DECLARED[name].columns


def stored_report(spark, wh, folder):
    return declared.store_declared_model(spark, None, warehouse=wh, out_dir=folder).collect()


def test_lookups_by_every_key_skip_most_files(spark, scratch_dir):
    key = lambda seed: F.md5(F.concat(F.lit(seed), F.col("id").cast("string")))
    fact = spark.range(40_000).select(
        key("o").alias("order_id"), key("c").alias("customer_key"), F.md5(F.concat(F.lit("p"), (F.col("id") % 9000).cast("string"))).alias("product_key"),
        F.md5(F.concat(F.lit("s"), (F.col("id") % 700).cast("string"))).alias("seller_key"), F.lit(20180305).alias("purchase_date_key"),
    )
    store = TableStore(spark, scratch_dir)
    store.publish(stage_by_month(store, fact, "fact", parts=256))
    files = store.read("fact").select("*", F.col("_metadata.file_path").alias("file")).groupBy("file")
    for column in ("customer_key", "product_key", "seller_key"):
        wanted = fact.first()[column]
        ranges = files.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        assert ranges.where((F.col("lo") <= wanted) & (F.col("hi") >= wanted)).count() <= ranges.count() * 0.4
