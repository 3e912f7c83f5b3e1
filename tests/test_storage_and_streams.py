"""Stored tables replace rather than append; streams equal the batch build and
survive a restart. Inputs are copies of the smallest test exports split into
several files, written here."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderhouse.operators import dimensions, facts, upkeep
from orderhouse.operators.storage import Stored, TableStore
from orderhouse.plans import warehouse as W
from orderhouse.plans.model import StoredWarehouse, Warehouse
from orderhouse.plans.revenue import revenue_by_month
from orderhouse.sources import EXPORT_COLUMNS
from orderhouse.streaming import jobs
from orderhouse.streaming.micro_batches import Target
from tests.conftest import data_dir

SPLIT = ("src_orders", "src_order_items", "src_geolocation")


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_exports(parts: int, keep: int) -> str:
    """A folder of exports, three of them split in table order into `parts` files,
    of which only the first `keep` are present."""
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="orderhouse-split-")
    for name in os.listdir(src):
        if name.startswith("src_") and name[:-len(".parquet")] not in SPLIT:
            os.symlink(os.path.join(src, name), os.path.join(root, name))
    for name in SPLIT:
        add_parts(root, name, parts, range(keep))
    return root


def add_parts(root: str, name: str, parts: int, which) -> None:
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in which:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # Spark takes the newest file last; here that is the first in table order.
        os.utime(path, (1_600_000_000 - i, 1_600_000_000 - i))


def files_read(df) -> int:
    """Distinct files a query actually scans, after partition pruning."""
    return df.select(F.col("_metadata.file_path")).distinct().count()


def test_a_written_table_replaces_the_earlier_one(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    before = store.write(spark.range(5), "t")
    assert store.write(spark.range(3), "t").count() == 3
    assert store.read("t").count() == 3 and before.count() == 5  # opened before, unchanged
    assert list(store.record().tables) == ["t"]


def test_warehouse_rerun_gives_identical_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in W.build_warehouse(spark, root, out_dir=scratch_dir).collect()}
    snapshot = {t: getattr(StoredWarehouse.open(spark, scratch_dir), t).collect() for t in W.MODEL_TABLES}
    second = {r.table_name: r.row_count for r in W.build_warehouse(spark, root, out_dir=scratch_dir).collect()}
    assert first == second
    wh = Warehouse.load(spark, root)
    for t in W.MODEL_TABLES:
        again = getattr(StoredWarehouse.open(spark, scratch_dir), t)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snapshot[t]))
        assert first[t] == getattr(wh, t).count()


def test_fact_layout_round_trip_and_month_pruning(spark, scratch_dir):
    root = data_dir("sf0.001")
    wh = Warehouse.load(spark, root)
    counts = W.write_fact_layout(spark, root, warehouse=wh, out_dir=scratch_dir)
    per_table = {r[0]: r[1] for r in counts.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert per_table == {"fact_order_items": wh.fact_order_items.count(),
                         "fact_order_payments": wh.fact_order_payments.count()}
    store = TableStore(spark, scratch_dir)
    assert store.read("fact_order_items").columns == wh.fact_order_items.columns
    assert same_rows(store.read("fact_order_items"), wh.fact_order_items)
    month = counts.filter("purchase_month IS NOT NULL").first().purchase_month
    everything = store.read("fact_order_items", with_split=True)
    one_month = everything.filter(F.col("purchase_month") == month)
    assert files_read(one_month) < files_read(everything)


@pytest.mark.parametrize("job", ["items", "monthly", "status", "geo", "alerts"])
def test_streams_equal_batch_after_a_restart(spark, job):
    root = split_exports(parts=3, keep=2)
    out = tempfile.mkdtemp(prefix="orderhouse-stream-")
    run = {
        "items": jobs.stream_fact_order_items, "monthly": jobs.stream_monthly_revenue,
        "status": jobs.stream_order_status_upsert, "geo": jobs.stream_geolocation_dim,
        "alerts": jobs.stream_late_delivery_alerts,
    }[job]
    run(spark, root, out_dir=out, files_per_trigger=1).count()
    for name in SPLIT:
        add_parts(root, name, 3, [2])
    got = run(spark, root, out_dir=out, files_per_trigger=1)
    table = {"items": "model/fact_order_items", "monthly": "monthly_revenue", "status": "order_status",
             "geo": "model/dim_geolocation", "alerts": "late_delivery_alerts"}[job]
    assert same_rows(TableStore(spark, out).read(table), got)
    wh = Warehouse.load(spark, root)
    if job == "items":
        assert same_rows(got, wh.fact_order_items)
    elif job == "monthly":
        assert same_rows(got, revenue_by_month(spark, root))
    elif job == "geo":
        assert same_rows(got, wh.dim_geolocation)
    elif job == "status":
        expect = wh.orders.select(
            "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts",
            F.col("carrier_delivered_ts").alias("carrier_ts"),
            F.col("customer_delivered_ts").alias("delivered_ts"),
            F.col("estimated_delivery_ts").alias("estimated_ts"),
        )
        assert same_rows(got, expect)
    else:
        late = wh.orders.select(
            "order_id", "customer_id", F.to_date("estimated_delivery_ts").alias("estimated_date"),
            F.to_date("customer_delivered_ts").alias("delivered_date"),
        ).withColumn("days_late", F.datediff("delivered_date", "estimated_date")).filter("days_late >= 1")
        assert same_rows(got, late)


def test_a_failed_write_leaves_the_old_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(5), "t", schema="id bigint")
    broken = spark.range(9).select(F.raise_error(F.lit("stopped midway")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        store.write(broken, "t")
    with pytest.raises(ValueError, match="declared"):
        store.write(spark.range(5), "t", schema="id int")
    assert store.read("t").count() == 5


def test_a_batch_applied_again_changes_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("1001", "-23.5", "-46.5", "x", "SP")], ", ".join(f"{c} string" for c in EXPORT_COLUMNS["src_geolocation"]))
    empty = lambda store: [
        store.stage(dimensions.geolocation_partials(rows.limit(0)), "state/zip_sums"),
        store.stage(dimensions.dim_geolocation(rows.limit(0)), "model/dim_geolocation"),
    ]
    target = Target(spark, scratch_dir, empty, lambda store, tables, new: upkeep.geography(store, tables, {"src_geolocation": new}))
    for batch in (0, 0, 1, 1):
        target(rows, batch)
    assert target.store.read("state/zip_sums").first().lat_n == 2


def test_joins_with_a_table_without_rows_vanish(spark, scratch_dir):
    empty = TableStore(spark, scratch_dir).read(Stored("orders", spark.range(0).schema.json(), "purchase_month", {}))
    left = spark.range(5).join(empty, "id", "left_anti")
    assert left.count() == 5
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_with_bad_money_move_to_the_quarantine(spark):
    items = spark.createDataFrame(
        [("o1", "1", "p", "s", "", "1.00", "2.00"), ("o2", "1", "p", "s", "", "1,00", "2.00"), ("o2", "1", "p", "s", "", "1,00", "2.00")],
        ", ".join(f"{c} string" for c in EXPORT_COLUMNS["src_order_items"]),
    )
    good, bad = facts.typed_items(items)
    assert [r.order_id for r in good.collect()] == ["o1"]
    assert [(r.order_id, r.price) for r in bad.collect()] == [("o2", "1,00")]
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan[plan.index("Repartition"):]
