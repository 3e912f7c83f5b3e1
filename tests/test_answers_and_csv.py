"""Published answers equal their jobs, and CSV rows with a wrong number of fields are set aside."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderhouse.operators.storage import TableStore
from orderhouse.plans import answers, warehouse as W
from orderhouse.plans.csv_exports import load_csv_exports
from orderhouse.plans.products import category_trends, product_ranking
from orderhouse.plans.revenue import revenue_by_month
from orderhouse.sources import EXPORT_COLUMNS
from tests.conftest import data_dir


def test_answers_equal_their_jobs_and_appear_together(spark, scratch_dir):
    root, build, out = data_dir("sf0.001"), f"{scratch_dir}/build", f"{scratch_dir}/answers"
    W.build_warehouse(spark, root, out_dir=build)
    told = answers.publish_business_answers(spark, None, build=build, out_dir=out, as_of="2020-01-31").collect()
    assert [r.question for r in sorted(told)] == list(range(1, 31))
    store = TableStore(spark, out)
    assert store.record().version == 1
    for row in told:
        answer = store.read(row.table_name)
        job = answers.QUESTIONS[row.question - 1]
        assert job.__name__ == row.table_name and answer.count() == row.row_count
        if row.question % 6 == 1:
            assert sorted(map(str, answer.collect())) == sorted(map(str, job(spark, root).collect()))


def test_ranking_of_all_products_needs_no_single_task(spark):
    root = data_dir("sf0.001")
    everything = product_ranking(spark, root, limit=None)
    assert everything.limit(50).collect() == product_ranking(spark, root).collect()
    assert [r.revenue_rank for r in everything.collect()] == list(range(1, everything.count() + 1))


def test_damaged_csv_rows_are_set_aside_whole(spark, scratch_dir):
    # Made-up sellers; two rows have a missing or an extra field.
    lines = ['s1,01001,"a, ""b""\nc",SP', "s2,01002,x", "s3,,,", 's4,01004,"y, z",SP,"q,""r"""', "s5,01005,w,RJ"]
    for name, columns in EXPORT_COLUMNS.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", newline="\n") as file:
            file.write("\n".join([",".join(columns), *(lines if name == "src_sellers" else [])]) + "\n")
    got = load_csv_exports(spark, scratch_dir, out_dir=f"{scratch_dir}/out")
    assert sorted(map(tuple, got.collect())) == [("stg_sellers", 3, 1, False), ("stg_sellers", 4, 3, True), ("stg_sellers", 5, 1, False)]
    store = TableStore(spark, f"{scratch_dir}/out")
    assert sorted(r.seller_city or "" for r in store.read("staging/stg_sellers").collect()) == ["", 'a, "b"\nc', "w"]
    assert sorted(r.original for r in store.read("set_aside").collect()) == [lines[1], lines[3]]
    assert store.read("staging/stg_orders").count() == 0


def test_unparsed_coordinates_count_for_customers_and_sellers(spark):
    wh = W.Warehouse.load(spark, data_dir("sf0.001"))
    zips = wh.export("src_geolocation").withColumn("geolocation_lat", F.lit("far north"))
    broken = W.Warehouse(spark, wh.exports | {"src_geolocation": zips})
    found = {(r.table_name, r.column_name): r.n for r in W.check_columns(spark, None, warehouse=broken).where("rule = 'unparsed'").collect()}
    known = broken.dim_geolocation.select("geolocation_zip_code_prefix")
    for table, prefix in (("dim_customers", "customer"), ("dim_sellers", "seller")):
        rows = getattr(broken, table).join(known, F.col(f"{prefix}_zip_code_prefix") == F.col("geolocation_zip_code_prefix"), "left_semi")
        assert found[table, "latitude"] == rows.count() and (table, "longitude") not in found
