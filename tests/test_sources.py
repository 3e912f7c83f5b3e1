"""Exports are read under their declared schemas, from Parquet or CSV; exports
whose columns differ are rejected. Rows are copies of the smallest test exports,
and a few made-up CSV lines, written here."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderhouse.plans import revenue
from orderhouse.plans.model import Warehouse
from orderhouse.sources import EXPORT_COLUMNS, ExportSchemaError, read_export
from tests.conftest import data_dir


def test_csv_exports_give_the_same_model(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="orderhouse-csv-")
    for name in EXPORT_COLUMNS:
        table = pq.read_table(os.path.join(src, f"{name}.parquet")).to_pandas()
        table.to_csv(os.path.join(root, f"{name}.csv"), index=False, quoting=1)
    from_csv = Warehouse.load(spark, root, fmt="csv")
    from_parquet = Warehouse.load(spark, src)
    a = revenue.revenue_by_month(spark, None, warehouse=from_csv)
    b = revenue.revenue_by_month(spark, None, warehouse=from_parquet)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert from_csv.fact_order_items.count() == from_parquet.fact_order_items.count()


def test_quoted_commas_and_doubled_quotes_in_csv(spark, scratch_dir):
    # Made-up sellers with a quoted comma and a doubled quote in the city.
    path = os.path.join(scratch_dir, "src_sellers.csv")
    with open(path, "w") as f:
        f.write('seller_id,seller_zip_code_prefix,seller_city,seller_state\n')
        f.write('s1,01001,"rio, centro",RJ\n')
        f.write('s2,02002,"o ""grande""",SP\n')
    rows = read_export(spark, scratch_dir, "src_sellers", fmt="csv").collect()
    assert [r.seller_city for r in rows] == ["rio, centro", 'o "grande"']


def test_parquet_export_with_other_columns_is_rejected(spark, scratch_dir):
    table = pa.table({"seller_id": ["s1"], "seller_zip_code_prefix": ["01001"], "seller_city": ["x"],
                      "seller_state": ["SP"], "extra": ["?"]})
    pq.write_table(table, os.path.join(scratch_dir, "src_sellers.parquet"))
    with pytest.raises(ExportSchemaError):
        read_export(spark, scratch_dir, "src_sellers")


def test_csv_export_with_renamed_column_is_rejected(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "src_sellers.csv"), "w") as f:
        f.write("seller_id,zip,seller_city,seller_state\ns1,01001,x,SP\n")
    with pytest.raises(Exception):
        read_export(spark, scratch_dir, "src_sellers", fmt="csv").collect()
