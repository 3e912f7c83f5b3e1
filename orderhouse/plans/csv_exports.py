"""Load the exports from CSV text, setting aside rows whose number of fields is wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.constraints import _union
from orderhouse.operators.storage import Stored, TableStore, run_folder
from orderhouse.sources import EXPORT_COLUMNS, STAGING_NAMES
from orderhouse.sources.exports import export_path

ORIGINAL = "_original"


def field_count(record: Column) -> Column:
    """Fields of a CSV record: its commas outside quotes, and one."""
    return F.regexp_count(F.regexp_replace(record, '"([^"]|"")*"', ""), F.lit(",")) + 1


def read_csv_rows(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """All records of a CSV export with the given columns; `_original` holds the text of
    those with missing or extra fields and is NULL for the others. Empty values are NULL."""
    schema = ", ".join(f"{c} string" for c in (*columns, ORIGINAL))
    return spark.read.schema(schema).options(
        header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="PERMISSIVE", columnNameOfCorruptRecord=ORIGINAL,
        enforceSchema=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)


def load_csv_exports(spark: SparkSession, root: str, *, out_dir: str | None = None) -> DataFrame:
    """Write the staging tables from `<export>.csv` files, and the rows that don't fit.

    Rows with as many fields as their table has columns go to `staging/<name>`
    unchanged; all others go whole to `set_aside` with their table's name and their
    original text, and never affect their neighbours. Both are replaced by a rerun, in
    one step. Returns the rows per table and number of fields, and whether such rows load.
    """
    store = TableStore(spark, out_dir or run_folder(spark, "csv-exports"))
    staged: list[Stored] = []
    aside, counts = [], []
    for name, columns in EXPORT_COLUMNS.items():
        table = STAGING_NAMES[name]
        rows = store.stage(read_csv_rows(spark, export_path(root, name, "csv"), columns), f"read/{table}")
        rows_read = store.read(rows)
        staged.append(store.stage(rows_read.where(F.col(ORIGINAL).isNull()).drop(ORIGINAL), f"staging/{table}"))
        bad = rows_read.where(F.col(ORIGINAL).isNotNull())
        aside.append(bad.select(F.lit(table).alias("table_name"), field_count(F.col(ORIGINAL)).alias("field_count"), F.col(ORIGINAL).alias("original")))
        counts.append(store.read(staged[-1]).select(F.lit(table).alias("table_name"), F.lit(len(columns)).alias("field_count"), F.lit(True).alias("loaded")))
    staged.append(store.stage(_union(aside), "set_aside"))
    store.publish(*staged)
    counts.append(store.read(staged[-1]).select("table_name", "field_count", F.lit(False).alias("loaded")))
    return _union(counts).groupBy("table_name", "field_count", "loaded").agg(F.count(F.lit(1)).alias("row_count")).select(
        "table_name", F.col("field_count").cast("int").alias("field_count"), "row_count", "loaded"
    )
