"""Readers for the eight raw marketplace exports.

Every export is read under a declared all-string schema: nothing is inferred,
and values stay exactly as exported (blanks, white space, case and NULLs) so
audits can always go back to them. An export whose columns differ from the
declaration is rejected rather than padded or truncated.

Exports may be Parquet (the default) or the CSV files the marketplace ships:
comma separated, optionally double quoted, one header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column names of each raw export, in file order (two 'lenght' spellings are the
# source's own).
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "src_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    ),
    "src_category_translation": ("product_category_name", "product_category_name_english"),
    "src_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "src_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    ),
    "src_order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "src_products": (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    ),
    "src_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "src_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ),
}

# Staging table name of each export.
STAGING_NAMES: dict[str, str] = {name: "stg_" + name[len("src_"):] for name in EXPORT_COLUMNS}

# Columns that carry an export row's position in table order.
ARRIVAL_FILE = "_arrival_file"
ARRIVAL_ROW = "_arrival_row"


class ExportSchemaError(ValueError):
    """An export's columns do not match its declared schema."""


def export_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS[name]])


def export_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".csv" if fmt == "csv" else ".parquet"
    return f"{root.rstrip('/')}/{name}{suffix}"


def _check_columns(name: str, found: list[str]) -> None:
    declared = list(EXPORT_COLUMNS[name])
    if found != declared:
        missing = [c for c in declared if c not in found]
        extra = [c for c in found if c not in declared]
        raise ExportSchemaError(
            f"{name}: columns {found} do not match the declared {declared} "
            f"(missing {missing}, unexpected {extra})"
        )


def read_export(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    with_arrival: bool = False,
) -> DataFrame:
    """Read one raw export under its declared all-string schema.

    With with_arrival, two extra columns give each row's position in table
    order: the file it came from and its row index in that file. Table order is
    file-name order, then row order within a file.
    """
    path = export_path(root, name, fmt)
    if fmt == "csv":
        df = (
            spark.read.schema(export_schema(name))
            .options(header=True, quote='"', escape='"', enforceSchema=False)
            .csv(path)
        )
        if with_arrival:
            df = df.select(
                "*",
                F.col("_metadata.file_path").alias(ARRIVAL_FILE),
                # Rows are at least a byte long, so a block's rows end before the next block's offset.
                (F.col("_metadata.file_block_start")
                 + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias(ARRIVAL_ROW),
            )
        return df
    raw = spark.read.parquet(path)
    _check_columns(name, raw.columns)
    typed = [F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS[name]]
    if with_arrival:
        typed += [
            F.col("_metadata.file_path").alias(ARRIVAL_FILE),
            F.col("_metadata.row_index").alias(ARRIVAL_ROW),
        ]
    return raw.select(*typed)


def read_exports(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All eight exports by name; src_orders carries its arrival order."""
    return {
        name: read_export(spark, root, name, fmt, with_arrival=(name == "src_orders"))
        for name in EXPORT_COLUMNS
    }
