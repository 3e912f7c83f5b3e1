"""What changed between two stored warehouse builds."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderhouse.operators import storage
from orderhouse.plans.model import StoredWarehouse

KEYS = {
    "dim_products": ("product_id",),
    "dim_geolocation": ("geolocation_zip_code_prefix",),
    "dim_customers": ("customer_id",),
    "dim_sellers": ("seller_id",),
    "dim_date": ("date_key",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_order_payments": ("order_id", "payment_sequential"),
}


def _both(newer: DataFrame, older: DataFrame) -> DataFrame:
    return newer.withColumn("_newer", F.lit(True)).unionByName(older.withColumn("_newer", F.lit(False)), allowMissingColumns=True)


def changed_keys(newer: DataFrame, older: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key of either table: the key, its `_change` and the names of the columns that differ.

    `_change` is added, removed, changed or same; NULL keys are equal. A column differs
    if its values over the key's rows do, in any order but with repeats. Values meet as
    sums of their hashes, so a key with very many rows needs no more room than any other.
    """
    rows = _both(newer, older)
    columns = sorted(c for c in rows.columns if c != "_newer")
    sign = F.when(F.col("_newer"), 1).otherwise(-1)
    differs = lambda c: F.sum(F.xxhash64(c).cast("decimal(20,0)") * sign) != 0
    grouped = rows.groupBy(*keys).agg(
        F.bool_or("_newer").alias("_in_newer"), F.bool_and("_newer").alias("_only_newer"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns])).alias("_columns"),
    )
    change = (F.when(F.col("_only_newer"), "added").when(~F.col("_in_newer"), "removed")
              .when(F.size("_columns") > 0, "changed").otherwise("same"))
    return grouped.select(*keys, change.alias("_change"), F.when(change == "changed", F.col("_columns")).alias("_columns"))


def changed_rows(newer: DataFrame, older: DataFrame, keys: tuple[str, ...], changes: DataFrame) -> DataFrame:
    """The rows of every key that is not the same: (change, old, new), the values as JSON."""
    rows = _both(newer, older)
    values = F.to_json(F.struct(*[c for c in rows.columns if c != "_newer"]), {"ignoreNullFields": "false"})
    # Changes meet their rows as further rows of the key, NULL keys included, so everything
    # below works on one shuffle and only changed rows become text.
    named = changes.where("_change <> 'same'").select(*keys, "_change")
    met = rows.unionByName(named, allowMissingColumns=True).withColumn("change", F.max("_change").over(Window.partitionBy(*keys)))
    ours = met.where(F.col("change").isNotNull() & F.col("_newer").isNotNull()).select(*keys, "_newer", "change", values.alias("_values"))
    turn = F.row_number().over(Window.partitionBy(*keys, "_newer").orderBy("_values"))
    return ours.withColumn("_turn", turn).groupBy(*keys, "_turn", "change").agg(
        F.max(F.when(~F.col("_newer"), F.col("_values"))).alias("old"), F.max(F.when(F.col("_newer"), F.col("_values"))).alias("new"),
    ).select("change", "old", "new")


def compare_builds(spark: SparkSession, newer: str, older: str, *, out_dir: str | None = None) -> DataFrame:
    """Compare the builds stored in two folders: one row per model table with its changes.

    Every added, removed or changed row is written to the table build_changes in
    `out_dir`, with its old and new values; a rerun replaces it.
    """
    new, old = (StoredWarehouse.open(spark, folder) for folder in (newer, older))
    pair = lambda name: (getattr(new, name), getattr(old, name), KEYS[name])
    found = dict(zip(KEYS, storage.together([
        partial(lambda name: storage.set_down(changed_keys(*pair(name)), f"changes-{name}"), name) for name in KEYS])))
    # Rows of tables without a change are not read again; one table gives the columns if there is no change at all.
    changed = [name for name, changes in found.items() if not changes.where("_change <> 'same'").isEmpty()] or ["dim_date"]
    rows = [changed_rows(*pair(name), found[name]).select(F.lit(name).alias("table_name"), "*") for name in changed]
    storage.TableStore(spark, out_dir or storage.run_folder(spark, "comparison")).write(reduce(DataFrame.unionByName, rows), "build_changes")

    def counts(name: str) -> DataFrame:
        count = lambda change: F.count(F.when(F.col("_change") == change, 1)).alias(f"{change}_keys")
        return found[name].agg(
            *[count(change) for change in ("added", "removed", "changed", "same")],
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_columns")))).alias("changed_columns"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(counts, KEYS))
