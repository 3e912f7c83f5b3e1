"""Constraint checks on the model and the raw exports.

Parquet enforces no keys, so uniqueness, references and column rules are
checked by jobs that return their violations: an empty result is a pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import is_blank


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values of `df` occurring on more than one row.

    Columns: table_name, key_columns (names joined by ','), key_value (values
    joined by '|', NULL parts written as NULL), n.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        value.alias("key_value"),
        "n",
    )


def check_unique(tables: dict[str, tuple[DataFrame, Sequence[Sequence[str]]]]) -> DataFrame:
    """Duplicate key values over several tables: {name: (df, [keys, ...])}."""
    return _union(
        duplicate_keys(name, df, keys) for name, (df, key_sets) in tables.items() for keys in key_sets
    )


def missing_references(
    fact_table: str, fact: DataFrame, references: dict[str, tuple[DataFrame, str, str]],
) -> DataFrame:
    """Non-NULL foreign key values of `fact` without a dimension row, and how many rows carry each.

    `references` maps each key column to (dimension, its key, severity). All keys are
    counted in one pass over the fact, and only their distinct values meet the
    dimensions.
    """
    text = lambda c: F.col(c).cast("string")
    values = fact.select(F.inline(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), text(fk).alias("fk_value")) for fk in references
    ]))).filter(F.col("fk_value").isNotNull()).groupBy("fk_column", "fk_value").agg(F.count(F.lit(1)).alias("n"))
    targets = _union(
        dim.select(F.lit(fk).alias("fk_column"), text(pk).alias("fk_value")) for fk, (dim, pk, _) in references.items()
    )
    severity = F.create_map(*[F.lit(x) for fk, (_, _, level) in references.items() for x in (fk, level)])
    return values.join(targets, ["fk_column", "fk_value"], "left_anti").select(
        F.lit(fact_table).alias("fact_table"), "fk_column", "fk_value", "n", severity[F.col("fk_column")].alias("severity")
    )


def column_rules(table: str, df: DataFrame, rules: Sequence[tuple[str, str, F.Column]]) -> DataFrame:
    """Count rows breaking each (column, rule, violated-condition) in one scan of `df`.

    One row per rule with at least one violation: table_name, column_name, rule, n.
    """
    found = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.count(F.when(broken, 1)).alias("n"))
        for column, rule, broken in rules
    ])
    return df.agg(found.alias("found")).select(F.inline("found")).filter(F.col("n") > 0)


def not_null(column: str) -> tuple[str, str, F.Column]:
    return (column, "not_null", F.col(column).isNull())


def width(column: str, limit: int) -> tuple[str, str, F.Column]:
    return (column, "width", F.char_length(F.col(column)) > limit)


def non_negative(column: str) -> tuple[str, str, F.Column]:
    return (column, "non_negative", F.col(column) < 0)


def unparsed(column: str, raw: str) -> tuple[str, str, F.Column]:
    return (column, "unparsed", F.col(column).isNull() & ~is_blank(raw))
