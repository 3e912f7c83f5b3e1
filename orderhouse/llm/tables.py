"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread of files, never a rerun of
    the steps before them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], share: int = 1000) -> DataFrame:
    """`rows` joined to `table`, which has one row per key and in `n` how many rows meet it.

    Keys with more than one in `share` of the rows are broadcast, at most `share` of
    them, so no task receives all rows of a frequent key. The others are shuffled.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * share > total
    hot = F.broadcast(table.where(frequent))
    others = rows.join(hot.select(*keys), keys, "left_anti").join(table.where(~frequent), keys)
    return rows.join(hot, keys).unionByName(others)
