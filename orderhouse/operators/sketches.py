"""Mergeable summaries for approximate answers: heavy hitters.

Distinct counts and quantiles use Spark's own sketches (HyperLogLog and the
percentile summary); heavy hitters use a Misra-Gries summary, which Spark
lacks. Each partition summarises its own rows into at most `k` counters and
the summaries merge by adding counters, so the shuffle carries at most k rows
per partition whatever the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "key string, counter long, rows long"


def _summarise(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["key"].value_counts(dropna=True), fill_value=0)
            if len(counts) > k:
                # Misra-Gries reduction: subtract the (k+1)-th largest count from the top k.
                counts = counts.sort_values(ascending=False, kind="stable")
                counts = counts.iloc[:k] - counts.iloc[k]
                counts = counts[counts > 0]
        if rows == 0:
            return
        out = pd.DataFrame({"key": counts.index.astype(str), "counter": counts.values.astype("int64")})
        out["rows"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"key": [None], "counter": [0], "rows": [rows]})], ignore_index=True
        )

    return summarise


def heavy_hitters(keys: DataFrame, k: int = 2000, min_share: float = 0.0075) -> DataFrame:
    """Keys whose estimated share of rows is at least `min_share`, with estimates.

    `keys` has one column, `key`. Every estimate is low by at most n / (k + 1)
    for n rows in total; with the defaults a key holding 1% of the rows is
    always listed, one under 0.5% never is, and estimates are within 0.05% of n.
    Columns: key, est (double), n (long).
    """
    summaries = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).mapInPandas(
        _summarise(k), SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("key").agg(
        F.sum("counter").alias("est"), F.sum("rows").alias("_rows")
    )
    # Counting rows again is cheaper than a second run of the summaries.
    total = keys.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    estimates = merged.filter(F.col("key").isNotNull()).withColumn("_one", F.lit(1))
    # `total` is one row: an equi-join on a constant broadcast, not a product of tables.
    joined = estimates.join(F.broadcast(total), "_one")
    return joined.filter(F.col("est") >= F.col("n") * min_share).select(
        "key", F.col("est").cast("double").alias("est"), "n"
    )
