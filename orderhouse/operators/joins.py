"""Joins of fact-sized rows to a dimension whose key can be very hot.

One seller can hold a large share of all item rows. A plain shuffle join sends
every row of that seller to one task. A salted lookup gives each fact row a
salt in [0, salts) from a hash of other columns and copies each dimension row
once per salt, so the hot key's rows spread over `salts` tasks while the join
result is unchanged. The dimension grows `salts` times, which stays far below
the fact side because it has one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_lookup(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, spread_by: Sequence[str],
    how: str = "inner", salts: int = SALTS,
) -> DataFrame:
    """facts joined to dim on fact_key = dim_key, with hot keys spread over `salts` tasks.

    `spread_by` names fact columns whose hash picks the salt (for example the
    order id), so the result does not depend on partitioning or reruns.
    """
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
    copies = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    salted_dim = dim.select("*", copies.alias("_salt"))
    joined = salted_facts.join(
        salted_dim,
        (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_salt"]),
        how,
    )
    return joined.drop(salted_facts["_salt"]).drop(salted_dim["_salt"])
