"""Compare a Spark result with the same query stated in SQL for DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal(1).scaleb(v.as_tuple().exponent))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple(_norm(v) for v in row)


def compare(spark_df, con, sql: str, ordered_by: int | None = None) -> list[str]:
    """Differences between the Spark rows and the SQL rows; empty when they agree."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    d_cols = [c[0] for c in rel.description]
    d_rows = rel.fetchall()
    problems = []
    if list(spark_df.columns) != d_cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {d_cols}")
    a, b = Counter(map(_key, s_rows)), Counter(map(_key, d_rows))
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ ({len(s_rows)} spark, {len(d_rows)} sql): spark only {only_s}; sql only {only_d}"
        )
    return problems
