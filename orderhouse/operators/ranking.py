"""Global ranking without funnelling every row through one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. Ranking a
table that grows with the data instead uses a range-partitioned sort: each
partition numbers its own rows, and a prefix sum over the (few) partition
counts turns local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.storage import shared_folder


def global_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in `order` (which must be a total order).

    Also adds `<name>_total`, the number of rows. The range-partitioned, sorted
    rows are checkpointed to the session's shared checkpoint folder, which pins
    each row's partition and local number (range bounds come from sampling and
    would not be reproduced exactly by a second evaluation) and cuts the lineage.
    """
    shared_folder(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # The windows below run over one row per shuffle partition.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # Within a partition, monotonically_increasing_id is (partition << 33) + row index.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    return (
        ranked_join(ranged, offsets)
        .withColumn(name, F.col("_offset") + local)
        .withColumnRenamed("_total", f"{name}_total")
        .drop("_pid", "_mid", "_offset")
    )


def ranked_join(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    # One offset row per shuffle partition: a bounded, broadcast-safe table.
    return rows.join(F.broadcast(offsets), "_pid")


def equal_groups(position: Column, total: Column, groups: int = 5) -> Column:
    """Group number 1..groups of a 1-based position when `total` rows are split in order.

    Groups are as equal as possible and the first (total mod groups) are one row larger.
    """
    q = (total / groups).cast("long")
    rem = total % groups
    big = rem * (q + 1)
    first = F.ceil(position / (q + 1))
    rest = rem + F.ceil((position - big) / F.greatest(q, F.lit(1)))
    return F.when(position <= big, first).otherwise(rest).cast("int")
