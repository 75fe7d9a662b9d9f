"""Global ranking without a single-partition window.

``row_number()`` over an un-partitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by the ranking keys; each
partition numbers its rows locally (``monotonically_increasing_id`` counts
consecutively within a partition), and per-partition offsets - one row per
partition, a table bounded by the partition count - turn local numbers into
global ones. The numbered table is saved to the shared folder so that a
retry cannot renumber it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """``df`` plus a 0-based position in the total order given by ``order`` (make it unique)."""
    numbered = stage(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)),
        "row_index",
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def ntile_by(df: DataFrame, groups: int, order: list[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: SQL ``NTILE(groups)`` over ``order`` (sizes differ by at most one,
    larger groups first), computed with :func:`global_row_index`."""
    indexed = global_row_index(df, order, "_idx")
    total = df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    q = F.floor(total / groups)
    r = total - q * groups
    idx = F.col("_idx")
    big = r * (q + 1)
    tile = F.when(idx < big, F.floor(idx / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(idx - big, q)) + 1)
    return indexed.withColumn(name, tile.cast("int")).drop("_idx")
