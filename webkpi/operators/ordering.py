"""The previous row in a total order, without putting one key's rows in one task.

``lag()`` over ``partitionBy(key)`` sends all of a key's rows to one task. Here
the rows are range-partitioned and sorted by (key, order), so a hot key's
rows spread over many partitions in order. Each partition finds the previous
row of its rows locally; the first row of a partition takes the last row of
the nearest earlier non-empty partition, from a table of one row per
partition (bounded by the partition count). The sorted, numbered rows are
saved to the shared folder first, so a retry cannot reorder them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage


def with_previous(df: DataFrame, key: str, order: list[Column], value: str,
                  prefix: str = "prev_") -> DataFrame:
    """``df`` plus ``prev_<key>`` and ``prev_<value>``: the key and value of the previous row.

    Rows are in the total order (key, *order); the previous row may belong to
    another key, so compare ``prev_<key>`` with the key. The first row overall
    has NULLs. Make the order unique within a key for a defined result.
    """
    numbered = stage(
        df.orderBy(F.col(key), *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "previous_row",
    )
    in_part = Window.partitionBy("_pid").orderBy("_pos")
    local = (numbered.withColumn(prefix + key, F.lag(key).over(in_part))
             .withColumn(prefix + value, F.lag(value).over(in_part))
             .withColumn("_first", F.row_number().over(in_part) == 1))
    ends = numbered.groupBy("_pid").agg(F.max_by(key, "_pos").alias("_last_key"),
                                        F.max_by(value, "_pos").alias("_last_value"))
    earlier = Window.orderBy("_pid")
    carry = ends.select("_pid", F.lag("_last_key").over(earlier).alias("_carry_key"),
                        F.lag("_last_value").over(earlier).alias("_carry_value"))
    joined = local.join(F.broadcast(carry), "_pid", "left")
    return (joined
            .withColumn(prefix + key, F.when(F.col("_first"), F.col("_carry_key")).otherwise(F.col(prefix + key)))
            .withColumn(prefix + value, F.when(F.col("_first"), F.col("_carry_value"))
                        .otherwise(F.col(prefix + value)))
            .drop("_pid", "_pos", "_first", "_carry_key", "_carry_value"))
