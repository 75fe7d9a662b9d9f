"""Numbering each visitor's sessions by date, without sending a visitor to one task.

A plain ``row_number()`` over ``partitionBy(visitor)`` puts every session of a
visitor into one task; a monitoring agent or the NULL id can hold a large
share of all rows. Only the visitor, the date and the number are needed, so
the numbering is derived from counts instead:

1. count sessions per (visitor, date) - partial aggregation absorbs hot keys;
2. a running sum over each visitor's dates (one row per date, so small)
   gives the number before each date;
3. each (visitor, date) count is cut into chunks of bounded size, the chunks
   are spread over the cluster, and each expands to its consecutive numbers.

The output holds exactly one row per input session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest run of consecutive numbers one output row expands to.
CHUNK = 100_000


def date_counts_with_offsets(sessions: DataFrame, visitor: str = "fullVisitorId",
                             date: str = "date") -> DataFrame:
    """Per (visitor, date): ``n`` sessions and ``before``, the visitor's sessions on earlier dates.

    NULL dates sort first. All NULL visitors form one visitor.
    """
    counts = sessions.groupBy(visitor, date).agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy(visitor).orderBy(F.col(date).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))


def visit_sequence(sessions: DataFrame, visitor: str = "fullVisitorId", date: str = "date",
                   chunk: int = CHUNK) -> DataFrame:
    """``(visitor, date, seq)``: each session numbered 1, 2, ... by date within its visitor.

    Sessions on one date take consecutive numbers; which of them takes which
    is unspecified, so only the multiset of rows is defined.
    """
    offsets = date_counts_with_offsets(sessions, visitor, date)
    chunks = offsets.select(
        visitor, date, "n", "before",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / chunk))).alias("chunk"),
    )
    # Spread the chunks so one hot (visitor, date) does not expand in one task.
    chunks = chunks.repartition(visitor, date, "chunk")
    first = F.col("before") + F.col("chunk") * chunk + 1
    last = F.least(F.col("before") + (F.col("chunk") + 1) * chunk, F.col("before") + F.col("n"))
    numbered = chunks.select(visitor, date, F.explode(F.sequence(first, last)).alias("seq"))
    return numbered.select(visitor, date, F.col("seq").cast("int").alias("seq"))
