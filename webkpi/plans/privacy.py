"""Deleting visitors who have not been seen for a long time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.functions.measures import one_spelling
from webkpi.sources.store import VersionedFolder


def _month() -> Column:
    """Months since year 0 of a ``yyyyMMdd`` date."""
    return (F.floor(F.col("date") / 10_000) * 12 + F.floor(F.col("date") / 100) % 100).cast("int")


def _without(rows: DataFrame, expired: DataFrame) -> DataFrame:
    """``rows`` of other visitors; tasks hold only the expired ids in memory, and whole rows pass by unsorted."""
    return rows.join(expired.hint("shuffle_hash"), one_spelling(rows["fullVisitorId"]) == expired["visitor"], "left_anti")


def expire_inactive_visitors(tables: dict[str, DataFrame], out_dir: str, months: int = 14) -> DataFrame:
    """Save ``tables`` under ``out_dir`` without visitors whose last month lies more than ``months`` before the latest.

    All tables together decide when a visitor was last seen. Ids that differ
    only by leading zeros are one visitor. All rows of a visitor who expires
    go, those without a date too; visitors without any date stay, as do rows
    without a visitor. Other rows are saved unchanged.

    The ids removed are found anew by every step that needs them and saved
    nowhere. The tables lie in ``VersionedFolder(spark, out_dir).path()``,
    where they replace earlier ones together. Nothing is deleted: the input,
    and whatever else lies under ``out_dir``, still hold the visitors until
    their owner deletes them. Returns ``table_name, rows_kept, rows_removed,
    visitors_removed``.
    """
    visits = reduce(DataFrame.union, [
        rows.select(F.lit(name).alias("table_name"), one_spelling("fullVisitorId").alias("visitor"), _month().alias("month"))
        for name, rows in tables.items()])
    last_seen = visits.where("visitor is not null").groupBy("visitor").agg(F.max("month").alias("month"))
    latest = visits.agg(F.max("month")).first()[0]
    expired = last_seen.where(F.col("month") < F.lit(latest) - months).select("visitor", F.lit(True).alias("expired"))
    # Rows are counted by visitor first: a table has many rows of some visitors.
    found = visits.groupBy("table_name", "visitor").agg(F.count(F.lit(1)).alias("n")).join(expired, "visitor", "left")
    gone = F.col("expired").isNotNull()
    counts = found.groupBy("table_name").agg(
        F.sum(F.when(gone, 0).otherwise(F.col("n"))).alias("rows_kept"), F.sum(F.when(gone, F.col("n")).otherwise(0)).alias("rows_removed"),
        F.count_if(gone).alias("visitors_removed"))
    spark = visits.sparkSession
    report = {r.table_name: tuple(r) for r in counts.collect()}  # one row per table
    saved = VersionedFolder(spark, out_dir)
    out = saved.new_path()
    for name, rows in tables.items():
        _without(rows, expired).write.parquet(f"{out}/{name}")
    saved.publish(out)
    return spark.createDataFrame([report.get(name, (name, 0, 0, 0)) for name in tables],
                                 "table_name string, rows_kept bigint, rows_removed bigint, visitors_removed bigint")
