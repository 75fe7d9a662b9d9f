"""The history of the session store: every version of every session, with the exports that it was valid for.

An export that brings a session key replaces the versions held so far. The
history keeps them, with ``valid_from``, the export that brought a version, and
``valid_to``, the one that replaced it. So the store can be read as it stood
after any export, and earlier reports computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webkpi.operators.dedup import SESSION_KEY, by_session
from webkpi.plans.merge import WEEK_SECONDS
from webkpi.schemas import RAW_COLUMNS, RAW_SCHEMA
from webkpi.sources.store import RangedTable

HISTORY_SCHEMA = T.StructType([
    T.StructField("valid_from", T.IntegerType()), T.StructField("valid_to", T.IntegerType()), *RAW_SCHEMA.fields])


def session_history(spark: SparkSession, root: str) -> RangedTable:
    """The history table in the folder ``root``, which may be new. Its versions have the numbers of the exports."""
    return RangedTable(spark, root, HISTORY_SCHEMA, "visitId", WEEK_SECONDS)


def apply_export(history: RangedTable, rows: DataFrame, export: int) -> None:
    """Enter the raw rows of an export; one that was entered before, or an earlier one, changes nothing.

    Only the weeks that the export touches are rewritten. Rows of a session
    meet in one task, each moved once.
    """
    current = history.current_version()
    if current is not None and export <= current:
        return
    stored = history.read(ranges=history.ranges_of(rows))
    none = F.lit(None).cast("int")
    held = stored.where("valid_to is null").withColumn("arrives", F.lit(False))
    incoming = rows.select(none.alias("valid_from"), none.alias("valid_to"), *RAW_COLUMNS, F.lit(True).alias("arrives"))
    replaced = F.col("fullVisitorId").isNotNull() & F.max("arrives").over(Window.partitionBy(*SESSION_KEY))
    versions = (
        by_session(held.unionByName(incoming)).withColumn("replaced", replaced)
        .groupBy(*RAW_COLUMNS, "replaced").agg(F.min("valid_from").alias("since"), F.max("arrives").alias("arrives"))
        .select(F.coalesce("since", F.lit(export)).alias("valid_from"),
                F.when(F.col("replaced") & ~F.col("arrives"), export).alias("valid_to"), *RAW_COLUMNS))
    history.commit(stored.where("valid_to is not null").unionByName(versions), export)


def store_after(history: DataFrame, export: int) -> DataFrame:
    """The raw rows that the session store held after an export."""
    return history.where((F.col("valid_from") <= export) & (F.col("valid_to").isNull() | (F.col("valid_to") > export))).select(*RAW_COLUMNS)
