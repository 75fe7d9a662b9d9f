"""The load job: raw exports in; typed session, hit and product tables by month out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.operators.decode import HIT_FIELDS, PRODUCT_FIELDS, hit_fields, normalize_hits_text, parse_hits, product_rows
from webkpi.operators.dedup import latest_versions
from webkpi.operators.sessions import KPI_LEAVES, session_facts
from webkpi.plans.quality import with_reasons
from webkpi.sources.store import VersionedTable
from webkpi.sources.workspace import stage


def load_warehouse(spark: SparkSession, exports: DataFrame, out_dir: str) -> DataFrame:
    """Save the tables ``sessions``, ``hits``, ``products`` and ``quarantine`` under ``out_dir``.

    Rows that fail a quarantine check are set aside first, so that a damaged
    re-export never replaces a good session. The others are merged, and their
    hits, rewritten once for the checks, are decoded once for all tables. Each table is partitioned by
    ``month`` and replaced as a whole: readers see its old or its new state,
    and running the job again completes what a stopped run left out.

    Returns the manifest: ``table_name, month, row_count``.
    """
    month = (F.col("date") / 100).cast("int").alias("month")
    rewritten = exports.withColumn("hits_json", normalize_hits_text())
    checked = stage(with_reasons(rewritten).withColumn("bad", F.size("reasons") > 0), "warehouse")
    merged = latest_versions(checked.where("not bad"), also=["hits_json"]).withColumnRenamed("source_batch", "batch")
    hits = merged.select("*", parse_hits(*HIT_FIELDS, *PRODUCT_FIELDS, json=F.col("hits_json")).alias("hit_list"))
    decoded = stage(session_facts(hits, "hit_list").select(*KPI_LEAVES, "hit_list", month), "warehouse")
    tables = {
        "sessions": decoded.drop("hit_list"),
        "hits": hit_fields(decoded, extra=["month"]),
        "products": product_rows(decoded, extra=["month"]),
        "quarantine": checked.where("bad").drop("bad", "hits_json").withColumn("month", month),
    }
    counts = []
    for name, rows in tables.items():
        table = VersionedTable(spark, f"{out_dir}/{name}")
        table.commit(rows.hint("rebalance", "month"), partition_by=["month"])
        counts.append(table.read(schema=rows.schema).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "month", "row_count"))
    return reduce(DataFrame.unionByName, counts)
