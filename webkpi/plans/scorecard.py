"""The scorecard batch job: raw export batches in, nine KPI reports out.

1. Read the batches with the declared raw schema (Parquet or CSV).
2. Decode only what the reports read and stage those flat values once as a
   Parquet table in the shared folder - one pass over the raw text instead of
   nine, and a cut in lineage, so a lost executor recomputes from the staged
   table rather than from the raw export.
3. Compute the nine reports from the staged table and save each as CSV,
   written by the executors (never gathered to one task); the nine save jobs
   are submitted together so their stages overlap.
4. Read each saved report back with its declared schema and count its rows
   for the manifest.

The nine reports replace earlier ones together, once all are saved
(:class:`webkpi.sources.store.VersionedFolder`). After a stop the earlier nine
stay current until a rerun is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.operators.sessions import session_facts
from webkpi.plans import kpis
from webkpi.schemas import REPORT_SCHEMAS
from webkpi.sources.reports import read_report_csv, write_report_csv
from webkpi.sources.store import VersionedFolder
from webkpi.sources.workspace import stage

# Report name -> (scorecard perspective, transform over the staged session facts).
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "revenue_by_channel": ("finance", kpis.revenue_by_channel),
    "revenue_by_device": ("finance", kpis.revenue_by_device),
    "revenue_by_visitor": ("finance", kpis.revenue_by_visitor),
    "conversion_rate_by_channel": ("customers", kpis.conversion_rate_by_channel),
    "visits_by_year": ("customers", kpis.visits_by_year),
    "avg_visit_time_by_year": ("internal_processes", kpis.avg_visit_time_by_year),
    "visits_by_campaign": ("internal_processes", kpis.visits_by_campaign),
    "retention_by_year": ("learning_growth", kpis.retention_by_year),
    "bounce_rate_by_year": ("learning_growth", kpis.bounce_rate_by_year),
}

# The flat values the nine reports read.
STAGED_COLUMNS = [
    "fullVisitorId", "date", "year", "channelGrouping", "browser", "campaign", "revenue_text",
    "revenue32", "revenue64", "transactions", "time_on_site", "bounces_double",
]


def stage_facts(raw: DataFrame) -> DataFrame:
    """Decode the report inputs once, save them as Parquet and return the saved table."""
    return stage(session_facts(raw).select(*STAGED_COLUMNS), "scorecard")


def run_scorecard(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Compute and save the nine reports under ``out_dir``, replacing earlier ones; return the manifest.

    ``VersionedFolder(spark, out_dir).path()`` is where they lie. Manifest
    columns: perspective, report and row_count (rows saved).
    """
    return _save_reports(spark, stage_facts(raw), out_dir)


def _save_reports(spark: SparkSession, staged: DataFrame, out_dir: str) -> DataFrame:
    reports = VersionedFolder(spark, out_dir)
    out = reports.new_path()

    def save(name: str) -> None:
        write_report_csv(REPORTS[name][1](staged), f"{out}/{name}")

    # The nine writes are independent jobs; submitting them together lets
    # Spark run their stages side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        list(pool.map(save, REPORTS))
    reports.publish(out)
    saved = [
        read_report_csv(spark, f"{out}/{name}", REPORT_SCHEMAS[name]).select(
            F.lit(perspective).alias("perspective"), F.lit(name).alias("report"))
        for name, (perspective, _) in REPORTS.items()
    ]
    # One job counts the rows of all nine saved reports.
    counted = saved[0]
    for df in saved[1:]:
        counted = counted.unionByName(df)
    manifest = counted.groupBy("perspective", "report").agg(F.count(F.lit(1)).alias("row_count"))
    found = {r["report"]: r["row_count"] for r in manifest.collect()}
    rows = [(p, n, int(found.get(n, 0))) for n, (p, _) in REPORTS.items()]
    return spark.createDataFrame(rows, "perspective string, report string, row_count bigint")


def _figures(staged: DataFrame, column: str) -> DataFrame:
    """Every number of the nine reports in a row of its own, as ``report, item, measure`` and ``column``.

    Computed, not read from the saved reports: CSV has one form for NULL and for empty text.
    """
    figures = []
    for name, (_, compute) in REPORTS.items():
        report = compute(staged)
        item, *measures = report.columns
        figures.append(report.select(F.lit(name).alias("report"), F.col(item).cast("string").alias("item"), F.inline(F.array(*(
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias(column)) for m in measures)))))
    return reduce(DataFrame.unionByName, figures)


def refresh_scorecard(spark: SparkSession, earlier: DataFrame, current: DataFrame, out_dir: str) -> DataFrame:
    """Save the scorecard over ``current``; return each figure that differs from that over ``earlier``.

    The reports under ``out_dir`` are replaced. The earlier figures are
    computed anew from their sessions, so a rerun after a stop gives the same
    list. Columns: ``report, item, measure, before, after``; an item that one
    side lacks has NULL there.
    """
    before, after = stage_facts(earlier), stage_facts(current)
    _save_reports(spark, after, out_dir)
    none = F.lit(None).cast("double")
    both = _figures(before, "before").withColumn("after", none).unionByName(_figures(after, "after").withColumn("before", none))
    changes = both.groupBy("report", "item", "measure").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return changes.where(~F.col("before").eqNullSafe(F.col("after")))
