"""Runnable jobs: each takes a SparkSession and the folder holding the export tables.

The folder holds ``visit_batch_01.parquet`` (first export), ``visit_batch_02``
(second export, with late rows and repeats) and ``visit_batch_03`` (a small
third export that re-exports recent sessions). Every job reads the tables it
needs with the declared raw schema and returns a lazy DataFrame; jobs that
save files write under the cluster's shared ``spark.checkpoint.dir``. Jobs
that decode hits take a number of ``partitions`` (:func:`raw_sessions`).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.operators import decode, dedup, graph, quantiles, sequence, sessions
from webkpi.plans import (
    attribution, content, governance, history, journeys, kpis, merchandising, merge, models, monitoring, navigation, privacy,
    quality, recommendations, reports, scorecard, warehouse)
from webkpi.schemas import REPORT_SCHEMAS
from webkpi.sources import batches as src
from webkpi.sources import reports as rep
from webkpi.sources.store import RangedTable, VersionedFolder, VersionedTable
from webkpi.streaming import jobs as streaming
from webkpi.sources.workspace import new_run_dir, path_exists, stage


def raw_sessions(spark: SparkSession, source_dir: str, with_batch: bool = False, partitions: int | None = None) -> DataFrame:
    """All rows of the first two exports, repeats kept.

    An export in a single file is read, and its hits are decoded, by one or
    two tasks. ``partitions`` deals the rows over that many instead, at the
    price of a shuffle; large exports in many files need none.
    """
    rows = src.load_session_batches(spark, source_dir, (1, 2), with_batch=with_batch)
    return rows.repartition(partitions) if partitions else rows


def facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat session facts over the first two exports."""
    return sessions.session_facts(raw_sessions(spark, source_dir, with_batch=True))


# Loading and decoding ---------------------------------------------------------

def load_session_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first two exports with the declared schema, concatenated, plus ``batch``."""
    return raw_sessions(spark, source_dir, with_batch=True)


def normalize_hits(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Each session's hits rewritten from Python-literal text to strict compact JSON (NULL when invalid)."""
    return decode.normalized_hits(raw_sessions(spark, source_dir, partitions=partitions))


def decode_hits(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """One row per hit: position, number, timing, type, entrance/exit flags, page and e-commerce action."""
    return decode.hit_fields(raw_sessions(spark, source_dir, partitions=partitions))


def decode_hit_products(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """One row per product entry of a hit: SKU, name, category, price, impression flag and list."""
    return decode.product_rows(raw_sessions(spark, source_dir, partitions=partitions))


def decode_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browser, operating system, mobile flag, category, language and screen per session."""
    return decode.device_fields(raw_sessions(spark, source_dir))


def decode_geo_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continent, region, country, city and network attributes per session, as written."""
    return decode.geo_fields(raw_sessions(spark, source_dir))


def decode_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign, source, medium, keyword and ad-click details (as JSON text) per session."""
    return decode.traffic_fields(raw_sessions(spark, source_dir))


def decode_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten session measures per session, all kept as the text written."""
    return decode.totals_fields(raw_sessions(spark, source_dir))


def decode_custom_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per custom-dimension pair of a session, with its list position."""
    return decode.custom_dimension_rows(raw_sessions(spark, source_dir))


def session_kpi_leaves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat values the scorecard reads, per session, with typed measures and the year."""
    return facts(spark, source_dir).select(*sessions.KPI_LEAVES)


def revenue_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions carrying revenue text, tested before any cast, with their 32-bit revenue."""
    return sessions.revenue_sessions(facts(spark, source_dir)).select(
        "fullVisitorId", "visitId", "visitStartTime", "channelGrouping", "browser",
        "revenue_text", "revenue32")


def campaign_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions that came from a named campaign (not NULL, not exactly '(not set)')."""
    return sessions.campaign_sessions(facts(spark, source_dir)).select(
        "fullVisitorId", "visitId", "visitStartTime", "campaign")


def visitor_visit_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's sessions numbered by date over all loaded history, NULL dates first."""
    return sequence.visit_sequence(raw_sessions(spark, source_dir).select("fullVisitorId", "date"))


# The nine scorecard reports and their variants --------------------------------

def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance: revenue per marketing channel (32-bit reading), highest first."""
    return kpis.revenue_by_channel(facts(spark, source_dir))


def revenue_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance: revenue per browser, reported as device name (32-bit reading), highest first."""
    return kpis.revenue_by_device(facts(spark, source_dir))


def revenue_by_visitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance: all-time revenue per purchasing visitor (32-bit reading)."""
    return kpis.revenue_by_visitor(facts(spark, source_dir))


def conversion_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers: sessions, transactions and transactions per 100 sessions per channel."""
    return kpis.conversion_rate_by_channel(facts(spark, source_dir))


def visits_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers: session rows per year."""
    return kpis.visits_by_year(facts(spark, source_dir))


def avg_visit_time_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal processes: sessions, time on site and 100 times the mean per year."""
    return kpis.avg_visit_time_by_year(facts(spark, source_dir))


def visits_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal processes: session rows per named campaign."""
    return kpis.visits_by_campaign(facts(spark, source_dir))


def retention_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learning: distinct visitors per year and the share with a session other than their first."""
    return kpis.retention_by_year(facts(spark, source_dir))


def bounce_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learning: sessions, bounced sessions and bounces per 100 sessions per year."""
    return kpis.bounce_rate_by_year(facts(spark, source_dir))


def revenue_by_channel_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance: true revenue per channel, reading revenue as a 64-bit integer."""
    return kpis.revenue_by_channel(facts(spark, source_dir), revenue_type="bigint")


def revenue_by_device_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance: revenue per device category (32-bit reading), highest first."""
    return kpis.revenue_by_device(facts(spark, source_dir), by="deviceCategory")


def mean_visit_time_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal processes: the true mean time on site per year."""
    return kpis.mean_visit_time_by_year(facts(spark, source_dir))


def conversion_rate_by_channel_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers: the channel conversion report split by year."""
    return kpis.conversion_rate_by_channel(facts(spark, source_dir), by_year=True).select(
        "year", "channelGrouping", "total_visits", "total_conversions", "conversion_rate")


def top_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten named campaigns with the most sessions."""
    return kpis.top_campaigns(facts(spark, source_dir))


# Revenue distribution -----------------------------------------------------------

def visitor_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of revenue per visitor."""
    return quantiles.summary_statistics(revenue_by_visitor(spark, source_dir), "totalRevenue")


def visitor_revenue_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier count of revenue per visitor."""
    return quantiles.box_statistics(revenue_by_visitor(spark, source_dir), "totalRevenue")


def visitor_revenue_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors whose revenue lies beyond the box-plot whiskers."""
    return quantiles.outliers(revenue_by_visitor(spark, source_dir), "totalRevenue")


def approx_visitor_revenue_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of revenue per visitor from a mergeable sketch (rank error 1/10,000)."""
    return quantiles.approx_summary(revenue_by_visitor(spark, source_dir), "totalRevenue")


def report_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the campaign report as CSV, then read the saved files back typed."""
    path = new_run_dir(spark, "report_csv_round_trip") + "/visits_by_campaign"
    rep.write_report_csv(visits_by_campaign(spark, source_dir), path)
    return rep.read_report_csv(spark, path, REPORT_SCHEMAS["visits_by_campaign"])


def dashboard_revenue_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save revenue per visitor as CSV, read it back, and summarize it with box-plot numbers."""
    path = new_run_dir(spark, "dashboard_revenue_statistics") + "/revenue_by_visitor"
    rep.write_report_csv(revenue_by_visitor(spark, source_dir), path)
    saved = rep.read_report_csv(spark, path, REPORT_SCHEMAS["revenue_by_visitor"])
    return dashboard_statistics(saved)


def dashboard_statistics(per_visitor: DataFrame) -> DataFrame:
    """Summary statistics and box-plot numbers of a saved revenue-per-visitor report."""
    return quantiles.distribution(per_visitor, "totalRevenue")


# Data quality, repeats and the session store -----------------------------------

def all_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows of all three exports, tagged with their batch number."""
    return src.load_session_batches(spark, source_dir, (1, 2, 3), with_batch=True)


def raw_session_validation(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Per export and check: rows failing each structural and business check."""
    rows = all_batches(spark, source_dir)
    rows = rows.repartition(partitions) if partitions else rows
    return quality.raw_session_validation(rows, [1, 2, 3])


def quarantine_bad_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save quarantined rows with their reasons and the clean rows as two tables; return the first.

    One pass: every row is checked once and written under ``quarantined=true``
    or ``quarantined=false``, the two folders being the two tables.
    """
    run = new_run_dir(spark, "quarantine_bad_sessions")
    flagged = quality.with_reasons(all_batches(spark, source_dir))
    (flagged.withColumn("quarantined", F.size("reasons") > 0)
     .write.partitionBy("quarantined").parquet(f"{run}/split"))
    if not path_exists(spark, f"{run}/split/quarantined=true"):
        return spark.createDataFrame([], flagged.schema)
    return spark.read.parquet(f"{run}/split/quarantined=true")


def clean_sessions(spark: SparkSession, quarantine_run: str) -> DataFrame:
    """The clean table of a quarantine run (the rows that passed every check)."""
    path = f"{quarantine_run}/split/quarantined=false"
    if not path_exists(spark, path):
        schema = spark.read.parquet(f"{quarantine_run}/split").drop("reasons", "quarantined").schema
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("reasons")


def session_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the first two exports without exact repeats, and return the saved table."""
    table = VersionedTable(spark, new_run_dir(spark, "session_dedup"))
    table.commit(dedup.distinct_rows(raw_sessions(spark, source_dir)))
    return table.read()


def merge_batch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the session store from the first two exports, then upsert the third."""
    return _merged_store(spark, source_dir).read()


def _merged_store(spark: SparkSession, source_dir: str) -> RangedTable:
    """The session store: version 0 holds the first two exports, version 1 all three."""
    store = merge.session_store(spark, new_run_dir(spark, "merge_batch_upsert"))
    merge.apply_batches(store, src.load_session_batches(spark, source_dir, (1, 2)))
    merge.apply_batches(store, src.load_session_batches(spark, source_dir, (3,)))
    return store


def refreshed_revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel revenue over the merged store: each session once, in its latest version."""
    merged = merge_batch_upsert(spark, source_dir).withColumnRenamed("source_batch", "batch")
    return kpis.revenue_by_channel(sessions.session_facts(merged))


def late_and_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export: rows, repeats within it, repeats of earlier exports and late rows."""
    return quality.late_and_repeated_rows(all_batches(spark, source_dir))


def visitor_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor ids written in several spellings that differ only by leading zeros."""
    return quality.visitor_id_variants(raw_sessions(spark, source_dir))


def revenue_overflow_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: how much revenue the 32-bit reading loses to large or malformed values."""
    return quality.revenue_overflow_audit(facts(spark, source_dir))


def session_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session keys exported in more than one differing version, with their exports."""
    return dedup.version_conflicts(all_batches(spark, source_dir))


# Further reports -----------------------------------------------------------------

def daily_sessions_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions, visitors, transactions and true revenue per channel."""
    return reports.daily_sessions_by_channel(facts(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: main continent, sessions, buying sessions and true revenue."""
    return reports.revenue_by_country(facts(spark, source_dir))


def revenue_by_source_medium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition: sessions, bounces, transactions and revenue per source and medium."""
    return reports.revenue_by_source_medium(facts(spark, source_dir))


def sessions_by_device_category_and_os(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technology: sessions, visitors and bounce rate per device category and system."""
    return reports.sessions_by_device_category_and_os(facts(spark, source_dir))


def new_vs_returning_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers: sessions flagged new by the export against returning ones, per year."""
    return reports.new_vs_returning_by_year(facts(spark, source_dir))


def visitor_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per visitor: visits, first and last date, active years and totals."""
    return reports.visitor_lifetime_summary(facts(spark, source_dir))


def cohort_retention_by_first_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the visitors first seen in a month, how many are active in each later month."""
    return reports.cohort_retention_by_first_month(facts(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of purchasing visitors."""
    return reports.rfm_segments(facts(spark, source_dir))


def approx_distinct_visitors_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct visitors per year from a HyperLogLog++ sketch (about 1% standard error)."""
    return facts(spark, source_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("fullVisitorId", 0.01).alias("approx_visitors"))


# Content, navigation and merchandising ----------------------------------------------

def page_views_by_path(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Content: page views and viewing sessions per host and path."""
    return content.page_views_by_path(raw_sessions(spark, source_dir, partitions=partitions))


def landing_page_bounce_rate(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Landing pages: sessions and bounce rate per entry page."""
    return content.landing_page_bounce_rate(raw_sessions(spark, source_dir, partitions=partitions))


def exit_pages(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Exit pages: how often each page is the last one viewed, against its page views."""
    return content.exit_pages(raw_sessions(spark, source_dir, partitions=partitions))


def ecommerce_funnel(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Shopping funnel: sessions reaching product view, cart, checkout and purchase."""
    return content.ecommerce_funnel(raw_sessions(spark, source_dir, partitions=partitions))


def product_detail_views_by_sku(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Merchandising: product detail views and viewing sessions per SKU."""
    return content.product_detail_views_by_sku(raw_sessions(spark, source_dir, partitions=partitions))


def product_impressions_by_sku(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Merchandising: list impressions per list and SKU with the mean position."""
    return content.product_impressions_by_sku(raw_sessions(spark, source_dir, partitions=partitions))


def hourly_hit_profile(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Traffic profile: hits per hour of day and hit type."""
    return content.hourly_hit_profile(raw_sessions(spark, source_dir, partitions=partitions))


def site_search_terms(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Site search: searches and searching sessions per normalized term."""
    return content.site_search_terms(raw_sessions(spark, source_dir, partitions=partitions))


def session_page_paths(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Per session, the ordered list of pages viewed."""
    return content.page_path_lists(raw_sessions(spark, source_dir, partitions=partitions))


def next_page_transitions(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Navigation graph: moves from one page view to the next within sessions."""
    return content.next_page_transitions(raw_sessions(spark, source_dir, partitions=partitions))


# The whole batch job ----------------------------------------------------------------

def scorecard_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the scorecard over the first two exports; save nine CSV reports; return the manifest.

    Reports in ``out_dir`` are replaced; without it, each run has a folder of its own.
    """
    return scorecard.run_scorecard(
        spark, raw_sessions(spark, source_dir), out_dir or new_run_dir(spark, "scorecard_reports"))


# Streaming ---------------------------------------------------------------------------

def streaming_visits_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the first two exports into yearly session counts; return the final counts."""
    work = new_run_dir(spark, "streaming_visits_by_year")
    rows = streaming.export_stream(spark, source_dir, (1, 2))
    return streaming.visits_by_year(spark, rows, work).select("year", "total_visits")


def streaming_revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the first two exports into revenue per channel; return the final totals."""
    work = new_run_dir(spark, "streaming_revenue_by_channel")
    rows = streaming.export_stream(spark, source_dir, (1, 2))
    return streaming.revenue_by_channel(spark, rows, work).select("channelGrouping", "totalRevenue")


def streaming_session_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the first two exports, emitting each distinct row once; return the output."""
    work = new_run_dir(spark, "streaming_session_dedup")
    rows = streaming.export_stream(spark, source_dir, (1, 2))
    return streaming.session_dedup(spark, rows, work)


def streaming_daily_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the first two exports into daily sessions and visitors; return the days."""
    work = new_run_dir(spark, "streaming_daily_active_visitors")
    rows = streaming.export_stream(spark, source_dir, (1, 2))
    return streaming.daily_active_visitors(spark, rows, work)


def streaming_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all three exports into the session store; return the final store."""
    work = new_run_dir(spark, "streaming_merge_upsert")
    rows = streaming.export_stream(spark, source_dir, (1, 2, 3))
    return streaming.merge_upsert(spark, rows, work)


# Sketches, graphs, attribution and models ---------------------------------------------

def approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages with about 1% of page views or more, from one pass with a sketch of the most frequent ones."""
    return content.frequent_pages(content.page_view_paths(raw_sessions(spark, source_dir)))


def page_rank_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of shop pages over the page-to-page navigation graph."""
    t = content.next_page_transitions(raw_sessions(spark, source_dir))
    edges = t.where(F.col("from_path").isNotNull() & F.col("to_path").isNotNull()
                    & (F.col("from_path") != F.col("to_path")))
    return graph.pagerank(edges, "from_path", "to_path", "transitions").select(
        F.col("node").alias("pagePath"), "rank")


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions credited to channels by their removal effect in a Markov chain."""
    return attribution.markov_attribution(spark, facts(spark, source_dir))


def visitor_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural visitor segments from k-means on lifetime profiles."""
    return models.visitor_segments(facts(spark, source_dir))


def purchase_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out sessions scored by a logistic purchase-propensity model."""
    return models.purchase_propensity(facts(spark, source_dir))


def visitor_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the first export's behaviour; labels are revenue in the second export's own period."""
    f = facts(spark, source_dir)
    first = f.where(F.col("batch") == 1)
    first_end = first.agg(F.max("date")).scalar()
    second = f.where((F.col("batch") == 2) & (F.col("date") > first_end))
    return models.revenue_forecast(first, second)


def revenue_by_channel_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year and channel under the 32-bit and the 64-bit reading."""
    return reports.revenue_by_channel_and_year(facts(spark, source_dir))


def session_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per device category and time-on-site bucket."""
    return reports.session_duration_histogram(facts(spark, source_dir))


def content_reports(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """Decode the hits of the first two exports once and save the ten content reports; return the manifest."""
    out = new_run_dir(spark, "content_reports")
    return content.run_content_reports(spark, raw_sessions(spark, source_dir, partitions=partitions), out)


def weekly_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly distinct visitors per channel and the share active in the week before."""
    return reports.weekly_active_visitors(facts(spark, source_dir))


# Products, journeys, governance and the load job ---------------------------------------

def automated_traffic_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of automated visitors per channel, with conversion and bounce rates of the others."""
    return reports.automated_traffic_by_channel(facts(spark, source_dir))


def checkout_abandonment_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the sessions that add it to the cart and the share that buy nothing."""
    return merchandising.checkout_abandonment_by_product(spark.read.parquet(f"{source_dir}/cart_visits.parquet"))


def products_viewed_together(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    """For each product, the five others most often viewed in the same session."""
    return merchandising.products_viewed_together(raw_sessions(spark, source_dir, partitions=partitions))


def purchase_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every purchase, the visits and the time it took, and the channels at both ends."""
    return journeys.purchase_journeys(raw_sessions(spark, source_dir, with_batch=True))


def hits_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export, how often the session totals differ from the hits delivered beside them."""
    return governance.hits_totals_reconciliation(all_batches(spark, source_dir), [1, 2, 3])


def shareable_sessions(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Save a session table for outside analysts, visitors as pseudonyms; return the saved table.

    The same secret ``key`` gives the same pseudonyms in every run. Without
    one, a new random key is used and forgotten.
    """
    return stage(governance.shareable_sessions(raw_sessions(spark, source_dir), key or secrets.token_bytes(32)),
                 "shareable_sessions")


def session_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save typed session, hit and product tables by month from all three exports; return their row counts."""
    return warehouse.load_warehouse(spark, all_batches(spark, source_dir), new_run_dir(spark, "session_warehouse"))


def scorecard_refresh_changes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the third export, save the refreshed scorecard and return every figure that changed.

    Reports in ``out_dir`` are replaced; without it, each run has a folder of its own.
    """
    store = _merged_store(spark, source_dir)
    return scorecard.refresh_scorecard(
        spark, store.read(version=0), store.read(version=1), out_dir or new_run_dir(spark, "scorecard_refresh"))


# History, monitoring and drill-down ----------------------------------------------------

def session_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save every version of every session with the exports that it was valid for; return the saved table."""
    table = history.session_history(spark, new_run_dir(spark, "session_history"))
    for export in (1, 2, 3):
        history.apply_export(table, src.load_session_batches(spark, source_dir, (export,), with_batch=False), export)
    return table.read()


def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, visitors, transactions and revenue by year, channel, device category and country, with all subtotals."""
    return reports.kpi_cube(facts(spark, source_dir))


def time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days until visitors first purchase, per channel of their first session, those still to buy included."""
    return journeys.time_to_first_purchase(raw_sessions(spark, source_dir, with_batch=True))


def unusual_days_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and day, whether the sessions differ strongly from the same weekday of the eight weeks before."""
    return monitoring.unusual_days_by_channel(raw_sessions(spark, source_dir))


def rolling_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save one visitor sketch per day and channel for each export; estimate the visitors of every 28 days from them."""
    first, second = (
        stage(monitoring.daily_visitor_summaries(src.load_session_batches(spark, source_dir, (export,))), "daily_visitors")
        for export in (1, 2))
    return monitoring.rolling_active_visitors(first.union(second))


def field_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the list of every field inside the exports' serialized columns; return the saved table."""
    return stage(governance.field_catalogue(all_batches(spark, source_dir)), "field_catalogue")


def expire_inactive_visitors(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save all exports and cart visits without visitors not seen for 14 months; return what was removed."""
    names = ["visit_batch_01", "visit_batch_02", "visit_batch_03", "cart_visits"]
    tables = {name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name in names}
    return privacy.expire_inactive_visitors(tables, out_dir or new_run_dir(spark, "expire_inactive_visitors"))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the products that visitors left in the cart, with what they spent before; return the saved list."""
    visits = spark.read.parquet(f"{source_dir}/cart_visits.parquet")
    return stage(merchandising.abandoned_carts(visits, merge_batch_upsert(spark, source_dir)), "abandoned_carts")


def frequent_page_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page sequences that at least 2% of the sessions follow, and how many of those sessions purchase."""
    return navigation.frequent_page_sequences(raw_sessions(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save ten products for each visitor, and how often such recommendations are right; return the first.

    The tables ``recommendations`` and ``quality`` lie in ``VersionedFolder(spark, out_dir).path()``,
    where they replace earlier ones; without ``out_dir``, each run has a folder of its own.
    """
    saved = VersionedFolder(spark, out_dir or new_run_dir(spark, "product_recommendations"))
    out = saved.new_path()
    views = stage(recommendations.product_views(raw_sessions(spark, source_dir)), "product_views")
    recommendations.recommendation_quality(views).write.parquet(f"{out}/quality")
    recommendations.product_recommendations(views).write.parquet(f"{out}/recommendations")
    saved.publish(out)
    return spark.read.parquet(f"{out}/recommendations")
