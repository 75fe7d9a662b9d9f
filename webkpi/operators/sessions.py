"""Flat session facts and the filters the reports share.

``session_facts`` projects a raw session to the flat values every report
reads. It is lazy: a report that reads two of them makes Spark scan two raw
columns and decode only the JSON fields behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.functions.measures import text_as_double, whole_int, year_of
from webkpi.operators.decode import parse_device, parse_geo_network, parse_totals, parse_traffic_source

# Columns of the flat projection that the scorecard reports read.
KPI_LEAVES = [
    "batch", "fullVisitorId", "visitId", "visitStartTime", "date", "year", "channelGrouping",
    "browser", "campaign", "revenue_text", "revenue32", "revenue64", "transactions",
    "time_on_site", "bounces",
]


def session_facts(raw: DataFrame, *extra: str) -> DataFrame:
    """Flat per-session values: keys, date and year, dimensions and typed measures.

    Measures are read from the decoded ``totals`` text: ``revenue32`` and the
    counts as 32-bit integers, ``revenue64`` as a 64-bit integer, each NULL
    when absent or not a plain whole number; ``bounces_double`` reads the
    bounce text as a double, as the bounce report sums it. ``extra`` columns are
    passed on.
    """
    device, geo, traffic, totals = parse_device(), parse_geo_network(), parse_traffic_source(), parse_totals()
    revenue = totals.getField("transactionRevenue")
    batch = [F.col("batch")] if "batch" in raw.columns else [F.lit(None).cast("int").alias("batch")]
    return raw.select(
        *batch,
        "fullVisitorId", "visitId", "visitStartTime", "visitNumber", "date",
        year_of("date").alias("year"),
        "channelGrouping",
        device.getField("browser").alias("browser"),
        device.getField("deviceCategory").alias("deviceCategory"),
        device.getField("operatingSystem").alias("operatingSystem"),
        device.getField("isMobile").alias("isMobile"),
        geo.getField("country").alias("country"),
        geo.getField("continent").alias("continent"),
        traffic.getField("campaign").alias("campaign"),
        traffic.getField("source").alias("source"),
        traffic.getField("medium").alias("medium"),
        revenue.alias("revenue_text"),
        whole_int(revenue, "int").alias("revenue32"),
        whole_int(revenue, "bigint").alias("revenue64"),
        whole_int(totals.getField("transactions"), "int").alias("transactions"),
        whole_int(totals.getField("timeOnSite"), "int").alias("time_on_site"),
        whole_int(totals.getField("bounces"), "int").alias("bounces"),
        totals.getField("bounces").alias("bounces_text"),
        text_as_double(totals.getField("bounces")).alias("bounces_double"),
        totals.getField("newVisits").alias("new_visits_text"),
        whole_int(totals.getField("hits"), "int").alias("hit_count"),
        whole_int(totals.getField("pageviews"), "int").alias("pageviews"),
        *extra,
    )


def kpi_leaves(raw: DataFrame) -> DataFrame:
    """The flat fields the nine scorecard reports read, one row per session."""
    return session_facts(raw).select(*KPI_LEAVES)


def revenue_sessions(facts: DataFrame) -> DataFrame:
    """Sessions that carry revenue text, whatever it holds, tested before any cast."""
    return facts.where(F.col("revenue_text").isNotNull())


def campaign_sessions(facts: DataFrame) -> DataFrame:
    """Sessions from a named campaign: not NULL and not exactly ``(not set)``."""
    return facts.where(F.col("campaign") != F.lit("(not set)"))
