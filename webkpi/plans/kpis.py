"""The scorecard's KPI reports and their variants.

Each report is a ``DataFrame -> DataFrame`` transform over the flat session
facts of :func:`webkpi.operators.sessions.session_facts` (or any DataFrame
with the same columns). The defaults follow the scorecard's established
definitions, including their odd choices; keyword arguments give corrected forms:

* revenue is read as a 32-bit integer, so purchases above 2,147,483,647 drop
  out (``revenue_type='bigint'`` gives true totals);
* "device" means the browser (``by='deviceCategory'`` groups by category);
* average visit time is 100 times the mean (``factor=1`` gives the mean).

Every report is a single grouped aggregation: partial aggregation runs before
the shuffle, so a hot channel, year or visitor costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webkpi.functions.measures import rounded_ratio
from webkpi.operators.sessions import campaign_sessions, revenue_sessions

_REVENUE = {"int": "revenue32", "bigint": "revenue64"}


def _sorted_by_revenue(report: DataFrame, key: str) -> DataFrame:
    return report.orderBy(F.col("totalRevenue").desc_nulls_last(), F.col(key).asc_nulls_last())


def revenue_by_key(facts: DataFrame, key: str, name: str | None = None,
                   revenue_type: str = "int", sort: bool = True) -> DataFrame:
    """Total revenue per value of ``key`` over sessions with revenue text.

    A group whose every value is unreadable keeps a NULL total.
    """
    name = name or key
    report = (
        revenue_sessions(facts)
        .groupBy(F.col(key).alias(name))
        .agg(F.sum(_REVENUE[revenue_type]).cast("bigint").alias("totalRevenue"))
    )
    return _sorted_by_revenue(report, name) if sort else report


def revenue_by_channel(facts: DataFrame, revenue_type: str = "int") -> DataFrame:
    """Finance: revenue per marketing channel, highest first."""
    return revenue_by_key(facts, "channelGrouping", revenue_type=revenue_type)


def revenue_by_device(facts: DataFrame, by: str = "browser", revenue_type: str = "int") -> DataFrame:
    """Finance: revenue per browser, reported as ``deviceName``, highest first.

    ``by='deviceCategory'`` groups by desktop/mobile/tablet instead, and names
    the column after the field.
    """
    name = "deviceName" if by == "browser" else by
    return revenue_by_key(facts, by, name, revenue_type=revenue_type)


def revenue_by_visitor(facts: DataFrame, revenue_type: str = "int") -> DataFrame:
    """Finance: all-time revenue per purchasing visitor; one row per buyer, unsorted."""
    return revenue_by_key(facts, "fullVisitorId", revenue_type=revenue_type, sort=False)


def conversion_rate_by_channel(facts: DataFrame, by_year: bool = False) -> DataFrame:
    """Customers: sessions, transactions and transactions per 100 sessions per channel.

    The rate counts transactions, not converting sessions, so it can pass
    100; a channel without transactions has NULL conversions and rate.
    """
    keys = ["year", "channelGrouping"] if by_year else ["channelGrouping"]
    return (
        facts.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_visits"),
             F.sum("transactions").cast("bigint").alias("total_conversions"))
        .withColumn("conversion_rate", rounded_ratio("total_conversions", "total_visits", 100))
    )


def visits_by_year(facts: DataFrame) -> DataFrame:
    """Customers: session rows per year (``totals.visits`` is not read)."""
    return facts.groupBy("year").agg(F.count(F.lit(1)).alias("total_visits"))


def visit_time_by_year(facts: DataFrame, factor: float = 100, rate_name: str = "avg_visit_time") -> DataFrame:
    """Internal processes: sessions, total time on site and ``factor`` times the mean.

    Sessions without a duration count in the denominator. The scorecard's
    report uses ``factor=100``.
    """
    return (
        facts.groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_visits"),
             F.sum("time_on_site").cast("bigint").alias("total_visitDuration"))
        .withColumn(rate_name, rounded_ratio("total_visitDuration", "total_visits", factor))
    )


def avg_visit_time_by_year(facts: DataFrame) -> DataFrame:
    """Internal processes: 100 times the mean time on site per year, as the scorecard reports it."""
    return visit_time_by_year(facts, 100, "avg_visit_time")


def mean_visit_time_by_year(facts: DataFrame) -> DataFrame:
    """Internal processes: the true mean time on site per year (missing durations count as 0)."""
    return visit_time_by_year(facts, 1, "mean_visit_time")


def visits_by_campaign(facts: DataFrame) -> DataFrame:
    """Internal processes: session rows per named campaign; no limit, no order."""
    return campaign_sessions(facts).groupBy("campaign").agg(F.count(F.lit(1)).alias("count"))


def top_campaigns(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named campaigns with the most sessions, ties by campaign text."""
    order = [F.col("count").desc(), F.col("campaign").asc()]
    # Each task keeps its own top k before one task merges them; only k rows get numbered.
    top = visits_by_campaign(facts).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "campaign", "count")


def bounce_rate_by_year(facts: DataFrame) -> DataFrame:
    """Learning: sessions, the bounce total (a double, as summed from text) and bounces per 100."""
    return (
        facts.groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_sessions"),
             F.sum("bounces_double").alias("total_sessions_with_bounce"))
        .withColumn("bounce_rate", rounded_ratio("total_sessions_with_bounce", "total_sessions", 100))
    )


def retention_by_year(facts: DataFrame) -> DataFrame:
    """Learning: per year, distinct visitors and the share with a session other than their first.

    Sessions are numbered per visitor by date over all loaded history (NULL
    dates first); a visitor is recurrent in a year when a session that year
    has a number above 1. That holds exactly when the visitor has two or
    more sessions that year, or when their first-ever session falls in
    another year, so no per-visitor sort is needed:

    1. count sessions per (visitor, year), keeping the earliest date and
       whether a date is NULL - partial aggregation absorbs hot visitors;
    2. per visitor (a handful of rows, one per year) find the year of the
       first-ever session;
    3. count per year.

    NULL visitors are not counted; a year holding only them has a NULL rate.
    """
    per_year = facts.groupBy("fullVisitorId", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("min_date"),
    )
    w = Window.partitionBy("fullVisitorId")
    has_null_date = F.max(F.col("year").isNull().cast("int")).over(w) == 1
    first_date = F.min("min_date").over(w)
    first_year = F.when(~has_null_date, F.substring(first_date.cast("string"), 1, 4).try_cast("int"))
    flagged = per_year.withColumn(
        "recurrent",
        (F.col("n") > 1) | ~first_year.eqNullSafe(F.col("year")),
    )
    visitor = F.col("fullVisitorId")
    return (
        flagged.groupBy("year")
        .agg(F.count(visitor).alias("total_unique_visitors"),
             F.count(F.when(F.col("recurrent"), visitor)).alias("total_recurrent_visitors"))
        .withColumn("retention_rate", rounded_ratio("total_recurrent_visitors", "total_unique_visitors"))
    )
