"""Monitoring over time: days that stand out, and visitors active in a moving period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.functions.measures import calendar_day

_WEEKS = 8
#: Sketches of 2^14 buckets have a standard error of 0.8%.
_SKETCH_SIZE = 14


def _date_number(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("int")


def _median(eight: Column) -> Column:
    ordered = F.sort_array(eight)
    return (ordered[_WEEKS // 2 - 1] + ordered[_WEEKS // 2]) / 2.0


def unusual_days_by_channel(raw: DataFrame, factor: float = 5) -> DataFrame:
    """For every channel and day, whether the sessions differ strongly from the same weekday before.

    The usual level is the median of the eight weeks before, its spread the
    median distance from that; a few odd days in the past move neither. A day
    is ``unusual`` beyond ``factor`` times the spread, which counts as one at
    least. Days without any session count as 0, so that outages show. The first
    56 days have no past to compare with and no rows.
    """
    counts = (raw.select("channelGrouping", calendar_day().alias("day")).where("day is not null")
              .groupBy("channelGrouping", "day").agg(F.count(F.lit(1)).alias("sessions")))
    # From here on, one row per channel and day, however many sessions there are.
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every_day = counts.select("channelGrouping").distinct().select("channelGrouping", calendar.alias("day"), F.lit(0).alias("sessions"))
    daily = counts.union(every_day).groupBy("channelGrouping", "day").agg(F.sum("sessions").alias("sessions"))
    by_day = Window.partitionBy("channelGrouping").orderBy("day")
    before = daily.withColumn("past", F.array(*(F.lag("sessions", 7 * week).over(by_day) for week in range(1, _WEEKS + 1))))
    usual = before.where(F.col("past")[_WEEKS - 1].isNotNull()).withColumn("expected", _median(F.col("past")))
    spread = usual.withColumn("spread", _median(F.transform("past", lambda n: F.abs(n - F.col("expected")))))
    unusual = F.abs(F.col("sessions") - F.col("expected")) > factor * F.greatest("spread", F.lit(1.0))
    return spread.select("channelGrouping", _date_number(F.col("day")).alias("date"), "sessions", "expected", "spread", unusual.alias("unusual"))


def daily_visitor_summaries(raw: DataFrame) -> DataFrame:
    """One sketch of the visitors per day and channel: ``day, channelGrouping, visitors``.

    Sketches merge without counting a visitor twice, so those of several
    exports can lie side by side in one table.
    """
    return (raw.select("channelGrouping", "fullVisitorId", calendar_day().alias("day"))
            .where("day is not null and fullVisitorId is not null").groupBy("day", "channelGrouping")
            .agg(F.hll_sketch_agg("fullVisitorId", _SKETCH_SIZE).alias("visitors")))


def visitors_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated visitors per channel from one day to another (``yyyy-MM-dd``, both included)."""
    return (summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .groupBy("channelGrouping").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors")))


def rolling_active_visitors(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimated visitors of the last ``days`` days, for every day, per channel and over all channels.

    Reads saved summaries alone. Each is handed to the ``days`` days that it
    counts for, up to the latest one.
    """
    latest = summaries.agg(F.max("day")).first()[0]
    counting = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(latest).cast("date"))))
    handed = summaries.select("channelGrouping", "visitors", counting.alias("day"))
    merged = handed.groupBy("day", "channelGrouping").agg(F.hll_union_agg("visitors").alias("visitors"))
    overall = merged.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors")).withColumn("channelGrouping", F.lit(None))
    both = merged.withColumn("all_channels", F.lit(False)).unionByName(overall.withColumn("all_channels", F.lit(True)))
    return both.select(_date_number(F.col("day")).alias("date"), "channelGrouping", "all_channels",
                       F.hll_sketch_estimate("visitors").alias("approx_visitors"))
