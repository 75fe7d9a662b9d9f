"""Purchase journeys: the visits that lead to each purchase, and the time until the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webkpi.functions.measures import whole_int
from webkpi.operators.decode import SESSION_KEYS, parse_totals
from webkpi.sources.workspace import stage

_SECONDS_PER_DAY = 86_400


def _sessions(raw: DataFrame) -> DataFrame:
    """One row per session of a known visitor, in the version of the latest export, with whether it ``buys``."""
    totals = parse_totals()
    version = F.struct(
        "batch", F.col("channelGrouping").alias("channel"),
        F.coalesce(whole_int(totals.getField("transactions"), "bigint") >= 1, F.lit(False)).alias("buys"),
        whole_int(totals.getField("transactionRevenue"), "bigint").alias("revenue"))
    return (raw.where("fullVisitorId is not null").groupBy(*SESSION_KEYS).agg(F.max(version).alias("v"))
            .select(*SESSION_KEYS, "v.channel", "v.buys", "v.revenue"))


def time_to_first_purchase(raw: DataFrame) -> DataFrame:
    """How many days visitors take to their first purchase, by the channel of their first session.

    Visitors who haven't bought yet count for as long as they were observed,
    which is until the latest session of all (the Kaplan-Meier estimate). One
    row per channel and day with first purchases: ``at_risk``, the visitors
    observed for at least that many days; ``first_purchases``; and
    ``bought_share``, the estimated share that has bought by then.
    """
    order = F.struct("visitStartTime", "visitId", "channel")
    visitors = stage(
        _sessions(raw).groupBy("fullVisitorId").agg(
            F.min(order).alias("first"), F.min(F.when(F.col("buys"), F.col("visitStartTime"))).alias("bought"),
            F.max("visitStartTime").alias("latest")), "time_to_first_purchase")
    end = visitors.agg(F.max("latest")).first()[0]
    observed = F.coalesce("bought", F.lit(end)).cast("long") - F.col("first.visitStartTime")
    days = visitors.groupBy(F.col("first.channel").alias("first_channel"), F.floor(observed / _SECONDS_PER_DAY).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("leave"), F.count("bought").alias("first_purchases"))
    # One row per channel and day from here on, however many visitors there are.
    channel = Window.partitionBy("first_channel")
    remaining = F.sum("leave").over(channel.orderBy(F.desc("day")))
    buying = days.withColumn("at_risk", remaining).where("first_purchases > 0")
    not_yet = F.product(1 - F.col("first_purchases") / F.col("at_risk")).over(channel.orderBy("day"))
    return buying.select("first_channel", "day", "at_risk", "first_purchases", (1 - not_yet).alias("bought_share"))


def purchase_journeys(raw: DataFrame) -> DataFrame:
    """One row per purchase, with the visits and seconds since the visitor's purchase before it.

    A session that several exports hold counts once, in the latest one's
    version. A journey's number is how many purchases the visitor made before
    the session: those of earlier days, summed by day, and those earlier on the
    same day. So no task orders more than one day of one visitor.
    """
    day = F.floor(F.col("visitStartTime") / _SECONDS_PER_DAY)
    sessions = stage(_sessions(raw).withColumn("day", day), "purchase_journeys")

    purchases = F.sum(F.col("buys").cast("long"))
    days = sessions.groupBy("fullVisitorId", "day").agg(purchases.alias("n"))
    until_now = Window.unboundedPreceding, -1
    days = days.select("fullVisitorId", "day", F.coalesce(
        F.sum("n").over(Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(*until_now)), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("fullVisitorId", "day").orderBy("visitStartTime", "visitId").rowsBetween(*until_now)
    numbered = sessions.withColumn("today", F.coalesce(purchases.over(in_day), F.lit(0))).join(days, ["fullVisitorId", "day"])

    session = F.struct("visitStartTime", "visitId", "channel", "revenue")
    return (
        numbered.groupBy("fullVisitorId", (F.col("before") + F.col("today")).alias("journey"))
        .agg(F.count(F.lit(1)).alias("visits"), F.min(session).alias("first"), F.max(F.when(F.col("buys"), session)).alias("last"))
        .where("last is not null")
        .select("fullVisitorId", "last.visitId", "last.visitStartTime", "visits",
                (F.col("last.visitStartTime").cast("long") - F.col("first.visitStartTime")).alias("seconds"),
                F.col("first.channel").alias("first_channel"), F.col("last.channel").alias("purchase_channel"), "last.revenue")
    )
