"""Page sequences that many sessions follow."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.plans.content import page_paths, with_hits
from webkpi.sources.workspace import stage


def _follows(path: Column, pages: Column) -> Column:
    """Whether a path holds the pages in this order, with any others between them."""
    found = F.aggregate(path, F.lit(0), lambda n, page: F.when(F.get(pages, n) == page, n + 1).otherwise(n))
    return found == F.size(pages)


def frequent_page_sequences(raw: DataFrame, percent: int = 2) -> DataFrame:
    """Sequences of two or more pages that at least ``percent`` of all sessions follow, also with detours.

    ``pages, sessions, purchasing_sessions``. Sessions without a page view
    don't count. The purchases are counted apart: a sequence is compared only
    with the distinct paths of buying sessions that hold its first page.
    """
    pages = F.filter(page_paths(), lambda page: page.isNotNull())
    bought = F.exists("hit_list", lambda h: h.getField("eCommerceAction").getField("action_type").eqNullSafe("6"))
    sessions = stage(
        with_hits(raw, "type", "page.pagePath", "eCommerceAction.action_type")
        .select(pages.alias("path"), bought.alias("bought")).where(F.size("path") > 0), "frequent_page_sequences")
    total = sessions.count()
    least = max(1, -(-total * percent // 100))
    miner = PrefixSpan(minSupport=(least - 0.5) / max(total, 1), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    mined = miner.findFrequentSequentialPatterns(sessions.select(F.transform("path", lambda page: F.array(page)).alias("sequence")))
    frequent = stage(
        mined.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions")),
        "frequent_page_sequences")
    buying = sessions.where("bought").groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    purchases = (
        buying.select("path", "n", F.explode(F.array_distinct("path")).alias("first"))
        .join(frequent.select("pages", F.col("pages")[0].alias("first")), "first")
        .where(_follows(F.col("path"), F.col("pages"))).groupBy("pages").agg(F.sum("n").alias("purchasing_sessions")))
    return frequent.join(purchases, "pages", "left").fillna(0, ["purchasing_sessions"])
