"""Content, navigation and merchandising reports built from the decoded hits.

A page view is a hit whose type is exactly ``PAGE``; hit order is list
order. Most reports work on each session's hit array with higher-order
functions (``filter``, ``transform``, ``exists``), so per-session steps stay
inside one row and only the final grouping shuffles. Where a report counts
"sessions with at least one" item, the first of equal items in a session's own
array is marked and the marks are summed, so repeated rows count as the
separate sessions they are.

Every report takes either raw session rows, decoded lazily in the same pass,
or the table of :func:`decoded_sessions` - which :func:`run_content_reports`
saves once, so the hit text (the costly part) is decoded once for all ten
reports.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.functions.measures import rounded_ratio, whole_int
from webkpi.functions.urls import SEARCH_PREFIX, search_terms
from webkpi.operators.decode import parse_hits, parse_totals
from webkpi.sources.store import VersionedFolder
from webkpi.sources.workspace import stage


SESSION_KEYS = ["fullVisitorId", "visitId", "visitStartTime"]


def decoded_sessions(raw: DataFrame, *fields: str) -> DataFrame:
    """Per session row: its keys, the bounce text and the hit array with ``fields`` (NULL when invalid)."""
    return raw.select(
        *SESSION_KEYS,
        parse_totals().getField("bounces").alias("bounces_text"),
        parse_hits(*fields).alias("hit_list"),
    )


def with_hits(sessions: DataFrame, *fields: str) -> DataFrame:
    """Raw or decoded session rows as decoded sessions (decoding only when needed, and only ``fields``)."""
    return sessions if "hit_list" in sessions.columns else decoded_sessions(sessions, *fields)


def possible_action(sessions: DataFrame, action: str) -> DataFrame:
    """Raw sessions without those whose hits text cannot hold this action type; decoded ones stay as they are.

    Finding it in the text costs far less than decoding. With a backslash in the text, key or value may be written otherwise.
    """
    if "hit_list" in sessions.columns:
        return sessions
    written = F.col("hits").rlike(rf"""action_type['"]\s*:\s*['"]?{action}""")
    return sessions.where(written | F.col("hits").contains("\\"))


def page_views(hits: Column) -> Column:
    """The page-view hits of a hit array, in order."""
    return F.filter(hits, lambda h: h.getField("type") == "PAGE")


def page_paths() -> Column:
    """The path of every page view of a session, in order."""
    return F.transform(page_views(F.col("hit_list")), lambda h: h.getField("page").getField("pagePath"))


def listed_products(action: str, *fields: str) -> Column:
    """``fields`` of the products in a session's hits with this action type, those only shown left out."""
    hits = F.filter("hit_list", lambda h: (h.getField("eCommerceAction").getField("action_type") == action)
                    & h.getField("product").isNotNull())
    return F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(h.getField("product"), lambda p: ~F.coalesce(p.getField("isImpression"), F.lit(False))),
        lambda p: F.struct(*(p.getField(f).alias(f) for f in fields)))))


def session_items(sessions: DataFrame, items: Column, key: str | None = None) -> DataFrame:
    """One row per element of ``items`` as ``item``; ``first`` is 1 once per session for equal ones, else 0.

    With ``key``, elements count as equal when that field of theirs is, and it must be their first one.
    """
    def compared(item: Column) -> Column:
        return item.getField(key) if key else item

    sorted_items = sessions.select(F.sort_array(items).alias("items"))
    marked = F.transform("items", lambda x, i: F.struct(x.alias("item"), F.when(
        (i > 0) & compared(x).eqNullSafe(compared(F.get("items", i - 1))), 0).otherwise(1).alias("first")))
    return sorted_items.select(F.inline(marked))


def page_views_by_path(raw: DataFrame) -> DataFrame:
    """Page views and viewing sessions per host and page path."""
    pages = F.transform(page_views(F.col("hit_list")), lambda h: F.struct(
        h.getField("page").getField("hostname").alias("hostname"), h.getField("page").getField("pagePath").alias("pagePath")))
    views = session_items(with_hits(raw, "type", "page.hostname", "page.pagePath"), pages)
    return views.groupBy("item.hostname", "item.pagePath").agg(
        F.count(F.lit(1)).alias("pageviews"), F.sum("first").alias("sessions"))


def landing_page_bounce_rate(raw: DataFrame) -> DataFrame:
    """Sessions and bounce rate per landing page (the path of the first hit)."""
    s = with_hits(raw, "page.pagePath")
    landing = s.where(F.size("hit_list") > 0).select(
        F.element_at("hit_list", 1).getField("page").getField("pagePath").alias("landing_page"),
        F.coalesce(F.col("bounces_text") == "1", F.lit(False)).alias("bounced"))
    return (
        landing.groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("bounced"), 1)).alias("bounces"))
        .withColumn("bounce_rate", rounded_ratio("bounces", "sessions", 100))
    )


def exit_pages(raw: DataFrame) -> DataFrame:
    """Per page path: page views, exits (sessions whose last page view it is) and exit rate."""
    s = with_hits(raw, "type", "page.pagePath").select(page_views(F.col("hit_list")).alias("pv"))
    rows = s.select(F.size("pv").alias("n"), F.posexplode("pv").alias("pos", "h"))
    return (
        rows.groupBy(F.col("h.page.pagePath").alias("pagePath"))
        .agg(F.count(F.lit(1)).alias("pageviews"),
             F.count(F.when(F.col("pos") == F.col("n") - 1, 1)).alias("exits"))
        .withColumn("exit_rate", rounded_ratio("exits", "pageviews", 100))
    )


FUNNEL_STEPS = [(1, "product_view", "2"), (2, "add_to_cart", "3"), (3, "checkout", "5"), (4, "purchase", "6")]


def ecommerce_funnel(raw: DataFrame) -> DataFrame:
    """Sessions reaching each shopping step (having it and every earlier one) and step rates."""
    decoded = with_hits(raw, "eCommerceAction.action_type")
    hits = F.col("hit_list")

    def has(code: str) -> Column:
        return F.exists(hits, lambda h: h.getField("eCommerceAction").getField("action_type") == code)

    flags = decoded.select(F.coalesce(F.size(hits) > 0, F.lit(False)).alias("base"),
                       *[F.coalesce(has(code), F.lit(False)).alias(name) for _, name, code in FUNNEL_STEPS])
    reached, aggs = F.col("base"), [F.count(F.when(F.col("base"), 1)).alias("s0")]
    for step, name, _ in FUNNEL_STEPS:
        reached = reached & F.col(name)
        aggs.append(F.count(F.when(reached, 1)).alias(f"s{step}"))
    totals = flags.agg(*aggs)
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(name).alias("name"),
                 F.col(f"s{step}").alias("sessions"), F.col(f"s{step - 1}").alias("previous"))
        for step, name, _ in FUNNEL_STEPS
    ])).alias("r")).select("r.*")
    return rows.select("step", "name", "sessions", rounded_ratio("sessions", "previous", 100).alias("rate"))


def product_detail_views_by_sku(raw: DataFrame) -> DataFrame:
    """Product detail views per SKU: entries of detail-view hits that are not impressions."""
    s = with_hits(possible_action(raw, "2"), "eCommerceAction.action_type", "product.productSKU", "product.v2ProductName",
                  "product.isImpression")
    views = session_items(s, listed_products("2", "productSKU", "v2ProductName"), key="productSKU")
    by_name = views.groupBy("item.productSKU", F.col("item.v2ProductName").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("first").alias("sessions"))
    return by_name.groupBy("productSKU").agg(
        F.min_by("name", F.struct(F.col("name").isNull(), -F.col("n"), F.col("name"))).alias("product_name"),
        F.sum("n").alias("detail_views"), F.sum("sessions").alias("sessions"))


def product_impressions_by_sku(raw: DataFrame) -> DataFrame:
    """List impressions per list and SKU, with the mean list position."""
    s = with_hits(raw, *(f"product.{f}" for f in ("isImpression", "productListName", "productListPosition", "productSKU")))
    entries = s.select(F.explode("hit_list").alias("h")).select(F.explode("h.product").alias("p")).where("p.isImpression")
    return entries.groupBy(F.col("p.productListName").alias("productListName"),
                           F.col("p.productSKU").alias("productSKU")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(whole_int(F.col("p.productListPosition"))).alias("avg_position"))


def hourly_hit_profile(raw: DataFrame) -> DataFrame:
    """Hits per hour of day and hit type."""
    hits = with_hits(raw, "hour", "type").select(F.explode("hit_list").alias("h"))
    return hits.groupBy(whole_int(F.col("h.hour")).alias("hour"), F.col("h.type").alias("type")).agg(
        F.count(F.lit(1)).alias("hits"))


# Site search terms -------------------------------------------------------------------

def site_search_terms(raw: DataFrame) -> DataFrame:
    """Searches and searching sessions per normalized search term."""
    searched = F.filter(page_paths(), lambda path: path.startswith(SEARCH_PREFIX))
    s = with_hits(raw, "type", "page.pagePath").select(searched.alias("paths")).where(F.size("paths") > 0)
    return session_items(s, search_terms(F.col("paths"))).groupBy(F.col("item").alias("term")).agg(
        F.count(F.lit(1)).alias("searches"), F.sum("first").alias("sessions"))


# Paths and transitions -----------------------------------------------------------------

def page_path_lists(raw: DataFrame) -> DataFrame:
    """Per session row with a page view: the ordered page paths and their count."""
    s = with_hits(raw, "type", "page.pagePath").select(*SESSION_KEYS, page_paths().alias("path"))
    return s.where(F.size("path") > 0).select(
        "fullVisitorId", "visitId", "visitStartTime", "path", F.size("path").cast("int").alias("page_count"))


def next_page_transitions(raw: DataFrame) -> DataFrame:
    """Counts of moves from one page view to the next within a session."""
    s = with_hits(raw, "type", "page.pagePath").select(page_paths().alias("p")).where(F.size("p") > 1)
    pairs = s.select(F.explode(F.transform(
        F.slice("p", 1, F.size("p") - 1),
        lambda x, i: F.struct(x.alias("from_path"), F.element_at("p", i + 2).alias("to_path")),
    )).alias("t"))
    return pairs.groupBy(F.col("t.from_path").alias("from_path"), F.col("t.to_path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions"))


def page_view_paths(raw: DataFrame) -> DataFrame:
    """One row per page view with its path (NULL paths left out)."""
    return with_hits(raw, "type", "page.pagePath").select(F.explode(page_paths()).alias("pagePath")).where("pagePath is not null")


# Report name -> transform over decoded sessions.
CONTENT_REPORTS = {
    "page_views_by_path": page_views_by_path,
    "landing_page_bounce_rate": landing_page_bounce_rate,
    "exit_pages": exit_pages,
    "ecommerce_funnel": ecommerce_funnel,
    "product_detail_views_by_sku": product_detail_views_by_sku,
    "product_impressions_by_sku": product_impressions_by_sku,
    "hourly_hit_profile": hourly_hit_profile,
    "site_search_terms": site_search_terms,
    "session_page_paths": page_path_lists,
    "next_page_transitions": next_page_transitions,
}


def run_content_reports(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Decode the hits once, save the ten content reports as Parquet under ``out_dir``; return a manifest.

    The decoded sessions are saved first (the only pass over the hit text);
    the ten reports then read that table and are written as concurrent jobs.
    They replace earlier ones together, and lie in
    ``VersionedFolder(spark, out_dir).path()``. Manifest columns: report and
    row_count (rows saved).
    """
    reports = VersionedFolder(spark, out_dir)
    out = reports.new_path()
    decoded = stage(decoded_sessions(raw), "content_reports")

    def save(name: str) -> None:
        CONTENT_REPORTS[name](decoded).write.parquet(f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=len(CONTENT_REPORTS)) as pool:
        list(pool.map(save, CONTENT_REPORTS))
    reports.publish(out)
    saved = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("report")) for name in CONTENT_REPORTS]
    counted = saved[0]
    for df in saved[1:]:
        counted = counted.unionByName(df)
    found = {r["report"]: r["n"] for r in counted.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(name, int(found.get(name, 0))) for name in CONTENT_REPORTS]
    return spark.createDataFrame(rows, "report string, row_count bigint")


def frequent_pages(views: DataFrame, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Pages that make up at least ``share`` of the page views in ``pagePath``, with estimated counts.

    Spark's sketch tracks ``tracked`` pages, which keeps every estimate within
    about ``3.5 / tracked`` of all views. NULL paths do not count.
    """
    most = int(2 / share)
    found = views.where(F.col("pagePath").isNotNull()).agg(
        F.count("*").alias("views"), F.expr(f"approx_top_k(pagePath, {most}, {tracked})").alias("top"))
    return found.select("views", F.explode("top").alias("page")).where(F.col("page.count") >= share * F.col("views")).select(
        F.col("page.item").alias("pagePath"), F.col("page.count").cast("bigint").alias("approx_pageviews"))
