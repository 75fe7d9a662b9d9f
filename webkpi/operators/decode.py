"""Decoding the six serialized columns of a session.

JSON columns decode permissively with Spark's ``from_json``: malformed or
empty text gives NULL fields, keys are case-sensitive, undeclared keys are
dropped, a JSON number read into a text field keeps its text and an object
read into a text field is kept as compact JSON. No reader options are passed,
so Catalyst prunes each JSON schema down to the fields a query reads.

``hits`` is a Python literal; it is rewritten to JSON first (see
:mod:`webkpi.functions.literals`) and then decoded with the hit schema, of
which callers name the fields that they read. Functions on hits also take
sessions whose hits are decoded already, in a column ``hit_list``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.functions.literals import python_literal_to_json
from webkpi.schemas import CUSTOM_DIMENSIONS, DEVICE, GEO_NETWORK, TOTALS, TRAFFIC_SOURCE, hits_with

SESSION_KEYS = ["fullVisitorId", "visitId", "visitStartTime"]


def parse_device(col: str = "device") -> Column:
    return F.from_json(F.col(col), DEVICE)


def parse_geo_network(col: str = "geoNetwork") -> Column:
    return F.from_json(F.col(col), GEO_NETWORK)


def parse_traffic_source(col: str = "trafficSource") -> Column:
    return F.from_json(F.col(col), TRAFFIC_SOURCE)


def parse_totals(col: str = "totals") -> Column:
    return F.from_json(F.col(col), TOTALS)


def parse_custom_dimensions(col: str = "customDimensions") -> Column:
    return F.from_json(F.col(col), CUSTOM_DIMENSIONS)


def normalize_hits_text(col: str = "hits") -> Column:
    """The hits literal as strict compact JSON; NULL when it is not a valid literal."""
    return python_literal_to_json(F.col(col))


def parse_hits(*fields: str, json: Column | None = None) -> Column:
    """The hit list as ``array<struct>``; NULL when the literal is not a list of objects.

    ``fields`` narrows each hit to what the caller reads (see :func:`webkpi.schemas.hits_with`).
    ``json`` is the list as JSON, where it has been rewritten before.
    """
    return F.from_json(python_literal_to_json(F.col("hits"), lists_only=True) if json is None else json, hits_with(*fields))


def device_fields(raw: DataFrame) -> DataFrame:
    """One row per session with the main device attributes."""
    d = parse_device()
    return raw.select(
        *SESSION_KEYS,
        d.getField("browser").alias("browser"),
        d.getField("operatingSystem").alias("operatingSystem"),
        d.getField("isMobile").alias("isMobile"),
        d.getField("deviceCategory").alias("deviceCategory"),
        d.getField("language").alias("language"),
        d.getField("screenResolution").alias("screenResolution"),
    )


def geo_fields(raw: DataFrame) -> DataFrame:
    """One row per session with its location and network attributes, as written."""
    g = parse_geo_network()
    return raw.select(*SESSION_KEYS, *[g.getField(f.name).alias(f.name) for f in GEO_NETWORK.fields])


def traffic_fields(raw: DataFrame) -> DataFrame:
    """One row per session with campaign, source, medium, keyword and ad-click details."""
    t = parse_traffic_source()
    return raw.select(*SESSION_KEYS, *[t.getField(f.name).alias(f.name) for f in TRAFFIC_SOURCE.fields])


def totals_fields(raw: DataFrame) -> DataFrame:
    """One row per session with the ten measures, all as the text written."""
    t = parse_totals()
    names = ["visits", "hits", "pageviews", "bounces", "newVisits", "sessionQualityDim",
             "timeOnSite", "totalTransactionRevenue", "transactionRevenue", "transactions"]
    return raw.select(*SESSION_KEYS, *[t.getField(n).alias(n) for n in names])


def custom_dimension_rows(raw: DataFrame) -> DataFrame:
    """One row per custom-dimension pair, with its 1-based position in the list."""
    return raw.select(
        *SESSION_KEYS, F.posexplode(parse_custom_dimensions()).alias("pos", "dim")
    ).select(
        *SESSION_KEYS,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("dim.index").alias("index"),
        F.col("dim.value").alias("value"),
    )


def normalized_hits(raw: DataFrame) -> DataFrame:
    """One row per session with its hits rewritten as strict JSON."""
    return raw.select(*SESSION_KEYS, normalize_hits_text().alias("hits_json"))


def hit_rows(raw: DataFrame, *fields: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per hit, with its 1-based list position and the decoded ``fields`` of the hit.

    Sessions whose hits are NULL, invalid or ``[]`` give no rows. ``extra``
    names further session columns to carry along.
    """
    keep = [*SESSION_KEYS, *extra]
    hits = F.col("hit_list") if "hit_list" in raw.columns else parse_hits(*fields)
    return raw.select(*keep, F.posexplode(hits).alias("pos", "hit")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("hit_index"), "hit"
    )


#: What :func:`hit_fields` and :func:`product_rows` read of a hit.
HIT_FIELDS = ["hitNumber", "time", "hour", "minute", "type", "isEntrance", "isExit", "page.pagePath", "page.hostname",
              "page.pageTitle", "eCommerceAction.action_type"]
PRODUCT_FIELDS = [f"product.{name}" for name in (
    "productSKU", "v2ProductName", "v2ProductCategory", "productPrice", "isImpression", "productListName",
    "productListPosition")]


def hit_fields(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per hit with its page, timing, type and e-commerce action; ``extra`` columns come last."""
    h = F.col("hit")
    return hit_rows(raw, *HIT_FIELDS, extra=extra).select(
        *SESSION_KEYS, "hit_index",
        h.getField("hitNumber").alias("hitNumber"),
        h.getField("time").alias("time"),
        h.getField("hour").alias("hour"),
        h.getField("minute").alias("minute"),
        h.getField("type").alias("type"),
        h.getField("isEntrance").alias("isEntrance"),
        h.getField("isExit").alias("isExit"),
        h.getField("page").getField("pagePath").alias("pagePath"),
        h.getField("page").getField("hostname").alias("hostname"),
        h.getField("page").getField("pageTitle").alias("pageTitle"),
        h.getField("eCommerceAction").getField("action_type").alias("action_type"),
        *extra,
    )


def product_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per product entry inside a hit, with hit and product positions; ``extra`` columns come last."""
    rows = hit_rows(raw, *PRODUCT_FIELDS, extra=extra).select(
        *SESSION_KEYS, "hit_index", *extra,
        F.posexplode(F.col("hit.product")).alias("ppos", "p"),
    )
    p = F.col("p")
    return rows.select(
        *SESSION_KEYS, "hit_index",
        (F.col("ppos") + 1).cast("int").alias("product_index"),
        p.getField("productSKU").alias("productSKU"),
        p.getField("v2ProductName").alias("v2ProductName"),
        p.getField("v2ProductCategory").alias("v2ProductCategory"),
        p.getField("productPrice").alias("productPrice"),
        p.getField("isImpression").alias("isImpression"),
        p.getField("productListName").alias("productListName"),
        p.getField("productListPosition").alias("productListPosition"),
        *extra,
    )
