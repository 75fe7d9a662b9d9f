"""Declared schemas of the raw session export and of its decoded columns.

Every field is nullable. Raw measures stay text: the export writes them as
decimal strings, and each report decides how to read them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# The 13 columns of a raw session batch, in file order.
RAW_COLUMNS = [
    "channelGrouping", "customDimensions", "date", "device", "fullVisitorId",
    "geoNetwork", "hits", "socialEngagementType", "totals", "trafficSource",
    "visitId", "visitNumber", "visitStartTime",
]

RAW_SCHEMA = T.StructType([
    T.StructField("channelGrouping", T.StringType()),
    T.StructField("customDimensions", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("geoNetwork", T.StringType()),
    T.StructField("hits", T.StringType()),
    T.StructField("socialEngagementType", T.StringType()),
    T.StructField("totals", T.StringType()),
    T.StructField("trafficSource", T.StringType()),
    T.StructField("visitId", T.IntegerType()),
    T.StructField("visitNumber", T.IntegerType()),
    T.StructField("visitStartTime", T.IntegerType()),
])

DEVICE = T.StructType(
    _strings("browser", "browserVersion", "browserSize", "operatingSystem", "operatingSystemVersion")
    + [T.StructField("isMobile", T.BooleanType())]
    + _strings("mobileDeviceBranding", "mobileDeviceModel", "mobileInputSelector", "mobileDeviceInfo",
               "mobileDeviceMarketingName", "flashVersion", "language", "screenColors",
               "screenResolution", "deviceCategory")
)

GEO_NETWORK = T.StructType(_strings(
    "continent", "subContinent", "country", "region", "metro", "city", "cityId",
    "networkDomain", "latitude", "longitude", "networkLocation",
))

# adwordsClickInfo is an object in the export; reading it as text keeps it as compact JSON.
TRAFFIC_SOURCE = T.StructType(_strings("campaign", "source", "medium", "keyword", "adwordsClickInfo"))

CUSTOM_DIMENSIONS = T.ArrayType(T.StructType(_strings("index", "value")))

TOTAL_FIELDS = [
    "visits", "hits", "pageviews", "bounces", "newVisits", "sessionQualityDim",
    "timeOnSite", "totalTransactionRevenue", "transactionRevenue", "transactions",
]
TOTALS = T.StructType(_strings(*TOTAL_FIELDS))

_STRING_ARRAY = T.ArrayType(T.StringType())

PRODUCT = T.StructType([
    T.StructField("customDimensions", _STRING_ARRAY),
    T.StructField("customMetrics", _STRING_ARRAY),
    T.StructField("isImpression", T.BooleanType()),
    *_strings("localProductPrice", "productBrand", "productListName", "productListPosition",
              "productPrice", "productSKU", "productVariant", "v2ProductCategory", "v2ProductName"),
])

HIT = T.StructType([
    T.StructField("appInfo", T.StructType(_strings("exitScreenName", "landingScreenName", "screenDepth", "screenName"))),
    T.StructField("contentGroup", T.StructType(_strings(
        "contentGroup1", "contentGroup2", "contentGroup3", "contentGroup4", "contentGroup5",
        "contentGroupUniqueViews2", "previousContentGroup1", "previousContentGroup2",
        "previousContentGroup3", "previousContentGroup4", "previousContentGroup5"))),
    T.StructField("customDimensions", _STRING_ARRAY),
    T.StructField("customMetrics", _STRING_ARRAY),
    T.StructField("customVariables", _STRING_ARRAY),
    T.StructField("dataSource", T.StringType()),
    T.StructField("eCommerceAction", T.StructType(_strings("action_type", "step"))),
    T.StructField("exceptionInfo", T.StructType([T.StructField("isFatal", T.BooleanType())])),
    T.StructField("experiment", _STRING_ARRAY),
    T.StructField("hitNumber", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("isEntrance", T.BooleanType()),
    T.StructField("isExit", T.BooleanType()),
    T.StructField("isInteraction", T.BooleanType()),
    T.StructField("item", T.StructType(_strings("currencyCode"))),
    T.StructField("minute", T.StringType()),
    T.StructField("page", T.StructType(_strings(
        "hostname", "pagePath", "pagePathLevel1", "pagePathLevel2", "pagePathLevel3",
        "pagePathLevel4", "pageTitle"))),
    T.StructField("product", T.ArrayType(PRODUCT)),
    T.StructField("promotion", _STRING_ARRAY),
    T.StructField("publisher_infos", _STRING_ARRAY),
    T.StructField("referer", T.StringType()),
    T.StructField("social", T.StructType(_strings(
        "hasSocialSourceReferral", "socialInteractionNetworkAction", "socialNetwork"))),
    T.StructField("time", T.StringType()),
    T.StructField("transaction", T.StructType(_strings("currencyCode"))),
    T.StructField("type", T.StringType()),
])

HITS = T.ArrayType(HIT)


def _narrowed(kind: T.DataType, paths: list[list[str]]) -> T.DataType:
    if [] in paths:
        return kind
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_narrowed(kind.elementType, paths))
    inner = {f.name: [p[1:] for p in paths if p[0] == f.name] for f in kind.fields}
    return T.StructType([T.StructField(f.name, _narrowed(f.dataType, inner[f.name])) for f in kind.fields if inner[f.name]])


def hits_with(*fields: str) -> T.ArrayType:
    """The hit list with the named fields only, such as ``type`` and ``page.pagePath``; all of them if none is named."""
    return _narrowed(HITS, [f.split(".") for f in fields] or [[]])

# Schemas of the saved reports, used to read them back typed.
REPORT_SCHEMAS = {
    "revenue_by_channel": "channelGrouping string, totalRevenue bigint",
    "revenue_by_device": "deviceName string, totalRevenue bigint",
    "revenue_by_visitor": "fullVisitorId string, totalRevenue bigint",
    "conversion_rate_by_channel": "channelGrouping string, total_visits bigint, total_conversions bigint, conversion_rate double",
    "visits_by_year": "year int, total_visits bigint",
    "avg_visit_time_by_year": "year int, total_visits bigint, total_visitDuration bigint, avg_visit_time double",
    "visits_by_campaign": "campaign string, count bigint",
    "retention_by_year": "year int, total_unique_visitors bigint, total_recurrent_visitors bigint, retention_rate double",
    "bounce_rate_by_year": "year int, total_sessions bigint, total_sessions_with_bounce double, bounce_rate double",
}
