"""Jobs for those who share the data or answer for it: reconciliation and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webkpi.functions.fields import declared_fields, field_counter, read_literal, read_object
from webkpi.functions.measures import whole_int
from webkpi.operators.decode import parse_device, parse_geo_network, parse_hits, parse_totals
from webkpi.schemas import CUSTOM_DIMENSIONS, DEVICE, GEO_NETWORK, HITS, TOTALS, TRAFFIC_SOURCE

MEASURES = ["hits", "pageviews", "transactions"]


def hits_totals_reconciliation(raw: DataFrame, batches: list[int]) -> DataFrame:
    """Per export and measure, whether the session totals agree with the hits beside them.

    Rows whose hits are NULL or invalid are left out; a total that is absent
    or not a whole number counts as 0. Exports without rows report zeros.
    """
    hits = F.col("hit_list")
    counted = [
        F.size(hits),
        F.size(F.filter(hits, lambda h: h.getField("type") == "PAGE")),
        F.size(F.filter(hits, lambda h: h.getField("eCommerceAction").getField("action_type") == "6")),
    ]
    rows = raw.select("batch", parse_totals().alias("t"), parse_hits("type", "eCommerceAction.action_type").alias("hit_list"))
    compared = rows.where(hits.isNotNull()).select("batch", F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.coalesce(whole_int(F.col(f"t.{name}")), F.lit(0)).alias("total"), n.alias("found"))
        for name, n in zip(MEASURES, counted, strict=True)))))
    sums = compared.groupBy("batch", "measure").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("total") != F.col("found")).alias("differing_sessions"),
        F.sum("total").alias("from_totals"), F.sum("found").alias("from_hits"))
    grid = raw.sparkSession.createDataFrame([(b, m) for b in batches for m in MEASURES], "batch int, measure string")
    return grid.join(sums, ["batch", "measure"], "left").fillna(0)


def field_catalogue(raw: DataFrame) -> DataFrame:
    """Every field found inside the serialized columns, by export, and whether the declared schemas read it.

    Columns: ``batch, path, session_rows`` (rows that hold the field),
    ``filled_rows`` (those with a value other than null), ``kinds`` of value
    and ``declared``. Text that cannot be decoded holds no fields. Tasks hand
    on one row per field, not per session.
    """
    readers = dict.fromkeys(["device", "geoNetwork", "totals", "trafficSource"], read_object)
    readers |= dict.fromkeys(["hits", "customDimensions"], read_literal)
    schemas = {"device": DEVICE, "geoNetwork": GEO_NETWORK, "totals": TOTALS, "trafficSource": TRAFFIC_SOURCE,
               "hits": HITS, "customDimensions": CUSTOM_DIMENSIONS}
    declared = [path for column, schema in schemas.items() for path in declared_fields(schema, column)]
    found = raw.select("batch", *readers).mapInArrow(
        field_counter(readers), "batch int, path string, session_rows long, filled_rows long, kinds array<string>")
    return found.groupBy("batch", "path").agg(
        F.sum("session_rows").alias("session_rows"), F.sum("filled_rows").alias("filled_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"),
    ).withColumn("declared", F.col("path").isin(declared))


def pseudonym(value: Column, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of a text; NULL stays NULL.

    A Python function, as the arguments of built-in ones show up in query
    plans and event logs, where the key must not.
    """

    @F.pandas_udf(T.StringType())
    def hashed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return hashed(value)


def shareable_sessions(raw: DataFrame, key: bytes) -> DataFrame:
    """Sessions for outside analysts: a pseudonym for the visitor, the month, and coarse attributes only."""
    totals = parse_totals()
    return raw.select(
        pseudonym(F.col("fullVisitorId"), key).alias("visitor"),
        (F.col("date") / 100).cast("int").alias("month"),
        "channelGrouping",
        parse_geo_network().getField("country").alias("country"),
        parse_device().getField("deviceCategory").alias("deviceCategory"),
        whole_int(totals.getField("transactions")).alias("transactions"),
        whole_int(totals.getField("transactionRevenue"), "bigint").alias("revenue"),
    )
