"""Modelling jobs on Spark ML: visitor segments, purchase propensity, revenue forecast.

Features are built with DataFrame aggregations over the session facts;
training and scoring run as Spark ML pipelines, so they scale with the
cluster. Train/test splits are deterministic: a session or visitor falls in
the held-out part by a hash of its key, so reruns and retries agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage

SEED = 42


def held_out(*keys: str, share: float = 0.2) -> Column:
    """True for the share of keys set aside for evaluation (a stable hash split)."""
    return F.pmod(F.xxhash64(*keys), F.lit(1000)) < int(share * 1000)


def _day(c: Column) -> Column:
    return F.to_date(c.cast("string"), "yyyyMMdd")


def visitor_profiles(facts: DataFrame) -> DataFrame:
    """One feature row per visitor: visits, days since last visit, bounces, revenue, mobile share."""
    latest = facts.agg(F.max("date").alias("d")).select("d").scalar()
    return (
        facts.where(F.col("fullVisitorId").isNotNull())
        .groupBy("fullVisitorId")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.max("date").alias("last_date"),
             F.coalesce(F.sum("bounces"), F.lit(0)).alias("bounces"),
             F.coalesce(F.sum("revenue64"), F.lit(0)).alias("revenue"),
             F.avg(F.col("isMobile").cast("double")).alias("mobile_share"))
        .select("fullVisitorId",
                F.col("sessions").cast("double").alias("sessions"),
                F.coalesce(F.datediff(_day(latest), _day(F.col("last_date"))), F.lit(0)).cast("double")
                .alias("recency_days"),
                F.col("bounces").cast("double").alias("bounces"),
                (F.col("revenue") / 1e6).alias("revenue"),
                F.coalesce("mobile_share", F.lit(0.0)).alias("mobile_share"))
    )


PROFILE_FEATURES = ["sessions", "recency_days", "bounces", "revenue", "mobile_share"]


def visitor_segments(facts: DataFrame, k: int = 5) -> DataFrame:
    """Behavioural clusters of visitors: k-means on standardized lifetime profiles."""
    profiles = stage(visitor_profiles(facts), "visitor_profiles")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "fullVisitorId", F.col("segment").cast("int").alias("segment"), *PROFILE_FEATURES)


def session_features(facts: DataFrame) -> DataFrame:
    """Per session: channel, device, country, visit number, hit counts and the purchase label."""
    return facts.select(
        "fullVisitorId", "visitId", "visitStartTime",
        F.coalesce("channelGrouping", F.lit("(missing)")).alias("channel"),
        F.coalesce("deviceCategory", F.lit("(missing)")).alias("device"),
        F.coalesce("country", F.lit("(missing)")).alias("geo"),
        F.coalesce(F.col("visitNumber"), F.lit(1)).cast("double").alias("visit_number"),
        F.coalesce(F.col("hit_count"), F.lit(0)).cast("double").alias("hits"),
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("double").alias("pageviews"),
        F.coalesce(F.col("transactions") >= 1, F.lit(False)).cast("double").alias("label"),
    )


def purchase_propensity(facts: DataFrame) -> DataFrame:
    """Train a logistic model of a session's chance of a transaction; score held-out sessions.

    Returns the held-out sessions with their label and predicted probability.
    """
    data = session_features(facts).withColumn(
        "test", held_out("fullVisitorId", "visitId", "visitStartTime"))
    data = stage(data, "propensity_features")
    cats = ["channel", "device", "geo"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["visit_number", "hits", "pageviews"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("test")))
    scored = model.transform(data.where(F.col("test")))
    return scored.select(
        "fullVisitorId", "visitId", "visitStartTime", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("purchase_probability"))


def revenue_forecast(first: DataFrame, second: DataFrame) -> DataFrame:
    """Forecast each visitor's log revenue in the second period from their first-period behaviour.

    Features come from ``first`` (the earlier export), labels are
    ``log1p(revenue)`` in currency units over ``second``. A gradient-boosted
    tree model is trained on most visitors and evaluated on held-out ones;
    every first-period visitor gets a forecast.
    """
    features = (
        first.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId")
        .agg(F.count(F.lit(1)).cast("double").alias("sessions"),
             F.coalesce(F.sum("pageviews"), F.lit(0)).cast("double").alias("pageviews"),
             F.coalesce(F.sum("hit_count"), F.lit(0)).cast("double").alias("hits"),
             F.coalesce(F.sum("transactions"), F.lit(0)).cast("double").alias("transactions"),
             (F.coalesce(F.sum("revenue64"), F.lit(0)) / 1e6).alias("revenue"),
             F.coalesce(F.sum("bounces"), F.lit(0)).cast("double").alias("bounces"))
    )
    labels = (second.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId")
              .agg(F.log1p(F.coalesce(F.sum("revenue64"), F.lit(0)) / 1e6).alias("actual_log_revenue")))
    data = (features.join(labels, "fullVisitorId", "left")
            .withColumn("actual_log_revenue", F.coalesce("actual_log_revenue", F.lit(0.0)))
            .withColumn("test", held_out("fullVisitorId")))
    data = stage(data, "forecast_features")
    cols = ["sessions", "pageviews", "hits", "transactions", "revenue", "bounces"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="actual_log_revenue", maxIter=30, maxDepth=4, seed=SEED),
    ])
    model = pipeline.fit(data.where(~F.col("test")))
    return model.transform(data).select(
        "fullVisitorId", F.col("prediction").alias("predicted_log_revenue"), "actual_log_revenue",
        F.col("test").alias("held_out"))
