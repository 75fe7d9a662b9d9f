"""Products that suit a visitor, learned from what all visitors view."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webkpi.operators.ranking import global_row_index
from webkpi.plans.content import listed_products, with_hits
from webkpi.sources.workspace import stage

_SEED = 42


def product_views(raw: DataFrame) -> DataFrame:
    """In how many sessions each visitor views each product: ``fullVisitorId, productSKU, sessions``."""
    skus = F.array_distinct(listed_products("2", "productSKU").getField("productSKU"))
    return (with_hits(raw, "eCommerceAction.action_type", "product.productSKU", "product.isImpression")
            .where("fullVisitorId is not null").select("fullVisitorId", F.explode(skus).alias("productSKU"))
            .where("productSKU is not null").groupBy("fullVisitorId", "productSKU").agg(F.count(F.lit(1)).alias("sessions")))


def _numbered(views: DataFrame) -> DataFrame:
    """The views with numbers for visitors and products, which the factorisation needs."""
    for name, number in (("fullVisitorId", "visitor"), ("productSKU", "product")):
        views = views.join(global_row_index(views.select(name).distinct(), [F.col(name)], number), name)
    return stage(views, "product_views")


def _best(views: DataFrame, visitors: DataFrame, products: DataFrame, most: int, at_once: int) -> DataFrame:
    """The ``most`` products with the highest product of factors for each visitor, viewed ones left out.

    Tasks hold the factors of ``at_once`` products. A larger catalog takes
    several passes, of which each gives its best ones.
    """
    known = visitors.join(views.groupBy("visitor").agg(F.collect_set("product").alias("viewed")), F.col("id") == F.col("visitor"))
    results = []
    for begin in range(0, products.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0], at_once):
        some = products.where(F.col("id").between(begin, begin + at_once - 1)).orderBy("id").toArrow()
        numbers = some["id"].to_numpy()
        factors = np.array(some["features"].to_pylist(), np.float32)

        def scored(batches: Iterator[pa.RecordBatch], numbers=numbers, factors=factors) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch[at:at + 256]
                    scores = np.array(rows["features"].to_pylist(), np.float32) @ factors.T
                    seen = rows["viewed"].value_lengths().to_numpy()
                    row, product = np.repeat(np.arange(len(seen)), seen), rows["viewed"].flatten().to_numpy()
                    place = np.minimum(np.searchsorted(numbers, product), len(numbers) - 1)
                    here = numbers[place] == product
                    scores[row[here], place[here]] = -np.inf
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                    best = np.take_along_axis(scores, order, axis=1)
                    who, rank = np.nonzero(best > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [rows["visitor"].take(pa.array(who)), pa.array(numbers[order[who, rank]], pa.int64()), pa.array(best[who, rank], pa.float64())],
                        ["visitor", "product", "score"])

        results.append(known.select("visitor", "features", "viewed").mapInArrow(scored, "visitor long, product long, score double"))
    if not results:
        return views.select("visitor", "product", F.lit(0.0).alias("score"), F.lit(1).alias("rank")).limit(0)
    every = results[0]
    for result in results[1:]:
        every = every.union(result)
    ranking = Window.partitionBy("visitor").orderBy(F.desc("score"), "product")
    return every.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= most)


def _suited(views: DataFrame, most: int, at_once: int) -> DataFrame:
    """Recommendations from a factorisation of implicit views."""
    if views.isEmpty():
        return _best(views, views.select(F.lit(0).alias("id")), views.select(F.col("product").alias("id")), most, at_once)
    model = ALS(rank=16, maxIter=10, alpha=10.0, implicitPrefs=True, seed=_SEED,
                userCol="visitor", itemCol="product", ratingCol="sessions").fit(views)
    return _best(views, model.userFactors, model.itemFactors, most, at_once)


def product_recommendations(views: DataFrame, most: int = 10, products_at_once: int = 50_000) -> DataFrame:
    """The ``most`` products not yet viewed that suit each visitor best: ``fullVisitorId, rank, productSKU, score``.

    ``views`` comes from :func:`product_views`.
    """
    views = _numbered(views)
    names = [views.select(name, number).distinct() for name, number in (("fullVisitorId", "visitor"), ("productSKU", "product"))]
    return (_suited(views, most, products_at_once).join(names[0], "visitor").join(names[1], "product")
            .select("fullVisitorId", "rank", "productSKU", "score"))


def recommendation_quality(views: DataFrame, most: int = 10, products_at_once: int = 50_000) -> DataFrame:
    """How often products held back from training are among the ``most`` recommended.

    One product of every visitor with two or more is held back. Returns
    ``method, held_back, found``, for the recommendations and, to compare, for
    the most viewed products that the visitor has not viewed.
    """
    views = _numbered(views)
    own = Window.partitionBy("visitor")
    chosen = F.row_number().over(own.orderBy(F.xxhash64("fullVisitorId", "productSKU"), "product")) == 1
    split = stage(views.withColumn("held", chosen & (F.count(F.lit(1)).over(own) > 1)), "held_back_views")
    held, rest = split.where("held").select("visitor", "product"), split.where("not held").drop("held")
    popular = rest.groupBy(F.col("product").alias("id")).agg(F.array(F.sum("sessions").cast("float")).alias("features"))
    everyone = rest.select(F.col("visitor").alias("id"), F.array(F.lit(1.0).cast("float")).alias("features")).distinct()
    total = held.count()
    rows = [(method, total, best.join(held, ["visitor", "product"]).count()) for method, best in (
        ("recommended", _suited(rest, most, products_at_once)), ("most viewed", _best(rest, everyone, popular, most, products_at_once)))]
    return views.sparkSession.createDataFrame(rows, "method string, held_back long, found long")


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
