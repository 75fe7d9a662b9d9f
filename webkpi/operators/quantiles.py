"""Exact quantiles, summary statistics and box-plot numbers, computed distributed.

Spark's exact ``percentile`` keeps every distinct value of the input in one
task. Here the exact value at a rank is found in bounded steps:

1. the input values are saved once to the shared folder,
   so the passes below neither recompute the input nor depend on executors;
2. one pass computes the count and ``percentile_approx`` brackets a little
   below and above each wanted quantile (rank error at most ``n / accuracy``);
3. one pass tags each value with the brackets it falls in, or as "below" a
   bracket, and counts per (bracket, value) - the "below" rows collapse in
   partial aggregation, and only about ``6 n / accuracy`` distinct values
   remain per bracket (all values when ``n`` is small);
4. a running count over those few candidates picks the exact order
   statistics, interpolated linearly at zero-based position ``(n - 1) q``.

Only one-row aggregates (the count, the brackets, the picked values) reach
the Spark driver, as literals for the next pass; no cross join is planned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage

ACCURACY = 10_000


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` to the shared folder and read it back, cutting its lineage (one job)."""
    return stage(df, "quantile_input")


def _pick_exact(xs: DataFrame, probs: Sequence[float], accuracy: int) -> tuple[int, dict[float, float | None]]:
    """Count and exact quantiles of the non-NULL double column ``x`` of ``xs``."""
    n = xs.count()
    if n == 0:
        return 0, {q: None for q in probs}
    # The sketch's error in rank, and the two positions between which a quantile lies.
    eps = 3.0 / accuracy + 2.0 / n
    points = [F.lit(min(max(q + side * eps, 0.0), 1.0)) for q in probs for side in (-1, 1)]
    bounds = xs.agg(F.percentile_approx("x", F.array(*points), accuracy)).first()[0]
    tags = []
    for i in range(len(probs)):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        tags.append(
            F.when(F.col("x").between(lo, hi), F.struct(F.lit(i).alias("qi"), F.col("x").alias("v")))
            .when(F.col("x") < lo, F.struct(F.lit(i).alias("qi"), F.lit(None).cast("double").alias("v"))))
    tagged = xs.select(F.explode(F.array(*tags)).alias("t")).where(F.col("t").isNotNull())
    counts = tagged.groupBy(F.col("t.qi").alias("qi"), F.col("t.v").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy("qi").orderBy(F.col("v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    cand = counts.withColumn("upto", F.sum("c").over(w)).where(F.col("v").isNotNull())
    picks = []
    for i, q in enumerate(probs):
        pos = (n - 1) * q
        mine = F.col("qi") == i
        picks.append(F.min(F.when(mine & (F.col("upto") > math.floor(pos)), F.col("v"))).alias(f"lo{i}"))
        picks.append(F.min(F.when(mine & (F.col("upto") > math.ceil(pos)), F.col("v"))).alias(f"hi{i}"))
    chosen = cand.agg(*picks).first()
    out = {}
    for i, q in enumerate(probs):
        pos = (n - 1) * q
        v_lo, v_hi = chosen[f"lo{i}"], chosen[f"hi{i}"]
        out[q] = v_lo + (v_hi - v_lo) * (pos - math.floor(pos))
    return n, out


def exact_quantiles(values: DataFrame, x: str, probs: Sequence[float],
                    accuracy: int = ACCURACY) -> dict[float, float | None]:
    """The exact linear-interpolation quantiles of ``x`` (NULLs skipped; None when empty).

    Runs two small jobs; ``values`` should be cheap to read again (see
    :func:`materialize`).
    """
    xs = values.select(F.col(x).cast("double").alias("x")).where(F.col("x").isNotNull())
    return _pick_exact(xs, probs, accuracy)[1]


def _whiskers(values: DataFrame, x: str, q: dict[float, float | None]) -> dict[str, Column]:
    if q[0.25] is None:
        none = F.lit(None).cast(values.schema[x].dataType)
        return {"lower_whisker": none, "upper_whisker": none}
    iqr = q[0.75] - q[0.25]
    low_fence = q[0.25] - 1.5 * iqr
    high_fence = q[0.75] + 1.5 * iqr
    v = F.col(x)
    xs = v.cast("double")
    ends = values.agg(
        F.min(F.when(xs >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(xs <= high_fence, v)).alias("upper_whisker"),
    ).first()
    kind = values.schema[x].dataType
    return {k: F.lit(ends[k]).cast(kind) for k in ("lower_whisker", "upper_whisker")}


def distribution(values: DataFrame, x: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row with the summary statistics and box-plot numbers of ``x``.

    count, mean, sample std (NULL for one value), min, exact p25/p50/p75,
    max, Tukey whiskers (the most extreme values within 1.5 IQR of the
    quartiles) and the number of values beyond them. With no values, count
    and outlier_count are 0 and the rest NULL.
    """
    values = materialize(values.select(x))
    q = exact_quantiles(values, x, [0.25, 0.5, 0.75], accuracy)
    wk = _whiskers(values, x, q)
    v = F.col(x)
    xs = v.cast("double")
    outside = v.isNotNull() & ((v < wk["lower_whisker"]) | (v > wk["upper_whisker"]))
    quart = {k: F.lit(val).cast("double") for k, val in q.items()}
    return values.agg(
        F.count(xs).alias("count"),
        F.avg(xs).alias("mean"),
        F.stddev_samp(xs).alias("std"),
        F.min(xs).alias("min"),
        quart[0.25].alias("p25"),
        quart[0.5].alias("p50"),
        quart[0.75].alias("p75"),
        F.max(xs).alias("max"),
        wk["lower_whisker"].cast("bigint").alias("lower_whisker"),
        wk["upper_whisker"].cast("bigint").alias("upper_whisker"),
        F.count(F.when(outside, F.lit(1))).alias("outlier_count"),
    )


def summary_statistics(values: DataFrame, x: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row: count, mean, sample std, min, exact p25/p50/p75 and max of ``x``."""
    return distribution(values, x, accuracy).select(
        "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def box_statistics(values: DataFrame, x: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row: q1, median, q3, the whiskers and the number of points beyond them."""
    return distribution(values, x, accuracy).select(
        F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"),
        "lower_whisker", "upper_whisker", "outlier_count")


def outliers(values: DataFrame, x: str, accuracy: int = ACCURACY) -> DataFrame:
    """The rows of ``values`` whose ``x`` lies beyond the box-plot whiskers."""
    values = materialize(values)
    q = exact_quantiles(values, x, [0.25, 0.5, 0.75], accuracy)
    wk = _whiskers(values, x, q)
    v = F.col(x)
    return values.where(v.isNotNull() & ((v < wk["lower_whisker"]) | (v > wk["upper_whisker"])))


def approx_summary(values: DataFrame, x: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row: exact count, min and max; quartiles with rank error at most ``n / accuracy``.

    One mergeable sketch per task; the cost does not grow with distinct values.
    """
    xs = F.col(x).cast("double")
    qs = F.percentile_approx(xs, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return values.agg(
        F.count(xs).alias("count"), F.min(xs).alias("min"), qs.alias("q"), F.max(xs).alias("max"),
    ).select("count", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"), "max")
