"""Markov-chain channel attribution by removal effect.

A journey is one visitor's sessions with a channel, ordered by start time
(then visit id), ending at the first session with a transaction (converted)
or at the last session. Consecutive equal channels merge. Counting the
transitions start -> channel, channel -> channel and last channel ->
conversion/null over all journeys gives a first-order absorbing Markov chain;
a channel's removal effect is the relative drop of the conversion
probability when every transition into it is sent to null.

The heavy part - ordering each visitor's sessions to find consecutive
channels - never puts one visitor's whole history in one task: sessions are
range-partitioned and sorted by (visitor, start, visit id), so even one
visitor's sessions spread over many tasks, and the previous session of each
partition's first row comes from a table of one row per partition (see
:func:`webkpi.operators.ordering.with_previous`). Only the transition counts, a table of at
most (channels + 2)^2 rows, reach the Spark driver, where the small linear
systems of the chain are solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.operators.ordering import with_previous
from webkpi.sources.workspace import stage

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"
_SALTS = 16


def transition_counts(facts: DataFrame) -> DataFrame:
    """``(src, dst, n)`` transition counts over all journeys."""
    s = facts.where(F.col("fullVisitorId").isNotNull() & F.col("channelGrouping").isNotNull()).select(
        F.col("fullVisitorId").alias("v"), F.col("channelGrouping").alias("ch"),
        F.struct(F.col("visitStartTime").alias("t"), F.col("visitId").alias("i")).alias("o"),
        F.coalesce(F.col("transactions") >= 1, F.lit(False)).alias("conv"),
    )
    # Exact repeats sit next to each other in a journey and merge; collapsing them first
    # (partial aggregation) keeps copies of one session from piling up in one task.
    s = s.groupBy("v", "o", "ch").agg(F.max("conv").alias("conv"))
    # A visitor may have a large share of all sessions, so both sides of the join are salted.
    cut = s.where("conv").groupBy("v").agg(F.min("o").alias("cut")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    s = s.withColumn("salt", F.pmod(F.xxhash64("o"), F.lit(_SALTS)).cast("int"))
    kept = stage(s.join(cut, ["v", "salt"], "left").where(F.col("cut").isNull() | (F.col("o") <= F.col("cut")))
                 .drop("salt"), "attribution")
    ordered = with_previous(kept.select("v", "o", "ch"), "v", [F.col("o")], "ch")
    inner = ordered.where((F.col("prev_v") == F.col("v")) & (F.col("prev_ch") != F.col("ch"))).select(
        F.col("prev_ch").alias("src"), F.col("ch").alias("dst"))
    journeys = kept.groupBy("v").agg(
        F.min_by("ch", "o").alias("first"), F.max_by("ch", "o").alias("last"),
        F.max(F.coalesce(F.col("o") == F.col("cut"), F.lit(False))).alias("converted"))
    starts = journeys.select(F.lit(START).alias("src"), F.col("first").alias("dst"))
    ends = journeys.select(F.col("last").alias("src"),
                           F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst"))
    return inner.unionByName(starts).unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _conversion_probability(states: list[str], prob: np.ndarray, removed: str | None) -> float:
    """Probability of reaching conversion from start, with ``removed`` sent to null."""
    index = {s: i for i, s in enumerate(states)}
    p = prob.copy()
    if removed is not None:
        r = index[removed]
        p[:, index[NULL]] += p[:, r]
        p[:, r] = 0.0
        p[r, :] = 0.0
        p[r, index[NULL]] = 1.0
    transient = [i for s, i in index.items() if s not in (CONVERSION, NULL)]
    q = p[np.ix_(transient, transient)]
    b = p[np.ix_(transient, [index[CONVERSION]])][:, 0]
    x = np.linalg.solve(np.eye(len(transient)) - q, b)
    return float(x[transient.index(index[START])])


def markov_attribution(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Per channel: removal effect and conversions attributed in proportion to it."""
    counts = transition_counts(facts).collect()
    states = sorted({r["src"] for r in counts} | {r["dst"] for r in counts} | {START, CONVERSION, NULL})
    index = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for r in counts:
        m[index[r["src"]], index[r["dst"]]] += r["n"]
    out = m.sum(axis=1, keepdims=True)
    prob = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    for absorbing in (CONVERSION, NULL):
        prob[index[absorbing], :] = 0.0
        prob[index[absorbing], index[absorbing]] = 1.0
    converted = int(sum(r["n"] for r in counts if r["dst"] == CONVERSION))
    channels = [s for s in states if s not in (START, CONVERSION, NULL)]
    base = _conversion_probability(states, prob, None) if channels else 0.0
    effects = {}
    for c in channels:
        effects[c] = (1.0 - _conversion_probability(states, prob, c) / base) if base > 0 else None
    total = sum(e for e in effects.values() if e is not None)
    rows = [(c, e, (converted * e / total) if (e is not None and total > 0) else None)
            for c, e in effects.items()]
    return spark.createDataFrame(rows, "channel string, removal_effect double, attributed_conversions double")
