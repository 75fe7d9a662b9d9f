"""Operators on small inputs built here, each checked against a brute-force computation."""

from __future__ import annotations

import uuid
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from webkpi.operators import quantiles, ranking, sequence
from webkpi.operators.graph import pagerank


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Heavy ties and one dominant value, as revenue per visitor has.
    values = np.concatenate([rng.integers(0, 50, 400), np.full(300, 17), rng.integers(1000, 5000, 50)])
    df = spark.createDataFrame(pd.DataFrame({"x": values.astype("int64")}))
    got = quantiles.distribution(df, "x").first()
    assert got["count"] == len(values)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert got[name] == pytest.approx(float(np.quantile(values, q)), rel=1e-12)
    assert got["std"] == pytest.approx(float(np.std(values, ddof=1)), rel=1e-9)
    q1, q3 = np.quantile(values, [0.25, 0.75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got["lower_whisker"] == values[values >= low].min()
    assert got["upper_whisker"] == values[values <= high].max()
    assert got["outlier_count"] == int(((values < values[values >= low].min()) |
                                        (values > values[values <= high].max())).sum())


def test_exact_quantiles_on_large_input_use_brackets(spark):
    # Here a bracket holds a small part of the values, and the selection must still be exact.
    n = 92_345
    df = spark.range(n).select(((F.col("id") * 7919) % 100_003).alias("x"))
    values = (np.arange(n) * 7919) % 100_003
    got = quantiles.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    for q in (0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


def test_distribution_of_empty_and_single_inputs(spark):
    empty = spark.createDataFrame([(None,), (None,)], "x bigint")
    row = quantiles.distribution(empty, "x").first()
    assert row["count"] == 0 and row["outlier_count"] == 0
    assert row["mean"] is None and row["p50"] is None and row["lower_whisker"] is None
    one = spark.createDataFrame([(5,), (None,)], "x bigint")
    row = quantiles.distribution(one, "x").first()
    assert (row["count"], row["std"], row["p25"], row["p75"]) == (1, None, 5.0, 5.0)


def test_visit_sequence_with_small_chunks(spark):
    # A hot visitor with many sessions on one date, NULL dates and a NULL visitor.
    rows = [("a", 20170101)] * 23 + [("a", 20170102)] * 3 + [("a", None)] * 2 + [("b", 20180101)] \
        + [(None, 20170101)] * 4 + [(None, None)]
    df = spark.createDataFrame(rows, "fullVisitorId string, date int")
    got = Counter(tuple(r) for r in sequence.visit_sequence(df, chunk=4).collect())
    expected = Counter()
    pdf = pd.DataFrame(rows, columns=["v", "d"])
    for v, group in pdf.groupby("v", dropna=False):
        dates = sorted(group["d"].tolist(), key=lambda d: (not pd.isna(d), 0 if pd.isna(d) else d))
        for i, d in enumerate(dates, start=1):
            expected[(None if pd.isna(v) else v, None if pd.isna(d) else int(d), i)] += 1
    assert got == expected


def test_ntile_matches_sql_ntile(spark):
    pdf = pd.DataFrame({"k": [f"v{i:03d}" for i in range(37)], "x": [i % 6 for i in range(37)]})
    df = spark.createDataFrame(pdf).repartition(5)
    got = {r.k: r.t for r in ranking.ntile_by(df, 5, [F.col("x").asc(), F.col("k").asc()], "t").collect()}
    df.createOrReplaceTempView("ntile_input")
    expected = {r.k: r.t for r in spark.sql(
        "SELECT k, ntile(5) OVER (ORDER BY x, k) AS t FROM ntile_input").collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1), ("e", "a", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += pr[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - pr).max() <= 1e-14:
            pr = new
            break
        pr = new
    for node in nodes:
        assert got[node] == pytest.approx(pr[idx[node]], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_previous_row_across_partitions_with_a_hot_key(spark):
    from webkpi.operators.ordering import with_previous

    rng = np.random.default_rng(11)
    keys = ["hot"] * 3000 + [f"k{i}" for i in rng.integers(0, 200, 1000)]
    pdf = pd.DataFrame({"k": keys, "t": rng.permutation(len(keys)), "v": rng.integers(0, 5, len(keys)).astype(str)})
    pdf.loc[::37, "v"] = None
    df = spark.createDataFrame(pdf)
    # Keep the range partitions apart so the hot key really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_previous(df, "k", [F.col("t")], "v").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = pdf.sort_values(["k", "t"]).reset_index(drop=True)
    expected["prev_k"] = expected["k"].shift(1)
    expected["prev_v"] = expected["v"].shift(1)
    got = got.sort_values(["k", "t"]).reset_index(drop=True)
    for col in ["prev_k", "prev_v"]:
        assert [None if pd.isna(x) else x for x in got[col]] == [None if pd.isna(x) else x for x in expected[col]]
