"""Top inner products against scoring every pair in whole numbers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from webkpi.llm.inner_products import bands_to_meet, rows_by_reach, top_inner_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force(rows, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in whole.items():
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole.items()
                            if i != q and len(b) == len(a))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def search(spark, rows, **settings):
    df = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 5 == 0, **settings).collect()}


def test_matches_all_pairs_in_one_and_many_tiles(spark):
    rng = random.Random(2)
    rows = []
    for i in range(700):
        length = rng.choice([0.1, 1, 1, 5])
        rows.append((i, [length * rng.gauss(0, 1 / (j + 1)) for j in range(24)], "x"))
    rows += [(1000 + i, rows[i % 20][1], "copy") for i in range(60)]  # ties
    rows += [(2000, None, None), (2005, [], None), (2010, [1.0, None], None), (2015, [float("nan")] * 24, None),
             (2020, [float("inf")] + [0.0] * 23, None), (None, [1.0] * 24, None), (2025, [1.0, 2.0], None), (2026, [3.0, -1.0], None)]
    expected = brute_force(rows)
    assert search(spark, rows) == expected
    assert search(spark, rows, tile_vectors=100, tile_queries=40) == expected


def test_repeated_query_rows_find_each_neighbour_once(spark):
    rows = [(i, [1.0 + i, 0.5], None) for i in range(5, 30)]
    expected = {r for r in brute_force(rows) if r[0] == 5}
    assert {r for r in search(spark, rows + rows[:1] * 3) if r[0] == 5} == expected


def test_bands_of_short_vectors_are_skipped(spark):
    queries = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 2.0)], "vec_id long, length double")
    best = spark.createDataFrame([(1, 1, 9), (1, 2, 8), (2, 1, 9), (2, 2, 2), (3, 1, 9)], "query_id long, rank int, score long")
    met = bands_to_meet(queries, best, [10.0, 4.0, 3.0, 0.5], k=2)
    assert {r.vec_id: r.reach for r in met.collect()} == {1: 2, 2: 3, 3: 4}


def test_queries_of_like_reach_share_rows():
    assert rows_by_reach({2: 500, 4: 30, 5: 80, 9: 10}, tile_queries=100) == [(4, 9, 2), (2, 2, 5)]
    assert rows_by_reach({3: 7}, tile_queries=100) == [(3, 3, 1)]
    assert rows_by_reach({}, tile_queries=100) == []


def test_long_and_equally_long_vectors(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) * (50 if i % 30 == 0 else 0.1) for _ in range(20)], None) for i in range(400)]
    rows += [(1000 + i, [1.0] + [0.0] * 19, "the same in a third of all rows") for i in range(200)]
    assert search(spark, rows, tile_vectors=30, tile_queries=10) == brute_force(rows)


def test_few_and_no_rows(spark):
    assert search(spark, [(5, [1.0, 0.5], None), (6, [-1.0, 0.0], None)]) == {(5, 1, 6, -1024 * 1024)}
    assert search(spark, []) == set()
