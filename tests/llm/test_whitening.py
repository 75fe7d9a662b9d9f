"""Whitening against numpy over all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from webkpi.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(6, 6)) @ np.diag([3, 2, 1, 0.5, 0.3, 0.2])
    vectors = (rng.normal(size=(300, 6)) @ spread).tolist()
    hot = [vectors[0]] * 150  # a third of all rows
    found = [(i, v, "clash") for i, v in enumerate(vectors + hot)]
    return found + [(900, None, None), (901, [], None), (902, [None] * 6, None), (903, [math.nan] * 6, None), (904, [math.inf] * 6, None)]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_matches_numpy(spark, rows, weigh_copies):
    whole = np.array([[math.floor(64 * c) for c in v] for i, v, _ in rows if i < 900])
    fit = whole if weigh_copies else np.unique(whole, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4, weigh_copies=weigh_copies).collect()
    assert len(got) == 4 * len(whole)
    values = np.zeros_like(expected)
    for r in got:
        values[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert math.isclose(r.explained, variance[-r.component] / variance.sum(), rel_tol=1e-9)
        assert r.deviation == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], fit.sum(0), strict=True))
    sign = np.sign((values * expected).sum(0))
    assert np.allclose(values, expected * sign, atol=1e-9)


def test_vectors_that_do_not_vary_and_huge_ones(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    assert whiten(same).collect() == []
    assert whiten(same.where(F.lit(False))).collect() == []
    # A component that never varies has no variance to scale, and sizes are fitted apart.
    mixed = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0, 2.0], None), (3, [1e300], None), (4, [0.0], None)], SCHEMA)
    got = {(r.vec_id, r.component): (abs(round(r.whitened, 9)), r.deviation, r.n) for r in whiten(mixed).collect()}
    assert got == {(1, 1): (1.0, 128**2, 2), (2, 1): (1.0, 128**2, 2), (3, 1): (1.0, None, 2), (4, 1): (1.0, None, 2)}
