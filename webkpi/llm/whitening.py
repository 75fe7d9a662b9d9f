"""Whitening of embeddings, fitted on distinct vectors.

Components are rounded to steps of a grid, so equal vectors are found exactly.
Identical vectors are grouped first; the covariance weighs each by its number
of copies or by one, and each is whitened once, whatever its number of copies.
The results are then joined back to the rows. A vector that very many rows
share is grouped and joined under several salts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage

_SALTS = 64
#: What is added to every rounded component, and the largest one that is told from larger ones.
_OFFSET, _LARGEST = 1_000_000, 2.0**62


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by their number of components."""
    dims = batch["dim"].to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(pa.array(dims == dim))


def _sums(vectors: DataFrame, column: str, number: str) -> dict[int, np.ndarray]:
    """For every number of components, the weighted sum of each component, as ``number``."""
    value = F.col("value").cast(number) * F.col("weight")
    rows = (vectors.select("dim", "weight", F.posexplode(column).alias("at", "value"))
            .groupBy("dim", "at").agg(F.sum(value).alias("total")).orderBy("dim", "at").collect())
    found: dict[int, list] = {}
    for dim, _, total in rows:
        found.setdefault(dim, []).append(int(total) if number.startswith("decimal") else total)
    return {dim: np.array(totals) for dim, totals in found.items()}


def _covariances(vectors: DataFrame, column: str, n_of: dict[int, int],
                 centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For every number of components, the weighted covariance of the centred vectors.

    A task sends one sum of outer products for each such number, and Spark adds them up.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dim, rows in _by_size(batch):
                v = centred(dim, _matrix(rows[column]))
                sums[dim] = sums.get(dim, 0) + (v * rows["weight"].to_numpy()[:, None]).T @ v
        for dim, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "dim": pa.array([dim] * len(total), pa.int32()), "row": pa.array(range(len(total)), pa.int32()),
                "cells": pa.array(total.tolist(), pa.list_(pa.float64()))})

    cells = vectors.select("dim", "weight", column).mapInArrow(products, "dim int, row int, cells array<double>")
    summed = (cells.select("dim", "row", F.posexplode("cells").alias("column", "cell"))
              .groupBy("dim", "row", "column").agg(F.sum("cell").alias("cell")).orderBy("dim", "row", "column").collect())
    found: dict[int, list[float]] = {}
    for dim, _, _, cell in summed:
        found.setdefault(dim, []).append(cell)
    return {dim: np.array(cells).reshape(math.isqrt(len(cells)), -1) / n_of[dim] for dim, cells in found.items()}


def _squared_distance(n: int, x: np.ndarray, sums: np.ndarray) -> pa.Array:
    """The sum of ``(n * x - sums)`` squared for every row, exact; null beyond 64 bits."""
    apart = n * x.astype(object) - sums if n * float(np.abs(x).max()) > 2**62 else n * x - sums.astype(np.int64)
    if float((apart.astype(float) ** 2).sum(1).max()) > 2**62:
        exact = (apart.astype(object) ** 2).sum(1)
        return pa.array([v if v < 2**63 else None for v in exact], pa.int64())
    return pa.array((apart**2).sum(1), pa.int64())


def whiten(vectors: DataFrame, components: int = 16, grid: int = 64, weigh_copies: bool = False) -> DataFrame:
    """Every vector on the principal components of all, each scaled to a variance of one.

    ``vectors`` has ``vec_id`` and ``embedding``. A component c counts as
    ``x = floor(grid * c) + 1000000``. Mean and covariance are taken over the
    distinct x vectors, each with weight one or, with ``weigh_copies``, its
    number of rows; n is the sum of the weights and the divisor.

    Returns one row per vector and component, up to ``components``, by falling
    variance: ``vec_id, component, n, deviation`` (squared distance of n * x
    from the sums, exact; null if above 64 bits), ``whitened, explained`` (the
    component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of all whitened vectors and the identity
    matrix, one value).

    Vectors that are null, empty, or hold null, NaN or infinite components are
    left out, and rounded components stop at 2^62. Vectors with different
    numbers of components are fitted apart. Components without variance have no
    rows, so a table with a single distinct vector gives none. Repeated and null
    ``vec_id`` keep their rows; other columns are not read.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(numbers, lambda c: F.floor(F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), c * grid))) + _OFFSET)
    rows = stage(
        vectors.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), x.alias("x"))
        .select("vec_id", "x", F.sha2(F.to_json(F.struct("x")), 256).alias("key"),
                F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_SALTS)).cast("int").alias("salt")), "whitening")
    salted = stage(rows.groupBy("key", "salt").agg(F.first("x").alias("x"), F.count("*").alias("copies")), "whitening")
    weight = F.sum("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = stage(salted.groupBy("key").agg(F.first("x").alias("x"), weight.alias("weight"))
                     .withColumn("dim", F.size("x")), "whitening")

    n_of = {r.dim: r.n for r in distinct.groupBy("dim").agg(F.sum("weight").alias("n")).collect()}
    sum_of = _sums(distinct, "x", "decimal(38,0)")
    # The mean in two parts, so that nothing is lost to rounding: a whole number and the rest below one.
    whole = {dim: (total // n_of[dim]).astype(np.int64) for dim, total in sum_of.items()}
    rest = {dim: (total % n_of[dim]).astype(float) / n_of[dim] for dim, total in sum_of.items()}

    def centred(dim: int, x: np.ndarray) -> np.ndarray:
        return (x - whole[dim]) - rest[dim]

    bases, facts = {}, []
    for dim, covariance in _covariances(distinct, "x", n_of, centred).items():
        variance, axes = np.linalg.eigh(covariance)
        variance, axes = variance[::-1], axes[:, ::-1]
        kept = int((variance > dim * np.finfo(float).eps * variance[0])[:components].sum())
        bases[dim] = axes[:, :kept] / np.sqrt(variance[:kept])
        facts += [(dim, i + 1, n_of[dim], float(variance[i] / variance.sum())) for i in range(kept)]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in _by_size(batch):
                x = _matrix(rows["x"])
                yield pa.RecordBatch.from_pydict({
                    "key": rows["key"], "dim": rows["dim"], "weight": rows["weight"],
                    "deviation": _squared_distance(n_of[dim], x, sum_of[dim]),
                    "whitened": pa.array((centred(dim, x) @ bases[dim]).tolist(), pa.list_(pa.float64()))})

    white = stage(distinct.mapInArrow(
        projected, "key string, dim int, weight long, deviation long, whitened array<double>"), "whitening")
    some = white.where(F.size("whitened") > 0)
    means = {dim: total / n_of[dim] for dim, total in _sums(some, "whitened", "double").items()}
    checked = _covariances(some, "whitened", n_of, lambda dim, v: v - means[dim])
    error = max((float(np.abs(c - np.eye(len(c))).max()) for c in checked.values()), default=0.0)

    # Two joins: one gives each salt of a vector its result, the other each row the result of its salt.
    by_salt = salted.select("key", "salt").join(white, "key")
    shares = vectors.sparkSession.createDataFrame(facts, "dim int, component int, n long, explained double")
    return (
        rows.select("vec_id", "key", "salt").join(by_salt, ["key", "salt"])
        .select("vec_id", "dim", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .withColumn("component", F.col("at") + 1)
        .join(F.broadcast(shares), ["dim", "component"])
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", F.lit(error).alias("identity_error")))
