"""Exact highest inner products, with vectors taken in order of length.

No inner product exceeds the product of the two lengths, so candidates are
compared from the longest down, and a query is done when even the longest
vector left cannot reach its k-th best score. All vectors are rotated so that
their first coordinates hold most of their length (the singular vectors of the
whole table). A block of candidates is first scored on those alone; by
Cauchy-Schwarz the rest adds at most the product of the remaining lengths, and
only pairs that can still reach the k-th best score are computed in full, in
whole numbers.

The table is cut into bands by length. All queries meet the band of the longest
vectors first; what they find there decides which of the other bands they have
to meet at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage

#: Candidates that are scored together; coordinates that are scored first.
_BLOCK, _HEAD = 1024, 16

#: Bands of length that the table is cut into at most.
_BANDS = 16

_FOUND = "query_id long, vec_id long, score long"


def _whole_vectors(vectors: DataFrame, is_query: Column, scale: int) -> DataFrame:
    """``vec_id, asks, v, dim, length``, components as ``floor(scale * x)``, for complete vectors only.

    Rows also have a ``number`` of their own.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), is_query.alias("asks"),
        F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("v"),
        F.size("embedding").alias("dim"), F.monotonically_increasing_id().alias("number"),
    ).withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([p.flatten().to_numpy(zero_copy_only=False) for p in parts]).reshape(-1, dim)


def _rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For every number of components, the singular vectors of all vectors, strongest first.

    Tasks send one sum of outer products each for every such number, added up in Spark.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                v = _matrix(batch.filter(pa.array(dims == dim))["v"], dim)
                sums[dim] = sums.get(dim, 0) + v.T @ v
        for dim, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"dim": pa.array([dim] * dim, pa.int32()), "row": pa.array(range(dim), pa.int32()),
                 "cells": pa.array(total.tolist(), pa.list_(pa.float64()))})

    cells = vectors.select("dim", "v").mapInArrow(products, "dim int, row int, cells array<double>")
    summed = (
        cells.select("dim", "row", F.posexplode("cells").alias("column", "cell"))
        .groupBy("dim", "row", "column").agg(F.sum("cell").alias("cell")).collect()
    )
    grams: dict[int, np.ndarray] = {}
    for dim, row, column, cell in summed:
        grams.setdefault(dim, np.zeros((dim, dim)))[row, column] = cell
    return {dim: np.linalg.eigh(gram)[1][:, ::-1] for dim, gram in grams.items()}


def best_of_tile(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
    turn: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query, ties to the smaller id; as query number, vector id and score.

    Vectors that score below the query's ``least`` may be left out.
    """
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.lexsort((ids, -lengths))
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    q_lengths = np.sqrt((queries**2).sum(1))
    q_turned, v_turned = queries @ turn, vectors @ turn
    q_rest, v_rest = (np.sqrt((m[:, _HEAD:] ** 2).sum(1)) for m in (q_turned, v_turned))
    slack = 1e-9 * (1 + q_lengths * (lengths[0] if len(lengths) else 0))  # for rounding in the rotation
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(vectors), _BLOCK):
        block = slice(at, at + _BLOCK)
        wanted = np.maximum(scores[:, -1], least)
        open_ = np.flatnonzero(q_lengths * lengths[at] + slack >= wanted)
        if not len(open_):
            break
        head = q_turned[open_, :_HEAD] @ v_turned[block, :_HEAD].T
        bound = head + np.outer(q_rest[open_], v_rest[block]) + slack[open_, None]
        alive = bound >= wanted[open_, None]
        for i, mine in zip(open_[alive.any(1)], alive[alive.any(1)], strict=True):
            own = ids[block][mine]
            exact = vectors[block][mine] @ queries[i]
            exact, own = exact[own != query_ids[i]], own[own != query_ids[i]]
            all_scores, all_ids = np.r_[scores[i], exact], np.r_[found[i], own]
            best = np.lexsort((all_ids, -all_scores))[:k]
            scores[i], found[i] = all_scores[best], all_ids[best]
    row, column = np.nonzero(scores > -np.inf)
    return row, found[row, column], scores[row, column]


def bands_to_meet(queries: DataFrame, best: DataFrame, longest: list[float], k: int) -> DataFrame:
    """Add to ``queries`` (``vec_id, length``) their k-th score so far as ``least``, and ``reach``.

    ``best`` has the ranked results so far. ``longest`` has the greatest length in each band, from the
    longest vectors down; only the first ``reach`` bands can still change a query's results.
    """
    known = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounds = F.array(*map(F.lit, longest))
    least = F.coalesce("least", F.lit(float("-inf")))
    reaching = F.filter(bounds, lambda bound: bound * F.col("length") * (1 + 1e-9) + 1e-9 >= least)
    return queries.join(known, "vec_id", "left").withColumns({"least": least, "reach": F.size(reaching)})


def rows_by_reach(counts: Mapping[int, int], tile_queries: int) -> list[tuple[int, int, int]]:
    """Rows of tiles for queries, given their number by reach, from the farthest reach down.

    Returns the least and the greatest reach of each group and its number of rows. Reaches with few
    queries share a row with the next lower ones.
    """
    groups: list[tuple[int, int, int]] = []
    held, top = 0, 0
    for reach in sorted(counts, reverse=True):
        held, top = held + counts[reach], top or reach
        if held >= tile_queries or reach == min(counts):
            groups.append((reach, top, -(-held // tile_queries)))
            held = top = 0
    return groups


def _meet(
    candidates: DataFrame, queries: DataFrame, slices: list[int], first: int, groups: list[tuple[int, int, int]],
    turns: dict[int, np.ndarray], k: int,
) -> DataFrame:
    """The best candidates for each query in every tile where the two meet.

    Columns of tiles are the slices of the bands from ``first`` on, in order; rows are those of ``groups``.
    """
    starts = np.cumsum([0, *slices]).tolist()
    band = F.col("band")
    slice_of = F.array(*map(F.lit, starts))[band] + F.pmod(F.xxhash64("number"), F.array(*map(F.lit, slices))[band])
    rows = F.array(*(F.lit(sum(n for _, top, n in groups if top > b)) for b in range(len(slices))))[band]
    row, ends, before = F.lit(None).cast("long"), F.lit(None).cast("int"), 0
    for least, top, n in groups:
        mine = F.col("reach").between(least, top)
        row = F.when(mine, before + F.pmod(F.xxhash64("vec_id"), F.lit(n))).otherwise(row)
        ends = F.when(mine, F.lit(starts[top])).otherwise(ends)
        before += n
    fields = ["vec_id", "v", "dim"]
    tiles = candidates.where((band >= first) & (rows > 0)).select(
        *fields, F.lit(False).alias("asks"), F.lit(None).cast("double").alias("least"), slice_of.cast("int").alias("column"),
        F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"),
    ).union(queries.where(F.col("reach") > first).select(
        *fields, F.lit(True).alias("asks"), "least", F.explode(F.sequence(F.lit(starts[first]), ends - 1)).alias("column"),
        row.cast("int").alias("row")))

    def searched(tile: pa.Table) -> pa.Table:
        asking = tile["asks"]
        mine, others = tile.filter(asking), tile.filter(pc.invert(asking))
        dim = tile["dim"][0].as_py()
        if not (len(mine) and len(others)):
            return pa.table({"query_id": [], "vec_id": [], "score": []}, pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}))
        query_ids = mine["vec_id"].to_numpy()
        query, found, score = best_of_tile(
            _matrix(mine["v"], dim), query_ids, mine["least"].to_numpy(), _matrix(others["v"], dim),
            others["vec_id"].to_numpy(), turns[dim], k)
        return pa.table({"query_id": query_ids[query], "vec_id": found, "score": score.astype(np.int64)})

    return tiles.groupBy("dim", "column", "row").applyInArrow(searched, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
    tile_vectors: int = 4096, tile_queries: int = 2048,
) -> DataFrame:
    """For each vector with ``is_query``, the ``k`` others with the highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``, ranked
    from 1, ties to the smaller ``vec_id``; fewer rows if there are fewer
    candidates. Scores are exact while they stay below 2^53.

    Vectors that are null, empty or hold null, NaN or infinite components take
    no part, and only vectors with equally many components are compared. Rows
    with a null ``vec_id`` take no part either. Rows that repeat a ``vec_id``
    are candidates each, but not for their own id. As queries they share one
    ranking, to which equal rows add nothing. An empty table gives an empty
    result; other columns are not read.

    Queries and candidates meet in tiles of bounded size, each of which returns
    at most ``k`` rows a query. Tiles of vectors too short to reach a query's
    ``k``-th score are not made for it.
    """
    whole = stage(_whole_vectors(vectors.where("vec_id is not null"), is_query, scale), "inner_products")
    turns = _rotations(whole)
    bands = min(_BANDS, -(-whole.count() // tile_vectors)) or 1
    cuts = whole.approxQuantile("length", [1 - i / bands for i in range(1, bands)], 0.001) if bands > 1 else []
    shorter = sum((F.when(F.col("length") < cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    candidates = whole.withColumn("band", shorter)
    sizes = candidates.groupBy("band").agg(F.count("*"), F.max("length")).orderBy("band").collect()
    slices = [-(-count // tile_vectors) for _, count, _ in sizes] or [1]
    longest = [length for _, _, length in sizes]

    queries = stage(whole.where("asks").select("vec_id", "v", "dim", "length").distinct(), "inner_products")
    everyone = queries.withColumns({"least": F.lit(float("-inf")), "reach": F.lit(1)})
    rows = -(-queries.count() // tile_queries) or 1
    best = _ranked(_meet(candidates, everyone, slices, 0, [(1, 1, rows)], turns, k), k)
    if len(slices) == 1:
        return best
    best = stage(best, "inner_products")
    waiting = stage(bands_to_meet(queries, best, longest, k).where("reach > 1"), "inner_products")
    groups = rows_by_reach({r.reach: r["count"] for r in waiting.groupBy("reach").count().collect()}, tile_queries)
    if not groups:
        return best
    later = _meet(candidates, waiting, slices, 1, groups, turns, k)
    return _ranked(best.select("query_id", "vec_id", "score").union(later), k)
