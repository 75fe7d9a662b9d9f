"""Best-fit packing of documents into training sequences of several lengths.

Documents are cut into pieces no longer than the longest sequence. Pieces are
packed longest first: each goes to the open bin that it fills best, and when
none has room, a bin opens whose length costs least per word that it can hold
of the pieces still to come. When all is packed, every bin shrinks to the shortest permitted
length that holds its contents.

Pieces are dealt at random to shards of bounded size, which tasks pack one by
one. Only lengths and ids move, and a shard is full enough that splitting the
work costs no more than one loosely filled bin of each length per shard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import word_count
from webkpi.llm.token_counts import count_tokens
from webkpi.sources.workspace import stage

#: Permitted sequence lengths in tokens, and what a sequence of each costs to train on: a fixed
#: overhead of 32, its tokens, and for attention their square over 8,192. Shorter sequences are cheaper if they are full.
CAPACITIES = {512: 576, 1024: 1184, 2048: 2592}


def _fill(space: int, lengths: int, counts: Sequence[int]) -> int:
    """Words that go into ``space``, longest pieces first; bit n of ``lengths`` is set if ``counts[n]`` pieces are left."""
    left = space
    while fitting := lengths & ((2 << left) - 1):
        length = fitting.bit_length() - 1
        left -= length * min(left // length, counts[length])
        lengths = fitting ^ (1 << length)
    return space - left


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces, given longest first, into bins of the lengths in ``costs``.

    Returns each piece's bin and its offset there, and each bin's final length.
    """
    capacities = sorted(costs)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened: list[int] = []
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    spaces = 0  # bit n is set while a bin has room for exactly n more words
    counts = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()  # pieces to come, by length
    to_come = sum(1 << n for n, count in enumerate(counts) if count)
    for i, length in enumerate(lengths):
        counts[length] -= 1
        if not counts[length]:
            to_come ^= 1 << length
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space = min((c for c in capacities if c >= length),
                        key=lambda c: (costs[c] / (length + _fill(c - length, to_come, counts)), c))
            number = len(opened)
            opened.append(space)
            free.append(space)
        bins[i], offsets[i] = number, opened[number] - space
        free[number] = space - length
        if free[number]:
            by_space[free[number]].append(number)
            spaces |= 1 << free[number]
    used = np.array(opened, np.int64) - np.array(free, np.int64)
    return bins, offsets, np.array(capacities)[np.searchsorted(capacities, used)]


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = CAPACITIES,
    length: Column | None = None,
    shard_pieces: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Pack each row of ``docs`` (``doc_id``, ``text``) into training sequences.

    Returns one row per piece: ``doc_id``; ``start, length``, the piece's part
    of the document; ``bin_id, bin_offset, bin_length``, where it lies. Lengths
    count words unless ``length`` gives another measure, such as tokens.
    ``costs`` has the permitted sequence lengths and what one of each costs.

    A document longer than the longest sequence is cut into full pieces and a
    rest. Null and empty texts, of length 0, have a row with null bin columns.
    Rows that repeat a ``doc_id`` are packed each for itself. An empty table
    gives an empty result; columns other than those named are not read.
    """
    longest = max(costs)
    size = F.col("size")
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(length if length is not None else word_count(F.col("text")), F.lit(0))
                        .cast("long").alias("size"))
    pieces = stage(
        sizes.select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(longest)))
                     .alias("start"))
        .select("doc_id", "start", F.least(size - F.col("start"), F.lit(longest)).alias("length"),
                F.monotonically_increasing_id().alias("number")), "packing")
    shards = -(-pieces.count() // shard_pieces) or 1
    # Rows that repeat an id share a shard, and equal pieces are interchangeable, so reruns agree. Only where an id has
    # more rows than a small part of a shard, or very many have none, are they dealt by their number.
    frequent = pieces.groupBy(F.col("doc_id").alias("id"), F.col("start").alias("at")).count().where(
        F.col("count") > shard_pieces // 20)
    own_number = F.when(F.col("count").isNotNull(), F.col("number"))
    shard = F.pmod(F.xxhash64(F.col("doc_id"), F.col("start"), own_number, F.lit(seed)), F.lit(shards))

    def packed(shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, lengths = best_fit(shard_rows["length"].to_pylist(), costs)
        number = shard_rows["shard"].to_numpy() + bins * shards
        return (shard_rows.drop_columns("shard").append_column("bin_id", pa.array(number))
                .append_column("bin_offset", pa.array(offsets)).append_column("bin_length", pa.array(lengths[bins])))

    columns = "doc_id long, start long, length long, bin_id long, bin_offset long, bin_length long"
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("start") == F.col("at"))
    full = pieces.where("length > 0").join(F.broadcast(frequent), same, "left").select(
        "doc_id", "start", "length", shard.alias("shard"))
    empty = pieces.where("length = 0").select(
        "doc_id", "start", "length", *(F.lit(None).cast("long").alias(c) for c in ("bin_id", "bin_offset", "bin_length")))
    return full.groupBy("shard").applyInArrow(packed, columns).unionByName(empty)


def pack_tokens(docs: DataFrame, tokenizer_file: str | None = None, costs: Mapping[int, float] = CAPACITIES) -> DataFrame:
    """Pack each row of ``docs`` by its tokens, so that no sequence holds more of them than its length.

    Returns what :func:`pack_documents` returns, with ``start, length`` counting the tokens of
    ``tokenizer_file``; see :func:`webkpi.llm.token_counts.count_tokens` for its default.
    """
    return pack_documents(count_tokens(docs, tokenizer_file), costs, length=F.col("n_tokens"))
