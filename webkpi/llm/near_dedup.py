"""Near-duplicate texts by min-max hashing, confirmed on their full shingle sets.

A text is the set of its five-word shingles. Each of 64 permutations gives two
signature values, the smallest and the largest shingle, so 128 values cost 64
hash evaluations. Bands of four values (two permutations) bring two texts of
similarity 0.75 together in at least one of 32 bands, but for one pair in
140,000. Small sets keep both values less often (3 of 4 shingles: every other
time), so up to 32 shingles each permutation is a band of its own besides.

Texts that share a band's values form a bucket. Pairs are never listed:

* equal sets are one text from here on;
* all texts of a bucket join the group of its smallest id, so that any two
  texts of a bucket meet in some group, and each text goes to a group once
  however many bands they share;
* a task links the texts of a group on their full sets, starting from the
  smallest id. What is linked leaves the comparison, so a group of copies costs
  one pass over it.

Lists of texts grow with the corpus, so they are joined by merging and never
broadcast. Groups too large for one task are cut into blocks that each hold the smallest
id. Whatever is not linked to that text there is then compared with every
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text
from webkpi.llm.components import connected_components
from webkpi.llm.frequent import with_facts
from webkpi.llm.shingles import Shingler, mixed
from webkpi.sources.workspace import stage

_PERMUTATIONS, _BANDS = 64, 32
#: Sets of up to so many shingles have further bands of one permutation each.
_SMALL = 32
_FACTORS = mixed(np.arange(1, _PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def min_max_bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The band values of each non-empty set: 32 numbers, and 64 more for small sets."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    bands = np.zeros((len(sets), _BANDS + _PERMUTATIONS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        permuted = shingles * factor
        least, most = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)
        band = bands[:, i * _BANDS // _PERMUTATIONS]
        band[:] = mixed(mixed(band + least) + most)
        bands[:, _BANDS + i] = mixed(mixed(least) + most)
    return [own if len(s) <= _SMALL else own[:_BANDS] for s, own in zip(sets, bands, strict=True)]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first member of each set's component, when sets link at ``percent`` similarity or more.

    Goes from text to linked text and compares each with those not reached yet.
    """
    sizes = np.array(list(map(len, sets)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    first = np.arange(len(sets))
    marked = np.zeros(codes.max() + 1, np.int32)
    left = np.arange(len(sets))  # not reached yet, with their shingles end to end
    reached: list[int] = []
    while len(left):
        if not reached:
            reached.append(left[0])
            keep = left != left[0]
        else:
            text = reached.pop()
            marked[own[text]] = 1
            common = np.add.reduceat(marked[codes], starts)
            marked[own[text]] = 0
            linked = 100 * common >= percent * (sizes[text] + sizes[left] - common)
            first[left[linked]] = first[text]
            reached += left[linked].tolist()
            keep = ~linked
        if not keep.all():
            codes = codes[np.repeat(keep, sizes[left])]
            left = left[keep]
            starts = np.cumsum(np.r_[0, sizes[left][:-1]])
    return first


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` of each text; ``set_id`` is the same for equal sets only."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = list(shingler.sets(part["text"].to_pylist()))
                filled = [s for s in sets if len(s)]
                bands = iter([b.view(np.int64).tolist() for b in min_max_bands(filled)] if filled else [])
                ids = [(int(s.sum()) + 2**64 * int(mixed(s).sum())).to_bytes(16, "big") if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_id": pa.array(ids, pa.binary()),
                    "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return _texts(docs).mapInArrow(signed, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.encode(whole_text(F.col("text")), "UTF-8").alias("text"))


def _links(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between texts that meet in a ``group_id, block`` of ``groups``, each to the first of its component."""

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        first = link_sets(list(Shingler(words).sets(group["text"].to_pylist())), percent)
        more = first != np.arange(len(first))
        return pa.table({"a": ids[more], "b": ids[first[more]]})

    return groups.hint("merge").join(texts, "doc_id").groupBy("group_id", "block").applyInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, block_shingles: int = 1_000_000
) -> DataFrame:
    """Group the near-duplicate texts of ``docs`` (``doc_id``, ``text``); one row out per row in.

    Returns ``doc_id, n_shingles, component_id, kept``. Two texts are linked
    when they share at least ``percent`` percent of their shingles of
    ``words`` words, A-Z in lower case; a shorter text is one shingle. A
    component's id is the smallest ``doc_id`` that can be reached, and that
    document is kept.

    Null and empty texts have no shingles and are linked with nothing. A row
    with a null ``doc_id`` is grouped with equal sets only. Rows that repeat a
    ``doc_id`` are one node. An empty table gives an empty result; other
    columns are not read. ``block_shingles`` bounds what one task compares.
    """
    signed = stage(_signatures(docs, words), "near_dedup")
    # Equal sets go on as one text, that with the smallest id.
    same = stage(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "near_dedup")
    firsts = signed.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    buckets = firsts.where("n_shingles > 0").select(
        "doc_id", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "value"))
    leaders = (
        buckets.groupBy("band", "value").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("texts"))
        .where("texts > 1").drop("texts")
    )
    members = stage(
        buckets.join(leaders.hint("merge"), ["band", "value"]).groupBy("group_id", "doc_id").agg(F.max("size").alias("size")),
        "near_dedup")

    # Saved, as Spark then knows how few groups are so large, and leaves their members where they are.
    cut = stage(members.groupBy("group_id").agg(F.ceil(F.sum("size") / block_shingles).alias("blocks")).where("blocks > 1"), "near_dedup")
    members = stage(members.join(cut, "group_id", "left").fillna(1, ["blocks"]).withColumn(
        "own_block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))), "near_dedup")
    everywhere = F.when(F.col("doc_id") == F.col("group_id"), F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.select("group_id", "doc_id", F.explode(
        F.coalesce(everywhere, F.array("own_block"))).alias("block"))
    texts = _texts(docs)
    links = stage(_links(placed, texts, words, percent), "near_dedup")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        apart = large.join(links.select(F.col("a").alias("doc_id"), F.col("b").alias("group_id")).distinct(),
                           ["doc_id", "group_id"], "left_anti").where("doc_id <> group_id")
        # Every block's texts that are still apart meet the texts of every block.
        row, column = F.col("own_block") * F.col("blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        rows = apart.select("group_id", row.alias("row")).distinct()
        meeting = apart.select("group_id", "doc_id", row.alias("row"), column.alias("column")).union(
            large.join(rows, "group_id").select("group_id", "doc_id", "row", "own_block")
        ).select("group_id", "doc_id", (F.col("row") + F.col("column")).alias("block")).distinct()
        links = links.union(stage(_links(meeting, texts, words, percent), "near_dedup"))

    found = connected_components(links)
    same = same.join(found, same["first_id"] == found["node"], "left").select(
        "set_id", "copies", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return with_facts(signed.drop("bands"), stage(same, "near_dedup"), "set_id", "copies", signed.count()).select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept.

    Follows :func:`near_duplicates`, which takes the ``settings``. Rows that
    share a ``doc_id``, or have none, are documents of their own; those without
    one come last when it is decided which document stays.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        # Numbers in the order of the ids tell the rows apart.
        order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
        rows = stage(docs.orderBy(*order).select(
            F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("row")), "near_dedup")
        return drop_near_copies(rows, **settings).select("row.*")
    dropped = stage(near_duplicates(docs, **settings).where(~F.col("kept")).select(
        F.col("doc_id").alias("dropped_id")).distinct(), "near_dedup")
    return docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["dropped_id"], "left_anti")
