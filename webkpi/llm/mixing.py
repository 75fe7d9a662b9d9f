"""Mix sources to target weights by capped water-filling.

Every source is to give words in proportion to its weight, but at most
``max_epochs`` times what it has. Sources whose share is too large are clamped
there and the excess goes to the others by weight, until none is above. In the
end every source gives ``least(cap, weight * level)`` for one common water
level. With sources ordered by cap per weight, the level is the largest of

    (budget - caps of the sources before) / (weights from this source on)

so window sums over the table of sources replace the repeated redistribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webkpi.llm.columns import word_count
from webkpi.sources.workspace import stage

#: Documents of a source are put in seeded order by a number of this many bits.
_PLACE_BITS = 63


def source_targets(
    sources: DataFrame, weights: Sequence[float], epochs: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words that each source gives.

    The sources in code-point order, null last, weigh as ``weights`` says,
    repeating. Together they give ``epochs`` times their words, or all that
    the caps allow. The table has one row per source.
    """
    numbers = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("per_weight", "number")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("number") % len(weights) + 1)
    return (
        sources.withColumn("number", F.row_number().over(numbers) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("per_weight", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(epochs)))
        .withColumn("before", F.sum("cap").over(filling) - F.col("cap"))
        .withColumn("rest", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("budget") - F.col("before")) / F.col("rest")).over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), F.lit(seed)), 1)


def mixing_plan(
    sizes: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often each source's documents are taken, from ``doc_id, source, size``.

    Returns ``source, source_size, target, repeats, last_place``. Every
    document of a source is taken ``repeats`` times, and those up to
    ``last_place`` in the source's seeded order once more, so that the words
    taken miss the target by half a document at most.

    Documents are summed by source and range of places first. Only the range
    in which the target is reached is ordered document by document, so a
    source that holds most of the corpus does not meet in one task.
    """
    placed = sizes.select("source", "size", _place(F.col("doc_id"), seed).alias("place"))
    # As many ranges as documents in each: both grow with the root of the corpus.
    range_bits = sizes.count().bit_length() // 2
    placed = placed.withColumn("range", F.shiftright("place", _PLACE_BITS - range_bits) if range_bits else F.lit(0).cast("long"))
    ranges = stage(placed.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mixing")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, epochs, max_epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stage(
        targets.withColumn("repeats", repeats)
        .withColumn("more", F.col("target") - F.col("repeats") * F.col("source_size")), "mixing")

    of_source = Window.partitionBy("source").orderBy("range")
    reached = (
        ranges.withColumn("start", F.sum("range_size").over(of_source) - F.col("range_size"))
        .join(targets.select(F.col("source").alias("s"), "more"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .where("start <= more and more < start + range_size")
        .select(F.col("source").alias("s"), F.col("range").alias("r"), "start", "more")
    )
    in_order = Window.partitionBy("source").orderBy("place")
    last = (
        placed.join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("end", F.col("start") + F.sum("size").over(in_order))
        .groupBy(F.col("source").alias("s"))
        .agg(F.coalesce(F.max(F.when(F.col("end") - F.col("size") / 2 <= F.col("more"), F.col("place"))),
                        F.min("place") - 1).alias("last_place"))
    )
    return targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", F.col("repeats").cast("int").alias("repeats"),
        F.coalesce("last_place", F.lit(-1)).alias("last_place"))


def _times(seed: int) -> Column:
    return F.col("repeats") + (_place(F.col("doc_id"), seed) <= F.col("last_place")).cast("int")


def _small(sources: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """The table of sources, to be broadcast if it has ``most_rows`` at most, so that texts stay where they are."""
    sources = stage(sources, "mixing")
    return F.broadcast(sources) if sources.count() <= most_rows else sources


def _unclear(ids: DataFrame) -> bool:
    """Whether any ``doc_id`` is missing or repeated."""
    return not ids.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()


def mix_sources(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """What the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, size, source_size, target, taken``. ``size`` is the
    number of words, 0 for null and empty texts; ``taken`` is ``size`` times
    the document's repetitions, a whole number up to ``max_epochs``. A null
    source is a source of its own. Where ids are missing or repeated, rows are
    told apart by their number in the table. An empty table gives an empty
    result; other columns are not read. ``plan`` is passed to
    :func:`mixing_plan`.
    """
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.monotonically_increasing_id().alias("number")), "mixing")
    sizes = sizes.withColumnRenamed("doc_id", "own_id").withColumn("doc_id", F.col("number" if _unclear(sizes) else "own_id"))
    chosen = _small(mixing_plan(sizes, seed=seed, **plan).withColumnRenamed("source", "s"))
    return sizes.join(chosen, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("own_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * _times(seed)).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all columns kept.

    Follows :func:`mix_sources`; documents taken 0 times are left out.
    """
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    if _unclear(sizes):
        rows = stage(docs.select(F.monotonically_increasing_id().alias("doc_id"), "source", "text", F.struct("*").alias("row")), "mixing")
        return mixed_documents(rows, seed, **plan).select("row.*")
    chosen = _small(
        mixing_plan(sizes, seed=seed, **plan).select(F.col("source").alias("s"), "repeats", "last_place"))
    rows = docs.select("doc_id", "source", F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    return (
        rows.join(chosen, F.col("source").eqNullSafe(F.col("s")))
        .select("row", F.explode(F.array_repeat(F.lit(0), _times(seed))).alias("copy"))
        .select("row.*")
    )
