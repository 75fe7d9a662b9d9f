"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage


def _rank(node: Column, step: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(step)).alias("r"), node.alias("n"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``, both bigint), as ``node, component``.

    ``component`` is the smallest node that can be reached. In every step each
    node points to the neighbour that ranks lowest in a new random order, if
    that ranks below itself, and both ends of a link move to what they point
    to. A constant share of the nodes drops out of the links each time, long
    chains included, so a few steps are enough; each saves its tables.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct(), "components")
    roots = stage(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                  .withColumn("root", F.col("node")), "components")
    step = 0
    while not links.isEmpty():
        step += 1
        lowest = links.union(links.select("b", "a")).groupBy("a").agg(F.min(_rank(F.col("b"), step)).alias("lowest"))
        moves = stage(
            lowest.where(F.col("lowest") < _rank(F.col("a"), step))
            .select(F.col("a").alias("old"), F.col("lowest.n").alias("new")), "components")

        def moved(table: DataFrame, column: str) -> DataFrame:
            to = F.coalesce("new", column).alias(column)
            return table.join(moves, table[column] == moves["old"], "left").select(
                *(to if c == column else c for c in table.columns))

        links = stage(moved(moved(links, "a"), "b").where("a <> b").distinct(), "components")
        roots = stage(moved(roots, "root"), "components")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
