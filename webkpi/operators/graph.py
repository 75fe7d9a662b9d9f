"""PageRank over a weighted directed graph, as a distributed power iteration.

Each step joins the current scores with the normalized edges and sums the
contributions per target - two shuffles over the edge list, nothing gathered.
Rank held by nodes without outgoing edges is spread evenly over all nodes.
The unnormalized step ``x(v) = (1 - d) / N + d * sum(in-contributions)``
is saved to the shared folder (a table of one row per node), and a small
aggregation over the saved step gives its total and extreme changes; the missing mass
``(1 - total) / N`` is exactly the dangling share, so scores stay a
probability distribution. Each step reads the previous scores twice, so
saving every step also keeps the query plan from doubling in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.sources.workspace import stage


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Scores per node (columns ``node``, ``rank``) of the edge list ``(src, dst, weight)``.

    Stops when no score changes by more than ``tolerance`` in a step.
    """
    e = stage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")),
              "pagerank_edges")
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = stage(e.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")),
                 "pagerank_edges")
    nodes = stage(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct(),
                  "pagerank_nodes")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    while True:
        contrib = (ranks.join(norm, ranks["node"] == norm["src"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        x = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
             .select("node", F.col("rank").alias("old"),
                     (F.lit((1 - damping) / n) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("x")))
        x = stage(x, "pagerank_step")
        stats = x.agg(F.sum("x").alias("total"), F.max(F.col("x") - F.col("old")).alias("hi"),
                      F.min(F.col("x") - F.col("old")).alias("lo")).first()
        shift = (1.0 - stats["total"]) / n
        ranks = x.select("node", (F.col("x") + F.lit(shift)).alias("rank"))
        if max(abs(stats["hi"] + shift), abs(stats["lo"] + shift)) <= tolerance:
            return ranks
