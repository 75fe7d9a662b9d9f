"""Joining a table in which a few keys have very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than this share of all rows, and at least so many of them, are frequent. There are 10,000 at most.
_SHARE, _LEAST = 1e-4, 1000
_SPREAD = 1024


def with_facts(rows: DataFrame, facts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """A left join of ``rows`` with ``facts``, which has one row per ``key``.

    ``count`` is a column of ``facts`` that says how many rows have the key,
    out of ``total``. The facts of frequent keys are broadcast, and their rows
    are dealt over all tasks, as are those without a key.
    """
    names = [name for name in facts.columns if name != key]
    frequent = facts.where(F.col(count) > max(_LEAST, int(total * _SHARE))).select(key, F.struct(*names).alias("_known"))
    marked = rows.join(F.broadcast(frequent), key, "left")
    anywhere = 1 + F.pmod(F.monotonically_increasing_id(), F.lit(_SPREAD))
    dealt = marked.withColumn("_spread", F.when(F.col("_known").isNull() & F.col(key).isNotNull(), 0).otherwise(anywhere))
    others = facts.select(key, F.struct(*names).alias("_found"), F.lit(0).cast("long").alias("_spread"))
    joined = dealt.join(others, [key, "_spread"], "left").withColumn("_known", F.coalesce("_known", "_found"))
    return joined.select(*rows.columns, *(F.col(f"_known.{name}").alias(name) for name in names))
