"""Exact duplicates of texts, found by combining in three steps.

Texts are equal when they are identical after lower-casing A-Z. Every step
groups by the full text beside its digest, so texts whose digests collide are
never taken for copies:

1. each task combines the copies among its own rows (the map side of the
   aggregation);
2. what the tasks are left with is merged by digest, and for digests that are
   frequent also by a salt, so that no task merges more than a share of them;
3. the winners of the salts are combined into one per text.

Only the second step moves whole texts of ordinary documents, and it moves
them once. Members then find their group by digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import lower_ascii, whole_text
from webkpi.llm.frequent import with_facts
from webkpi.sources.workspace import stage


def sha256(content: Column) -> Column:
    """The 32-byte SHA-256 of a text in UTF-8."""
    return F.unhex(F.sha2(content, 256))


def exact_copies(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    hot_rows: int = 1000,
    hot_share: float = 1e-4,
    salts: int = 16,
) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id``, ``text``); one row out per row in.

    Returns ``doc_id, keep_id, group_size, kept, digest``: the row with the
    largest ``doc_id`` of a group is kept. Null texts count as empty ones, and
    empty texts are equal to each other. A null ``doc_id`` is the smallest; a
    group of nothing but nulls keeps them. Rows that repeat a ``doc_id`` count
    in ``group_size`` and are kept or dropped together. An empty table gives
    an empty result. Other columns are not read.

    A digest is salted when more than ``hot_rows`` rows and more than the
    share ``hot_share`` of all rows have it, which at most ``1 / hot_share``
    digests do; only their list is broadcast.
    """
    texts = docs.select("doc_id", lower_ascii(whole_text(F.col("text"))).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    members = stage(texts.select("doc_id", "digest"), "exact_dedup")

    hot = (
        members.groupBy("digest").count()
        .where(F.col("count") > max(hot_rows, int(members.count() * hot_share)))
        .select("digest", F.lit(True).alias("hot"))
    )
    merged = (
        texts.withColumn("task", F.spark_partition_id())
        .join(F.broadcast(hot), "digest", "left")
        .withColumn("salt", F.when(F.col("hot"), F.col("task") % salts))
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content")))
    )
    merged = stage(merged, "exact_dedup")
    groups = merged.where("salt is null").select("digest", "keep_id", "group_size").unionByName(
        merged.where("salt is not null").groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )

    colliding = stage(groups.groupBy("digest").count().where("count > 1").select("digest"), "exact_dedup")
    copied = groups.where("group_size > 1")
    if colliding.isEmpty():
        found = with_facts(members, copied, "digest", "group_size", members.count())
    else:
        found = members.join(copied, "digest", "left")
        apart = texts.join(colliding, "digest", "left_semi")
        by_text = apart.groupBy("digest", "content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.join(colliding, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "content"]).drop("content"))
    return found.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Follows :func:`exact_copies`; of rows that repeat both ``doc_id`` and
    text, one stays. Rows that share a ``doc_id``, or have none, but differ in
    text are each judged by their own text.
    """
    copies = stage(exact_copies(docs), "exact_dedup")
    dropped = copies.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), "digest").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id",
                       sha256(lower_ascii(whole_text(F.col("text")))).alias("digest"))
    same = rows["doc_id"].eqNullSafe(dropped["dropped_id"]) & (rows["digest"] == dropped["digest"])
    left = rows.join(dropped.hint("merge"), same, "left_anti")
    repeated = copies.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    return (left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "digest"])).select("row.*")
