"""Labelled texts to learn from: a bounded sample without the held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text
from webkpi.sources.workspace import stage


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def declared_length(docs: DataFrame) -> Column:
    """The number of characters that the metadata gives, null if there is none."""
    return F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")


def training_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most_rows: int) -> DataFrame:
    """``text, declared, label, part`` of about ``most_rows`` labelled documents at most, saved.

    Only rows of ``labels`` for which ``learn`` holds are used; if there are
    more than ``most_rows``, a fixed random share of them is. ``part`` is a
    random number from 0 to 3 for cross-fitting. Null labels and documents
    without a label are left out. The sample's ids are broadcast, which
    ``most_rows`` bounds. ``declared`` is the length that ``n_chars`` gives, if
    ``docs`` has that column.
    """
    known = labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = most_rows / max(known.count(), most_rows)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000))
    sample = known.where(chance < int(share * 1_000_000)).select(
        F.col("doc_id").cast("long").alias("labelled_id"), (F.col(label) > 0).cast("double").alias("label"),
        F.pmod(F.xxhash64("doc_id", F.lit(18)), F.lit(4)).cast("int").alias("part"))
    texts = docs.select(F.col("doc_id"), whole_text(F.col("text")).alias("text"), declared_length(docs).alias("declared"))
    return stage(
        texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
        .select("text", "declared", "label", "part"), "labelled")
