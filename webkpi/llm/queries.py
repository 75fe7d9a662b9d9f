"""The corpus operators run over a folder of tables, one function per report.

Each function takes a SparkSession and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, applies one operator to
the whole table with its production settings, and returns one row per record
with the decision made about it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.llm import (
    alignment, exact_dedup, inner_products, licenses, mixing, near_dedup, packing, quality, token_counts, toxicity, warc, whitening)
from webkpi.llm.labelled import fold
from webkpi.sources.workspace import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix to target weights takes of every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def tokens_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and which ones exceed 2,048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def licenses_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes.

    ``base_labels`` come from phrases alone, ``labels`` also from spans that
    follow a licence's notice. ``score`` is 1 where a phrase stands, else the
    largest share of a notice that is covered.
    """
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    named, quoted = F.col("phrases.label"), F.col("spans.label")
    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(named, quoted))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.least(F.lit(1.0), F.coalesce(F.array_max("spans.cover"), F.lit(0.0)))).alias("score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 512, 1,024 and 2,048 tokens."""
    return packing.pack_tokens(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from a WARC archive of all pages, repeats as revisits."""
    archive = new_run_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates, and which document of each component stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return inner_products.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut every document, and how usual their links are."""
    return alignment.align_tokens(_table(spark, folder, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first 16 principal components, each with a variance of one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def _scores(spark: SparkSession, folder: str, score: Callable[..., DataFrame], folds: int, held_out: int,
            threshold: float) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out fold."""
    part = fold(F.col("doc_id"), folds)
    scored = score(_table(spark, folder, "documents"), _table(spark, folder, "labels"), learn=part != held_out)
    return scored.select("doc_id", (part == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; every fifth label is held out for evaluation."""
    return _scores(spark, folder, toxicity.score_toxicity, folds=5, held_out=0, threshold=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; every fourth label is held out for evaluation."""
    return _scores(spark, folder, quality.score_quality, folds=4, held_out=2, threshold=0.7)
