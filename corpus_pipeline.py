"""From raw documents to training sequences, in five saved steps.

Every stage takes (SparkSession, documents, folder of the tables) and returns
the documents that go on, with the columns they came with; the last one returns
where each document lies in the training sequences. Stages read what the one
before has saved, so a run that was stopped costs at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webkpi.llm.exact_dedup import drop_exact_copies
from webkpi.llm.mixing import mixed_documents
from webkpi.llm.near_dedup import drop_near_copies
from webkpi.llm.packing import pack_tokens
from webkpi.llm.toxicity import without_toxic
from webkpi.sources.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model of the folder's labels."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences, measured in tokens."""
    return pack_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus/{name}")
    return docs
