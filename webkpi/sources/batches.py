"""Reading raw session export batches.

A batch is one export of sessions with the 13 raw columns. Batches are read
with the declared schema (never inferred) and concatenated with ``UNION ALL``
semantics: every row and every repeat stays. Each row carries the number of
the batch it came from, so later steps can tell exports apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webkpi.schemas import RAW_COLUMNS, RAW_SCHEMA


def batch_paths(source_dir: str, batches: Sequence[int] = (1, 2)) -> list[str]:
    """Paths of the numbered export tables ``visit_batch_NN.parquet`` in a folder."""
    root = source_dir.rstrip("/")
    return [f"{root}/visit_batch_{b:02d}.parquet" for b in batches]


def read_parquet_batch(spark: SparkSession, path: str) -> DataFrame:
    """One export stored as Parquet, read with the declared raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_csv_batch(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One export stored as CSV: a header, ``"`` as quote and escape, one record per line.

    Decoding is permissive: a bad integer becomes NULL, short rows are padded
    and extra fields dropped. Blanks around text are kept.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .options(header=True, quote='"', escape='"', mode="PERMISSIVE",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def union_batches(batches: Sequence[DataFrame], first_batch: int = 1, with_batch: bool = True) -> DataFrame:
    """Concatenate batches, keeping duplicates; optionally tag rows with their batch number."""
    tagged = []
    for i, df in enumerate(batches):
        cols = [F.col(c) for c in RAW_COLUMNS]
        if with_batch:
            cols = [F.lit(first_batch + i).cast("int").alias("batch")] + cols
        tagged.append(df.select(*cols))
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def load_batches(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                 with_batch: bool = True) -> DataFrame:
    """Read and concatenate export batches; row ``i`` of ``paths`` becomes batch ``i + 1``."""
    reader = read_parquet_batch if fmt == "parquet" else read_csv_batch
    return union_batches([reader(spark, p) for p in paths], with_batch=with_batch)


def load_session_batches(spark: SparkSession, source_dir: str, batches: Sequence[int] = (1, 2),
                         with_batch: bool = True) -> DataFrame:
    """Raw rows of the numbered batches in ``source_dir``, tagged with their batch number."""
    frames = [read_parquet_batch(spark, p) for p in batch_paths(source_dir, batches)]
    if not with_batch:
        return union_batches(frames, with_batch=False)
    tagged = [
        df.select(F.lit(b).cast("int").alias("batch"), *RAW_COLUMNS)
        for b, df in zip(batches, frames)
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
