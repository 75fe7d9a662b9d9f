"""Quality of texts: a factorisation machine over words, structure and metadata.

A text is a sparse vector: its distinct words, hashed to a fixed number of
places; statistics of its structure (length, repetition, symbols, capitals,
lines), each as one of a few bins; and how its declared length compares with
the real one. The machine weighs every feature and every pair of features; the
weight of a pair is the product of two short factor vectors ``v``. As

    sum over pairs of <v_i, v_j> x_i x_j  =  (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2

a text is scored in time linear in its features. Spark fits the machine on a
bounded sample; tasks score texts while they read them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text
from webkpi.llm.labelled import declared_length, training_texts
from webkpi.sources.workspace import stage

#: Places for hashed words, and for each statistic's bins after them.
_WORDS, _BINS = 4096, 16
_STATISTICS = 9
_SIZE = _WORDS + _STATISTICS * _BINS
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,")
_DIGITS = b"0123456789"


def _share(part: float, whole: float) -> float:
    return part / max(whole, 1)


def features(text: str, declared: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The places and values of a text's features; ``declared`` is its length by the metadata."""
    words, lines = text.split(), text.split("\n")
    raw = text.encode("utf-8", "replace")
    distinct = set(words)
    symbols, capitals, digits = (
        _share(len(raw) - len(raw.translate(None, chars)), len(raw)) for chars in (_SYMBOLS, _CAPITALS, _DIGITS))
    repeated = sum(map(str.__eq__, words, words[1:]))
    statistics = [
        np.log2(len(words) + 1) / 15, _share(len(distinct), len(words)), 4 * _share(repeated, len(words)),
        4 * symbols, 2 * capitals, 4 * digits, _share(len(raw), len(words)) / 16,
        1 - _share(len(set(lines)), len(lines)), 0.5 if declared is None else _share(abs(declared - len(text)), len(text)),
    ]
    bins = np.minimum(np.array(statistics) * _BINS, _BINS - 1).astype(int) + np.arange(_STATISTICS) * _BINS + _WORDS
    hashed = np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % _WORDS for w in distinct), int, len(distinct)))
    return np.r_[hashed, bins], np.r_[np.full(len(hashed), 0.3 / np.sqrt(max(len(hashed), 1))), np.ones(_STATISTICS)]


def machine_score(places: np.ndarray, values: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> float:
    """A factorisation machine's raw score of one sparse vector, without going through its pairs."""
    scaled = factors[places] * values[:, None]
    pairs = (scaled.sum(0) ** 2 - (scaled**2).sum(0)).sum() / 2
    return float(bias + linear[places] @ values + pairs)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, most_rows: int = 10_000) -> DataFrame:
    """``doc_id, score`` for every whole text of ``docs`` (``doc_id``, ``text``); higher is more likely good.

    Learns from ``labels`` (``doc_id``, ``quality``), of which only rows where
    ``learn`` holds and at most about ``most_rows`` are used. ``n_chars``, if
    ``docs`` has it, is compared with the text; the id, the language and the
    source of a text never count.

    Null and empty texts get a score like any other. There is one row out per
    row in, repeated rows and null ids included; an empty table gives an empty
    result. If the labels used are all alike, or there are none, every score
    is their mean, or 0.
    """
    texts = training_texts(docs, labels, "quality", learn if learn is not None else F.lit(True), most_rows)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text"), declared_length(docs).alias("declared"))
    seen = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    if seen.good in (0, seen.n):
        return rows.select("doc_id", F.lit(float(seen.good / max(seen.n, 1))).alias("score"))

    vector = F.udf(lambda text, declared: SparseVector(_SIZE, *features(text, declared)), VectorUDT())
    known = stage(texts.select("label", vector("text", "declared").alias("features")), "quality")
    model = FMClassifier(factorSize=4, maxIter=60, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=1).fit(known)
    machine = model.intercept, model.linear.toArray(), model.factors.toArray()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [machine_score(*features(t.as_py(), n.as_py()), *machine)
                   for t, n in zip(batch["text"], batch["declared"], strict=True)]
            scores = 1 / (1 + np.exp(-np.clip(raw, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(scored, "doc_id long, score double")
