"""Toxicity of texts: boosted trees over a few dense features, calibrated.

The features of a text are how dense it is in words of a lexicon and how strong
those are, how often they stand close to a second person, the shares of
capitals and punctuation, and how often words are disguised (``id1ot``,
``i*iot``). The lexicon holds beginnings of words that toxic training texts
have far more often than others, so that endings and several languages need no
list of their own.

Training texts never meet a lexicon that was learned from them: they are dealt
to four parts, and each part is read with a lexicon from the other three. Trees
learn from three parts; the last one calibrates their scores by isotonic
regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webkpi.llm.columns import whole_text
from webkpi.llm.labelled import training_texts
from webkpi.sources.workspace import stage

#: Beginnings of this many letters are candidates for the lexicon; shorter words count whole.
_BEGINNINGS = (4, 5, 6)
_WORDS = re.compile(r"[^\W\d_]+")
_YOU = re.compile(r"\b(?:you|your|yours|yourself|u|du|dich|dir|dein|deine|ihr|euch|tu|te|toi|ton|ta|vous|votre|tú|ti|usted|ustedes)\b")
_DISGUISED = re.compile(r"(?<=[a-z])[0-9@$*#!%]+(?=[a-z])")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in b"!?.,")


@dataclass
class Lexicon:
    """Beginnings of words with their weights, the log of how much likelier toxic texts are to have them."""

    weights: dict[str, float]

    def __post_init__(self):
        self.find = ahocorasick.Automaton()
        for start, weight in self.weights.items():
            self.find.add_word(start, (len(start), weight))
        self.find.make_automaton()

    def matches(self, text: str) -> dict[int, float]:
        """The strongest weight of each word that the lexicon knows, by the word's place in ``text``."""
        found: dict[int, float] = {}
        for end, (length, weight) in self.find.iter(text) if self.weights else ():
            start = end + 1 - length
            if (not start or not text[start - 1].isalpha()) and weight > found.get(start, 0):
                found[start] = weight
        return found

    def features(self, text: str) -> list[float]:
        """The dense features of a text; all 0 for an empty one."""
        raw, low = text.encode("utf-8", "replace"), text.lower()
        size = max(len(raw), 1)
        found = self.matches(low)
        near = sum(1 for at in found if _YOU.search(low, max(at - 40, 0), at + 50))
        capitals, marks, symbols = (
            (len(raw) - len(raw.translate(None, chars))) / size for chars in (_CAPITALS, _MARKS, _SYMBOLS))
        total = sum(found.values())
        return [1000 * len(found) / size, 1000 * total / size, total, max(found.values(), default=0.0),
                near, capitals, marks, symbols, 1000 * len(_DISGUISED.findall(low)) / size]


def _evidence(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def learn_lexicons(texts: DataFrame, least_evidence: float = 10.0, most_entries: int = 500) -> list[Lexicon]:
    """Five lexicons from ``text, label, part``: for each part one from the others, then one from all.

    An entry needs a likelihood ratio statistic of ``least_evidence`` or more;
    each lexicon keeps the ``most_entries`` with the most evidence.
    """

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                own = []
                for text in part["text"].to_pylist():
                    words = set(_WORDS.findall(text.lower()))
                    own.append(list({w[:n] for w in words for n in _BEGINNINGS if len(w) >= n or n == _BEGINNINGS[0]}))
                rows = np.repeat(np.arange(len(own)), list(map(len, own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for bs in own for b in bs], pa.string()), part["group"].take(pa.array(rows))],
                    ["start", "group"])

    group = (F.col("part") * 2 + F.col("label")).cast("int")
    counts = texts.select("text", group.alias("group")).mapInArrow(beginnings, "start string, group int")
    counts = counts.groupBy("start").agg(*(F.sum((F.col("group") == g).cast("int")).alias(f"g{g}") for g in range(8)))
    sizes = {r.group: r["count"] for r in texts.groupBy(group.alias("group")).count().collect()}
    counts = stage(counts.where(sum(F.col(f"g{g}") for g in (1, 3, 5, 7)) >= 3), "toxicity")
    lexicons = []
    for left_out in (0, 1, 2, 3, None):
        used = [g for g in range(8) if g // 2 != left_out]
        clean, toxic = (sum(sizes.get(g, 0) for g in used if g % 2 == kind) for kind in (0, 1))
        a, b = sum(F.col(f"g{g}") for g in used if g % 2), sum(F.col(f"g{g}") for g in used if not g % 2)
        all_ = max(clean + toxic, 1)
        expected, other = (a + b) * toxic / all_, (a + b) * clean / all_
        weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
        best = (
            counts.select("start", weight.alias("weight"), (2 * (_evidence(a, expected) + _evidence(b, other))).alias("evidence"))
            .where((F.col("evidence") >= least_evidence) & (F.col("weight") > 1))
            .orderBy(F.desc("evidence"), "start").limit(most_entries).collect()
        )
        lexicons.append(Lexicon({r.start: r.weight for r in best}))
    return lexicons


def _with_features(texts: DataFrame, lexicons: list[Lexicon], keep: str) -> DataFrame:
    """``keep, part, features`` from ``text, part`` and the column ``keep``; ``part`` chooses the lexicon."""
    weights = [lexicon.weights for lexicon in lexicons]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(map(Lexicon, weights))
        for batch in batches:
            rows = [own[p.as_py()].features(t.as_py()) for t, p in zip(batch["text"], batch["part"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch[keep], batch["part"], pa.array(rows, pa.list_(pa.float64()))], [keep, "part", "features"])

    schema = T.StructType([texts.schema[keep], T.StructField("part", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return texts.select(keep, "text", "part").mapInArrow(described, schema).withColumn(
        "features", array_to_vector("features"))


def _scored(docs: DataFrame, keep: Column, labels: DataFrame, learn: Column | None, most_rows: int) -> DataFrame:
    """``kept, score`` for each row of ``docs``; see :func:`score_toxicity`."""
    texts = training_texts(docs, labels, "toxic", learn if learn is not None else F.lit(True), most_rows)
    rows = docs.select(keep.alias("kept"), whole_text(F.col("text")).alias("text"), F.lit(4).alias("part"))
    seen = texts.groupBy((F.col("part") == 3).alias("last")).agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).collect()
    if len(seen) < 2 or any(r.toxic in (0, r.n) for r in seen):
        mean = sum(r.toxic for r in seen) / max(sum(r.n for r in seen), 1)
        return rows.select("kept", F.lit(float(mean)).alias("score"))
    lexicons = learn_lexicons(texts)
    known = stage(_with_features(texts, lexicons, "label"), "toxicity")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(known.where("part < 3"))
    odds = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="odds").fit(
        trees.transform(known.where("part = 3")).select("label", odds.alias("odds")))
    scored = trees.transform(_with_features(rows, lexicons, "kept")).select("kept", odds.alias("odds"))
    return calibration.transform(scored).select("kept", F.col("prediction").alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, most_rows: int = 20_000) -> DataFrame:
    """``doc_id, score`` for every whole text of ``docs`` (``doc_id``, ``text``); higher is more likely toxic.

    Learns from ``labels`` (``doc_id``, ``toxic``), of which only rows where
    ``learn`` holds and at most about ``most_rows`` are used. The id, the
    language and the source of a text never count. Scores are calibrated
    probabilities.

    Null and empty texts get a score like any other. There is one row out per
    row in, repeated rows and null ids included; an empty table gives an empty
    result. If the labels used are all alike, or there are none, every score
    is their mean, or 0.
    """
    return _scored(docs, F.col("doc_id").cast("long"), labels, learn, most_rows).withColumnRenamed("kept", "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept; see :func:`score_toxicity`."""
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    return _scored(docs, row, labels, None, most_rows).where(F.col("score") < threshold).select("kept.*")
