"""The corpus pipeline over made-up documents with planted copies and insults."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from webkpi.llm.exact_dedup import drop_exact_copies
from webkpi.llm.near_dedup import drop_near_copies
from webkpi.llm.quality import score_quality
from webkpi.llm.toxicity import score_toxicity, without_toxic

SCHEMA = "doc_id long, text string, source string, kept string, score int, part int"


@pytest.fixture(scope="module")
def planted():
    """Rows, labels and what should become of them: toxic ids, and groups of copies."""
    rng = random.Random(21)
    words = ["".join(rng.choices("bcdfgklmnoprstu", k=6)) for _ in range(500)]
    texts, toxic, groups = [], set(), []
    for i in range(500):
        text = rng.choices(words, k=rng.randrange(60, 120))
        if i % 5 == 0:
            toxic.add(len(texts))
            text[7:7] = ["you", "zumpelig" + rng.choice("aeiou")]  # an insult made up for the test
        texts.append(" ".join(text))
    for i in (1, 2, 3):
        exact, near = texts[i].upper(), texts[i] + " " + rng.choice(words)
        groups.append({i, *range(len(texts), len(texts) + 5)})
        texts += [exact, near, exact, texts[i], near]
    rows = [(i, t, rng.choice(["a", "a", "b", None]), "x", None, 1) for i, t in enumerate(texts)]
    return rows, toxic, groups


def save(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_filters_take_what_was_planted_and_nothing_else(spark, planted, tmp_path):
    rows, toxic, groups = planted
    folder = save(spark, tmp_path, rows, [(r[0], 1, int(r[0] in toxic)) for r in rows])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, function in STAGES[:3]:
        left = function(spark, left, folder)
        assert left.columns == docs.columns
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    copies = set().union(*groups)
    assert len(ids) == len(set(ids))
    assert set(ids) - copies == {r[0] for r in rows} - toxic - copies
    assert all(len(group & set(ids)) == 1 for group in groups)

    mixed = [r.text for r in STAGES[3][1](spark, left, folder).collect()]
    size = sum(len(rows[i][1].split()) for i in ids)
    assert sum(len(text.split()) for text in mixed) == pytest.approx(1.5 * size, abs=400)

    packed = run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= set(ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = sum(len(e.ids) for e in tokenizer.encode_batch(mixed, add_special_tokens=False))
    assert sum(r.length for r in packed) == tokens


def test_copies_are_dropped_by_row_where_ids_repeat_or_are_missing(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    schema = "doc_id long, text string, row string"
    rows = [(5, one, "x"), (5, other, "x"), (9, other, "y"), (None, one, "z"), (None, third, "z"), (5, one.upper(), "x")]
    left = drop_exact_copies(spark.createDataFrame(rows, schema))
    assert left.columns == ["doc_id", "text", "row"]
    assert sorted((str(r.doc_id), r.text.lower(), r.row) for r in left.collect()) == [
        ("5", one, "x"), ("9", other, "y"), ("None", third, "z")]

    rows = [(3, one + " more", "w"), (5, one, "x"), (5, other, "x"), (9, other + " more", "y"),
            (None, one + " end", "z"), (None, third, "z")]
    left = drop_near_copies(spark.createDataFrame(rows, schema))
    assert left.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, left.collect()), key=str) == [(3, one + " more", "w"), (5, other, "x"), (None, third, "z")]


def test_empty_and_odd_tables(spark, tmp_path):
    labels = [(i, i % 2, i % 2) for i in range(9)]
    assert run(spark, save(spark, tmp_path / "empty", [], labels)).collect() == []
    odd = [(None, None, None, None, None, None), (None, "a", "b", None, None, None), (1, "", None, None, None, None),
           (1, "", None, None, None, None), (2, "word " * 30_000, "a", None, None, None)]
    assert run(spark, save(spark, tmp_path / "odd", odd, [])).where("doc_id = 2").count() > 0
    run(spark, save(spark, tmp_path / "labelled", odd, labels + [(None, None, None), (1, 0, 1)])).collect()
    empty, known = (spark.read.parquet(f"{tmp_path}/{f}.parquet") for f in ("empty/documents", "empty/labels"))
    for result in (drop_near_copies(empty), score_quality(empty, known), score_toxicity(empty, known), without_toxic(empty, known)):
        assert result.collect() == []
