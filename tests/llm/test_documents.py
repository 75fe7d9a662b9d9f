"""Operators on documents against plain Python over small made-up texts."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from webkpi.llm.exact_dedup import drop_exact_copies, exact_copies
from webkpi.llm.frequent import with_facts
from webkpi.llm.licenses import LICENSE_WORD, PHRASES, TEMPLATES, scan_licenses
from webkpi.llm.mixing import mix_sources, mixed_documents
from webkpi.llm.packing import CAPACITIES, best_fit, pack_documents, pack_tokens
from webkpi.llm.quality import machine_score, score_quality
from webkpi.llm.token_counts import PLAIN, TokenCounter, count_tokens
from webkpi.llm.toxicity import score_toxicity, without_toxic

SCHEMA = "doc_id long, text string, source string, size string, kept int"
ODD = ["", None, " ", "É a", "é a", "A b", "a B", "a b\n", "under THE mit license, cc-by-nc", "x" * 50_000, "w " * 5000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["the", "Apache License, Version 2.0", "ein", "mot"], k=rng.randrange(300))) for _ in range(150)]
    texts += rng.choices(texts, k=60)
    return [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("settings", [{}, {"hot_rows": 5}, {"digest": lambda c: F.encode(F.left(c, F.lit(1)), "UTF-8"), "hot_rows": 20}])
def test_exact_copies(docs, rows, settings):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_copies(docs, **settings).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected and len(got) == len(rows)


def test_dropping_copies_keeps_one_row_and_all_columns(docs, rows):
    left = drop_exact_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert left.count() == len({lowered(r[1]) for r in rows})


def test_mix_meets_capped_targets(docs, rows):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and got and sorted(got) == sorted(mix_sources(docs).collect())
    sources = {r[0]: r[2] for r in rows}
    taken, target, sizes = {}, {}, {}
    for r in got:
        source = sources[r.doc_id]
        assert 0 <= r.taken <= 2 * r.size
        taken[source] = taken.get(source, 0) + r.taken
        sizes[source] = sizes.get(source, 0) + r.size
        target[source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= max(r.size for r in got) / 2 for s in target)
    assert mixed_documents(docs).count() >= sum(r.taken // max(r.size, 1) for r in got)


def redistributed(sizes, weights, epochs, max_epochs):
    """Targets by handing the excess of capped sources to the others until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget = min(epochs, max_epochs) * sum(sizes.values())
    capped = set()
    while True:
        left = budget - sum(max_epochs * sizes[s] for s in capped)
        shares = {s: left * weight[s] / sum(weight[o] for o in sizes if o not in capped) for s in sizes if s not in capped}
        above = {s for s, share in shares.items() if share > max_epochs * sizes[s]}
        if not above:
            return shares | {s: max_epochs * sizes[s] for s in capped}
        capped |= above


def test_targets_follow_weights_and_missing_ids_meet_theirs(spark):
    # Made up: one source has no ids at all, one repeats a single id.
    rows = [(None, "w " * (i % 7 + 1), "a") for i in range(300)] + [(5, "w " * 4, "b") for _ in range(400)]
    rows += [(1000 + i, "w " * 3, s) for s, n in (("c", 30), ("d", 200), (None, 500)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3, "text")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    expected = redistributed(sizes, (3, 1, 2), 1.5, 2)
    targets = {r.source_size: r.target for r in mix_sources(docs).collect()}
    assert targets == {sizes[s]: pytest.approx(t) for s, t in expected.items()}
    taken = {r.source: r.n for r in mixed_documents(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert all(abs(taken[s] - t) <= 7 for s, t in expected.items())


def test_facts_of_frequent_keys(spark):
    keys = ["hot"] * 3000 + [None] * 2000 + ["b"] * 3 + ["c"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i long, k string").repartition(5)
    facts = spark.createDataFrame([("hot", 3000, "x"), ("b", 3, "y")], "k string, n long, fact string")
    joined = with_facts(rows, facts, "k", "n", len(keys))
    known = {"hot": (3000, "x"), "b": (3, "y")}
    assert sorted(map(tuple, joined.collect())) == [(i, k, *known.get(k, (None, None))) for i, k in enumerate(keys)]


def test_packing_places_every_word_once(docs, rows):
    got = pack_documents(docs, shard_pieces=40).collect()
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    found, bins = dict.fromkeys(words, 0), {}
    for r in got:
        found[r.doc_id] += r.length
        if r.length:
            bins.setdefault(r.bin_id, []).append((r.bin_offset, r.length, r.bin_length))
    assert found == words
    for pieces in bins.values():
        end = 0
        for offset, length, capacity in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity and capacity in (512, 1024, 2048)


def test_packing_by_tokens_fills_no_sequence_beyond_its_length(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = tokenizer.encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False)
    tokens = {i: set(range(len(e.ids))) for (i, *_), e in zip(rows, encoded, strict=True)}
    filled = {}
    for r in pack_tokens(docs).collect():
        piece = set(range(r.start, r.start + r.length))
        assert piece <= tokens[r.doc_id]
        tokens[r.doc_id] -= piece
        if r.length:
            filled[r.bin_id, r.bin_length] = filled.get((r.bin_id, r.bin_length), 0) + r.length
    assert not any(tokens.values())
    assert all(size <= capacity for (_, capacity), size in filled.items())


def test_bins_open_at_the_length_that_pieces_fill_best():
    pieces = [2000, *[1000] * 4, *[500] * 4, *[24] * 4, *[12] * 4]
    assert sorted(best_fit(pieces, CAPACITIES)[2].tolist()) == [512] * 4 + [1024] * 4 + [2048]
    assert best_fit([300] * 6, CAPACITIES)[2].tolist() == [1024] * 2


def test_packing_deals_rows_without_an_id_over_all_shards(spark):
    docs = spark.createDataFrame([(None, "a b")] * 300 + [(7, "a b")] * 100, "doc_id long, text string")
    got = pack_documents(docs, shard_pieces=40).collect()
    shards = [r.bin_id % 10 for r in got]
    assert len(got) == 400 and max(map(shards.count, range(10))) < 100


def test_licence_phrases(docs, rows):
    for r in scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(rows[r.doc_id][1]))
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, [(p.start, p.label) for p in r.phrases]) == (len(words), places)


def test_quoted_licence_notices(spark):
    notices = {label: text for text, label in TEMPLATES.items()}
    mit, mpl = notices["mit"], notices["mpl-2"]
    size = len(re.findall(LICENSE_WORD, mit))
    middle = mit.split()
    changed = " ".join([*middle[:12], "THE", "CHANGED", "PART", *middle[12:]])
    cut = " ".join(middle[: len(middle) // 2])
    texts = [f"one two, {mit.upper()}. three", changed, cut, f"{mpl}\n\n{mit}", " ".join(reversed(middle)), f"{cut} {'x ' * 50}{cut}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.label, s.start, s.end) for s in r.spans] for r in scan_licenses(docs).collect()}
    after = len(re.findall(LICENSE_WORD, mpl))
    assert got == {0: [("mit", 2, 2 + size)], 1: [("mit", 0, size + 3)], 2: [],
                   3: [("mpl-2", 0, after), ("mit", after, after + size)], 4: [], 5: []}


def labels_found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans] for r in scan_licenses(docs).collect()}
    return [found[i] for i in range(len(texts))]


def test_every_template_is_found_as_its_own_licence(spark):
    assert labels_found(spark, [f"before it {text} and after" for text in TEMPLATES]) == [[t] for t in TEMPLATES.values()]


def test_licences_beside_their_closest_relatives(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} License."
    eclipse = "This program and the accompanying materials are made available under the terms of the Eclipse Public License {}"
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    expected = {
        cc.format(" 3.0 United States"): ["cc-by"],
        cc.format("-Noncommercial-Share Alike 3.0 Unported"): ["cc-by-nc-sa"],
        cc.format("-NonCommercial 2.5"): ["cc-by-nc"],
        cc.format("-NoDerivs 3.0 Unported"): ["cc-by-nd"],
        eclipse.format("v1.0 which accompanies this distribution"): ["epl-1"],
        eclipse.format("2.0 which is available at"): ["epl-2"],
        f"{use}, provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
        f"{use}.": [],  # without the condition it is another licence
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": ["cc0"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["bsl-1"],
        "Distributed under the MIT Software License": [],
        "This is free software released into the wild": [],
    }
    assert dict(zip(expected, labels_found(spark, expected), strict=True)) == expected


def test_notices_of_related_licences_are_told_apart(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License{} as published by the Free Software Foundation{}")
    short = "It is licensed under the GNU {}General Public License{}."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    later = "; either version {} of the License, or (at your option) any later version."
    expected = {
        gpl.format("", "", later.format(2)): ["gpl-2"], gpl.format("", "", later.format(3)): ["gpl-3"],
        gpl.format("", " version 2", "."): ["gpl-2"], gpl.format("", "", "."): ["gpl"],
        gpl.format("", "", later.format(1)): ["gpl"],
        gpl.format("Lesser ", "", later.format("2.1")): ["lgpl"], gpl.format("Library ", "", later.format(2)): ["lgpl"],
        gpl.format("Affero ", "", later.format(3)): ["agpl"],
        short.format("", ", version 2"): ["gpl-2"], short.format("", ", version 3"): ["gpl-3"], short.format("", ""): ["gpl"],
        short.format("Lesser ", ", version 3"): ["lgpl"], short.format("Affero ", ", version 3"): ["agpl"],
        cc.format(""): ["cc-by"], cc.format("-ShareAlike"): ["cc-by-sa"], cc.format("-Share Alike"): ["cc-by-sa"],
        cc.format("-NoDerivatives"): ["cc-by-nd"], cc.format("-NonCommercial"): ["cc-by-nc"],
        cc.format("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"], cc.format("-NonCommercial-NoDerivatives"): ["cc-by-nc-nd"],
        f"{cc.format('')}. {short.format('', ', version 2')}": ["cc-by", "gpl-2"],
    } | {text: [label] for text, label in TEMPLATES.items()}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.doc_id: [s.label for s in r.spans] for r in scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(expected)} == expected


def test_token_counts_equal_the_library(spark):
    rng = random.Random(1)
    parts = ["a", "'S", "ß", "é", "1", "²", "<|endoftext|>", "!", "\x1c", "\x00", " ", " ", "\n", "中", "İ", "Σ", "aaaa", "WORLD"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)] + ["", "hello " * 5000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_tokens for r in sorted(got)] == expected


def test_plain_characters_are_cut_as_the_library_does():
    plain = filter(re.compile(f"[{PLAIN}]").match, map(chr, range(0xD800)))
    texts = [f"a{c}{c}b 1{c}2 {c}" for c in plain] + ["I'M 'd'accord x'REy '", "blanks at the end "]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as f:
        assert TokenCounter(f.read()).count(pa.array(texts)).tolist() == expected


def test_a_word_is_merged_once_whatever_surrounds_it(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    merge, merged = counter.merger.count, []
    monkeypatch.setattr(counter.merger, "count", lambda symbols, starts: merged.append(len(starts)) or merge(symbols, starts))
    assert counter.count(pa.array(["hello, Hello. HELLO", "(hello) hello,"])).tolist() == [5, 5]
    assert merged == [5]  # the word and four marks


def test_classifiers_on_made_up_labels(spark):
    """Texts with a made-up insult are toxic; texts that repeat one word are of poor quality."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows, labels = [(-1, None), (-2, "")], []
    for i in range(400):
        text = rng.choices(words, k=40)
        toxic, poor = i % 5 == 0, i % 4 == 0
        text = [rng.choice(words)] * 40 if poor else text
        text.insert(7, "zumpelig" + rng.choice("aeiou") if toxic else "gut")
        rows.append((i, " ".join(text)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, right in ((score_toxicity, lambda i: i % 5 == 0), (score_quality, lambda i: i % 4 != 0)):
        got = {r.doc_id: r.score for r in score(docs, labels, learn=F.col("doc_id") < 300).collect()}
        assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
        assert sum((got[i] >= 0.5) == right(i) for i in range(300, 400)) >= 95
        assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.0}
    assert without_toxic(docs, labels).columns == ["doc_id", "text"]


def test_machine_score_equals_the_sum_over_pairs():
    import numpy as np

    rng = np.random.default_rng(0)
    x, linear, v = rng.random(6), rng.random(6), rng.random((6, 3))
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert machine_score(np.arange(6), x, 0.5, linear, v) == pytest.approx(0.5 + linear @ x + pairs)


@pytest.mark.parametrize("operator", [exact_copies, drop_exact_copies, mix_sources, mixed_documents, pack_documents, pack_tokens, scan_licenses, count_tokens])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
