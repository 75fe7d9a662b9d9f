"""Near-duplicates against comparing every pair of texts."""

from __future__ import annotations

import random

import numpy as np

from webkpi.llm.components import connected_components
from webkpi.llm.near_dedup import min_max_bands, near_duplicates
from webkpi.llm.shingles import Shingler


def components(nodes, linked):
    """Smallest node that each can reach."""
    found = {}
    for start in sorted(nodes):
        reach = [start]
        while reach:
            node = reach.pop()
            if node not in found:
                found[node] = start
                reach += linked[node]
    return found


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    linked = {
        i: [j for j, b in sets.items() if a and b and 100 * len(a & b) >= 75 * len(a | b)] for i, a in sets.items()
    }
    return {i: (len(sets[i]), c) for i, c in components(sets, linked).items()}


def edited(rng, words, share):
    return " ".join(rng.choice(["x", "y", "z"]) + str(rng.random())[:4] if rng.random() < share else w for w in words)


def made_up_docs():
    """Families of one text with more or fewer edited words, beside odd texts."""
    rng = random.Random(11)
    texts = [None, "", " \n", "a", "A", "a b", "b a", "a b c d e", "a b c d e f", "é x é", "word " * 3000]
    for family, share in enumerate([0.01, 0.03, 0.05, 0.08]):
        words = [f"w{family}_{rng.randrange(400)}" for _ in range(rng.choice([60, 150, 300]))]
        texts += [edited(rng, words, share) for _ in range(60)]
    texts += texts[5:40]
    rng.shuffle(texts)
    return list(enumerate(texts))


def found(spark, docs, **settings):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    df = df.selectExpr("*", "1 as band", "'x' as size", "null as set_id")
    rows = near_duplicates(df, **settings).collect()
    assert len(rows) == len(docs)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_matches_all_pairs(spark):
    docs = made_up_docs()
    assert found(spark, docs) == brute_force(docs)


def test_short_texts_with_a_word_added_share_a_band():
    four = np.random.default_rng(3).integers(0, 2**64, (200_000, 4), np.uint64)
    one, other = (np.array(min_max_bands(list(sets))) for sets in (four, four[:, :3]))
    assert (one == other).any(1).all()


def test_groups_in_blocks_give_the_same(spark):
    docs = made_up_docs()
    assert found(spark, docs, block_shingles=3000) == brute_force(docs)


def test_null_ids_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (None, "q")], schema))
    assert sorted(((str(r.doc_id), r.component_id, r.kept) for r in rows.collect()), key=str) == [
        ("3", 3, True), ("3", 3, True), ("None", 3, False), ("None", 3, False), ("None", None, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_shingle_hashes_do_not_depend_on_place():
    one, other = Shingler(at_once=50).sets([b"q", b"a bc  d e f"]), Shingler().sets([b"zzz zz", b"\ta BC d\ne f "])
    assert np.array_equal(list(one)[1], list(other)[1])


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(50)] + [(2000, 2000), (1050, 3000)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == (
        {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(51)} | {3000: 1000})
