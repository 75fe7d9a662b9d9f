"""Token alignment against comparing all tokens of small made-up texts one by one."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from webkpi.llm.alignment import PairHash, align_tokens

TEXTS = [
    "", None, " ", "  two  blanks ", "naïve café", "Größe", "日本語 text", "🙂🙂 ok", "tab\tand\nbreak\r\n", "<|endoftext|> </s> <s>",
    "a ▁ b", "\x00nul", "​", "the cat sat on the mat", "the cat sat on the mat", "x" * 3000, "1234567890 3.14", "don't we'll",
]


def tokens_of(texts):
    """Ids and bytes of every token, straight from the two libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in texts:
        encoded = a.encode(" " + text, add_special_tokens=False)
        # A token that ends inside a character has the offsets of the whole character, so bytes come from decoding.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        table = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
        left = [(i, bytes(table[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text)]
        yield left, right


def brute_force(texts):
    """The result for every text, by comparing each token of one side with each of the other."""
    aligned = []
    for text, (left, right) in zip(texts, tokens_of([t or "" for t in texts]), strict=True):
        whole = f" {text}".encode()
        if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
            aligned.append(([], []))
            continue
        spans = []
        for side in (left, right):
            at = 0
            spans.append([])
            for i, t in side:
                spans[-1].append((i, at, at + len(t)))
                at += len(t)
        aligned.append(spans)
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in aligned]
    counts = {}
    for found in links:
        for pair in set(found):
            counts[pair] = counts.get(pair, 0) + 1
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    for (a, b), found in zip(aligned, links, strict=True):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        begins = [0, *cuts[:-1]] if cuts else []
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in (a, b))
                          for begin, end in zip(begins, cuts, strict=True))
        yield (len(a), len(b), len(cuts), len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), groups)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aeinrst  \n.,éß日🙂́"
    return TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 120))) for _ in range(60)]


@pytest.mark.parametrize("pairs_at_once", [8_000_000, 300])
def test_matches_brute_force_with_one_and_several_tables(spark, texts, pairs_at_once):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokens(docs, pairs_at_once=pairs_at_once).collect()}
    expected = dict(enumerate(brute_force(texts)))
    assert got == expected
    assert expected[9][0] > 0 and expected[10] == (0, 0, 0, 0, 0, 0, "")


def test_long_texts_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab " * 100_000), (1, "ab"), (1, "ab"), (None, "ab")], "doc_id long, text string")
    got = align_tokens(docs).orderBy("n_a").collect()
    assert [r.doc_id for r in got].count(1) == 3 and got[0].count_sum == 4 * got[0].n_links
    assert align_tokens(docs.where(F.lit(False))).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_hash_gives_every_key_its_own_index(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**62, n))
    assert sorted(PairHash(keys).index(keys)) == list(range(len(keys)))
