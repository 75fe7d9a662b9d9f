"""Alignment of two tokenizers over the same texts, with corpus-wide counts of aligned tokens.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut the same
bytes in different places. Tokens whose bytes overlap are linked, and places
where both end cut a text into groups, the smallest units that one tokenizer
can hand to the other.

Texts are encoded once and their ids saved. A first pass over these gathers the
linked pairs of ids and the number of documents that hold each. The distinct
pairs get a minimal perfect hash, so that every task can add its numbers to a
plain vector indexed by hash; Spark adds these vectors in two levels of a tree.
A second pass aligns the documents again and looks their pairs up, comparing
the key behind each index.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text
from webkpi.sources.workspace import stage

#: How byte-level vocabularies cut texts before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a task encodes before it hands their ids on, and tokens that it aligns at once.
_CHARACTERS_AT_ONCE, _TOKENS_AT_ONCE = 500_000, 200_000
#: Distinct pairs that a task counts before it hands them on.
_PAIRS_HELD = 4_000_000
#: A pair has B's id in its lower bits and A's above them.
_B_BITS, _PAIR_BITS = 20, 40
#: Entries of a count vector that travel in one row.
_SLICE = 65_536


class PairHash:
    """A minimal perfect hash: gives each of n distinct numbers its own index below n.

    Every number takes a random bit of a first bitmap, twice as large as the
    set. Numbers that share a bit try again in a smaller bitmap. The index is
    the number of bits set before the own one.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            words = len(keys) // 32 + 1
            slots = self._slots(keys, len(self.levels), words)
            alone = np.bincount(slots, minlength=64 * words)[slots] == 1
            bits = np.zeros(64 * words, np.uint8)
            bits[slots[alone]] = 1
            packed = np.packbits(bits, bitorder="little").view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            self.levels.append((packed, before + np.r_[0, ranks[:-1]]))
            before += int(ranks[-1])
            keys = keys[~alone]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(64 * words)).astype(np.int64)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key. Numbers outside the set get any index or -1, so callers compare keys."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            if not len(left):
                break
            slots = self._slots(keys[left], level, len(words))
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[slots >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found


class PairTable:
    """Counts of pairs, looked up by hash."""

    def __init__(self, keys: np.ndarray):
        self.hash = PairHash(keys)
        self.keys = np.empty(len(keys), np.int64)
        self.keys[self.hash.index(keys)] = keys
        self.counts = np.zeros(len(keys), np.int64)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs the table holds, and the indexes of those."""
        if not len(self.keys):
            return np.zeros(len(pairs), bool), np.zeros(0, np.int64)
        at = self.hash.index(pairs)
        held = self.keys[at] == pairs
        return held, at[held]

    def set_counts(self, counts: np.ndarray) -> None:
        """Take the counts, and mark the pairs that no other pair of the same A id exceeds."""
        self.counts = counts
        owner = self.keys >> _B_BITS
        highest = np.zeros(int(owner.max()) + 1 if len(owner) else 0, np.int64)
        np.maximum.at(highest, owner, counts)
        self.best = counts == highest[owner]


class Encoder:
    """Encodes texts with both tokenizers."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        spec = json.loads(byte_vocabulary)
        added = {token["content"] for token in spec["added_tokens"]}
        # Vocabulary files write bytes as characters: printable ones as themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in spec["model"]["vocab"].items() if entry not in added}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=entries, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_sizes = np.zeros(max(entries.values()) + 1, np.int64)
        self.a_sizes[list(entries.values())] = list(map(len, entries))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, list[int]]:
        """Ids of A and B; none where the text is empty or the tokens of either don't give it back."""
        if text:
            a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()), self.b.encode(text)
            whole = (" " + text).encode()
            if self.a_sizes[a].sum() == len(whole) and b"".join(map(self.b_bytes.__getitem__, b)) == whole:
                return a, b
        return np.zeros(0, np.uint32), []


class Overlaps:
    """Where the tokens of both sides overlap, for rows with A's ids in ``a`` and B's in ``b``.

    Both sides cover the same bytes of a text, so the texts of all rows are
    aligned as one long text, in which both sides end wherever a row ends.
    """

    def __init__(self, rows: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        self.ids = [rows[side].flatten().to_numpy().astype(np.int64) for side in ("a", "b")]
        self.counts = [rows[side].value_lengths().to_numpy().astype(np.int64) for side in ("a", "b")]
        byte_ends = [size[ids].cumsum() for size, ids in zip(sizes, self.ids, strict=True)]
        at = np.zeros(int(byte_ends[0][-1]) + 1 if len(byte_ends[0]) else 1, np.uint8)
        for bit, ends in enumerate(byte_ends, 1):
            at[ends] |= bit
        #: Places where a token ends, and whether one of A or of B does.
        self.ends = np.flatnonzero(at)
        self.ending = [at[self.ends] & bit > 0 for bit in (1, 2)]
        self.cut = self.ending[0] & self.ending[1]
        self.row_ends = np.r_[0, byte_ends[0]][self.counts[0].cumsum()]

    def _per_row(self, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, self.row_ends, "right"), prepend=0)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of overlapping tokens, and how many each row has.

        Each overlap ends where one of its two tokens ends, and no two end at the same place.
        """
        a, b = (ids[own.cumsum() - own] for ids, own in zip(self.ids, self.ending, strict=True))
        return a << _B_BITS | b, self._per_row(self.ends)

    def groups(self, digits: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The number of groups of each row, and their ids as ``a1,a2|b1;a3|b2,b3``; ``digits`` holds every id as text."""
        before = 2 * (self.cut.cumsum() - self.cut)
        side = np.concatenate([before[own] + i for i, own in enumerate(self.ending)])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.diff(side, append=-1) != 0
        mark = np.where(last, np.where(side % 2 == 0, ord("|"), ord(";")), ord(",")).astype(np.uint8)
        stops = (self.counts[0] + self.counts[1]).cumsum()
        mark[stops[stops > 0] - 1] = 0
        text = np.concatenate([digits[np.concatenate(self.ids)[order]], mark[:, None]], axis=1)
        used = text != 0
        offsets = np.r_[0, np.r_[0, np.count_nonzero(used, axis=1).cumsum()][stops]].astype(np.int32)
        strings = pa.StringArray.from_buffers(len(stops), pa.py_buffer(offsets), pa.py_buffer(text[used]))
        return self._per_row(self.ends[self.cut]), strings


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct number, sorted, and how often it occurs."""
    numbers = np.sort(numbers)
    first = np.flatnonzero(np.diff(numbers, prepend=-1))
    return numbers[first], np.diff(first, append=len(numbers))


def _some_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, by their number of tokens; a very long text has one of its own."""
    for batch in batches:
        ends = batch["a"].value_lengths().to_numpy().astype(np.int64).cumsum()
        begin = 0
        while begin < len(ends):
            limit = (ends[begin - 1] if begin else 0) + _TOKENS_AT_ONCE
            end = max(begin + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch[begin:end]
            begin = end


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair with the sum of its counts."""
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return distinct, total


def _pair_counts(encoded: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``pair, n``: in how many documents a pair is linked, in one or more rows for each pair."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, size, limit = [], [], 0, _PAIRS_HELD

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "n"])

        for batch in _some_rows(batches):
            found, per_row = Overlaps(batch, sizes).pairs()
            once, _ = _distinct(np.repeat(np.arange(len(per_row)) << _PAIR_BITS, per_row) | found)
            distinct, n = _distinct(once & ((1 << _PAIR_BITS) - 1))
            pairs.append(distinct)
            counts.append(n)
            size += len(distinct)
            if size > limit:
                pairs, counts = ([x] for x in _added(pairs, counts))
                if 2 * len(pairs[0]) > limit:
                    yield rows()
                    pairs, counts = [], []
                size = sum(map(len, pairs))
        if pairs:
            pairs, counts = ([x] for x in _added(pairs, counts))
            yield rows()

    return encoded.select("a", "b").mapInArrow(counted, "pair long, n long")


def _count_vector(seen: DataFrame, table: PairTable) -> np.ndarray:
    """The sum of ``n`` for every pair, by its index: one vector a task, added in two levels."""

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = None
        for batch in batches:
            vector = np.zeros(len(table.keys), np.int64) if vector is None else vector
            held, at = table.find(batch["pair"].to_numpy())
            np.add.at(vector, at, batch["n"].to_numpy()[held])
            task = batch["task"][0].as_py()
        for at in range(0, 0 if vector is None else len(vector), _SLICE):
            part = pa.array([vector[at:at + _SLICE].tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([task], pa.int32()), part], ["at", "task", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(p.values.to_numpy() for p in parts["part"])
        return pa.table({"at": parts["at"][:1], "task": parts["task"][:1], "part": pa.array([total.tolist()], pa.list_(pa.int64()))})

    schema = "at long, task int, part array<long>"
    vectors = seen.withColumn("task", F.spark_partition_id()).mapInArrow(dense, schema)
    branch = F.floor(F.sqrt("task"))  # task numbers below n give about sqrt(n) branches of up to 2 sqrt(n) tasks
    summed = vectors.groupBy("at", branch).applyInArrow(add, schema).groupBy("at").applyInArrow(add, schema)
    counts = np.zeros(len(table.keys), np.int64)
    for row in summed.toArrow().to_batches():
        for at, part in zip(row["at"].to_pylist(), row["part"], strict=True):
            counts[at:at + len(part)] = part.values.to_numpy()
    return counts


def _measured(encoded: DataFrame, sizes: tuple[np.ndarray, np.ndarray], table: PairTable) -> DataFrame:
    """Align all documents again and look their pairs up; pairs that the table lacks add nothing."""
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.array([str(i) for i in range(max(map(len, sizes)))], "S")
        digits = ids.view(np.uint8).reshape(len(ids), -1)
        for batch in _some_rows(batches):
            overlaps = Overlaps(batch, sizes)
            pairs, n_links = overlaps.pairs()
            n_groups, groups = overlaps.groups(digits)
            held, at = table.find(pairs)
            found = np.zeros((2, len(pairs) + 1), np.int64)
            found[0, 1:][held], found[1, 1:][held] = table.best[at], table.counts[at]
            sums = np.diff(found.cumsum(axis=1)[:, np.r_[0, n_links.cumsum()]], axis=1)
            columns = [pa.array(c, pa.int64()) for c in (*overlaps.counts, n_groups, n_links, *sums)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *columns, groups], ["row", "doc_id", *names, "groups"])

    kept = ", ".join(f"{name} long" for name in ["row", "doc_id", *names])
    return encoded.mapInArrow(aligned, f"{kept}, groups string")


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                 pairs_at_once: int = 8_000_000) -> DataFrame:
    """How two tokenizers cut every whole text of ``docs`` (``doc_id``, ``text``), and how usual their links are.

    A, the vocabulary file of a byte-level BPE, encodes a space and the text.
    B, a SentencePiece model, encodes the text and adds that space itself. No
    special tokens are added, and their names in a text are plain text. Two
    tokens are linked where their bytes overlap. The count of a pair of ids is
    the number of documents that hold it linked.

    Returns one row per row of ``docs``: ``doc_id``; tokens ``n_a`` and
    ``n_b``; ``n_groups``; ``n_links``; ``n_best``, the links whose count no
    other pair of the same A id exceeds; ``count_sum`` over all links; and
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty,
    or that the tokens of either side do not give back byte for byte, have
    zeros and empty groups. Repeated rows count as documents each; other
    columns are not read.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names. Tasks hold counts of about
    ``pairs_at_once`` pairs. Where the corpus has more, the A ids are dealt
    into several tables, and the saved ids are read once for each.
    """
    spark = docs.sparkSession
    contents = []
    for path, usual in ((byte_vocabulary, "byte_bpe_50k.json"), (piece_model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], usual), "rb") as f:
            contents.append(f.read())
    encoder = Encoder(contents[0].decode(), contents[1])
    sizes = (encoder.a_sizes, encoder.b_sizes)
    files = spark.sparkContext.broadcast(contents)

    def encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(files.value[0].decode(), files.value[1]).encode
        for batch in batches:
            begin, size, found = 0, 0, []
            for end, text in enumerate(map(str, batch["text"]), 1):
                found.append(encode(text))
                size += len(text)
                if size > _CHARACTERS_AT_ONCE or end == batch.num_rows:
                    a, b = (pa.array(ids, pa.list_(pa.int32())) for ids in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([batch["row"][begin:end], batch["doc_id"][begin:end], a, b], ["row", "doc_id", "a", "b"])
                    begin, size, found = end, 0, []

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    encoded = stage(texts.mapInArrow(encoded_rows, "row long, doc_id long, a array<int>, b array<int>"), "alignment")
    seen = stage(_pair_counts(encoded, sizes), "alignment")
    tables = -(-seen.select("pair").distinct().count() // pairs_at_once) or 1
    results = []
    for number in range(tables):
        mine = seen.where(F.shiftright("pair", _B_BITS) % tables == number)
        table = PairTable(mine.select("pair").distinct().toArrow()["pair"].to_numpy())
        table.set_counts(_count_vector(mine, table))
        results.append(_measured(encoded, sizes, table))
    if tables == 1:
        return results[0].drop("row")
    every = reduce(DataFrame.union, [results[0], *(r.withColumn("groups", F.lit(None)) for r in results[1:])])
    same = [F.max(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return every.groupBy("row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"),
                                    F.max("groups").alias("groups")).drop("row")
