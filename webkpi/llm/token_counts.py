"""Token counts of texts under a word-level BPE vocabulary, merged on arrays.

Reads the vocabulary file of a byte-level BPE tokenizer with word ends
(``</w>``). Texts are cut at blanks, and each distinct piece of a few megabytes
of text is looked at once. Pieces are cut into pre-tokens by the file's own
normalizer and split pattern, or on arrays where plain characters make that the
same. All distinct pre-tokens are then merged together: they lie end to end in
one ragged array of symbols, and in every round each sequence has all
occurrences of its own lowest-rank pair merged at once. What is left of a
sequence is its token count.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import whole_text

#: About how many bytes of text are counted at once, whole texts only.
_AT_ONCE = 4_000_000

#: The normalizer and split pattern that :meth:`TokenCounter._cut_plain` does on arrays.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that are no blanks, that no neighbour changes, and whose lower case takes as many bytes.
PLAIN = "!-~\u00a1-\u012f\u0131-\u017f\u0400-\u0481\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3"
_NOT_PLAIN = f"[^{PLAIN}]|'(?i:s|t|re|ve|m|ll|d)"
_TABLE_BITS = 20
_OTHER, _LETTER, _NUMBER = range(3)


class PairMerger:
    """Merges symbol pairs of many sequences at once, by rank."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        self.none = len(merges)
        # One entry more for places of the table that hold no pair.
        self.keys = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges] + [-1], np.int64)
        self.order = np.argsort(self.keys)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        place = self._place(self.keys[:-1])
        self.table = np.full(1 << _TABLE_BITS, self.none, np.int32)
        self.table[place] = np.arange(self.none)
        self.shared = np.bincount(place, minlength=1 << _TABLE_BITS) > 1

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges where it has none."""
        pairs = (left.astype(np.int64) << 32) | right
        place = self._place(pairs)
        rank = self.table[place]
        others = np.flatnonzero(self.keys[rank] != pairs)
        rank[others] = self.none
        # Where several pairs share a place, the table holds one of them.
        others = others[self.shared[place[others]]]
        found = self.order[np.minimum(np.searchsorted(self.keys, pairs[others], sorter=self.order), self.none)]
        rank[others] = np.where(self.keys[found] == pairs[others], found, self.none)
        return rank

    def count(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Symbols left of each sequence; ``symbols`` holds the sequences end to end, from ``starts`` on."""
        none = self.none
        counts = np.zeros(len(starts), np.int64)
        number = np.arange(len(starts))
        # The rank of each symbol's pair with the next one of its sequence.
        last = np.zeros(len(symbols), bool)
        last[np.r_[starts[1:], len(symbols)] - 1] = True
        rank = np.full(len(symbols), none, np.int32)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[last] = none
        while len(starts):
            sizes = np.diff(starts, append=len(symbols))
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < none
            counts[number[~going]] = sizes[~going]
            # Sequences without a pair to merge are done and leave the arrays.
            keep = np.repeat(going, sizes)
            at = np.flatnonzero(keep & (rank == np.repeat(lowest, sizes)))
            # Of overlapping pairs, as in "aaa", every other one from the left is merged.
            run = np.diff(at, prepend=-2) > 1
            if not run.all():
                nth = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[nth % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            last[at] = last[at + 1]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)[going]
            number, starts = number[going], np.cumsum(sizes) - sizes
            symbols, last, rank = symbols[keep], last[keep], rank[keep]
            # Only pairs with a merged symbol have a new rank.
            at = place[at]
            changed = np.r_[at, at[at > 0] - 1]
            rank[changed] = none
            changed = changed[~last[changed]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in ``spec`` does, without added special tokens.

    Special strings inside a text count as the one token that they stand for.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        model = json.loads(spec)
        vocab = model["model"]["vocab"]
        self.merger = PairMerger(vocab, model["model"]["merges"])
        cuts = model["pre_tokenizer"]["pretokenizers"]
        usual = model["normalizer"].get("normalizers") == _NORMALIZERS and cuts[0].get("pattern") == {"Regex": _PATTERN}
        self.not_plain = _NOT_PLAIN if usual else ""
        self.special = "|".join(re.escape(t["content"]) for t in model["added_tokens"])
        # Only the file's normalizer and pattern are needed of the library.
        self.cutter = Tokenizer.from_str(json.dumps(
            model | {"added_tokens": [], "model": model["model"] | {"vocab": {}, "merges": []}}))
        # Vocabulary files write bytes as characters: printable ones as themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        written = printable + list(range(0x100, 0x200 - len(printable)))
        self.byte = np.zeros(0x200, np.uint8)
        self.byte[written] = printable + sorted(set(range(256)) - set(printable))
        # Symbol numbers of bytes inside a pre-token, and at its end.
        self.inner, self.final = np.zeros((2, 256), np.int32)
        for c in map(chr, written):
            self.inner[self.byte[ord(c)]], self.final[self.byte[ord(c)]] = vocab[c], vocab[c + "</w>"]
        kinds = {"L": _LETTER, "N": _NUMBER}
        self.kind = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0xD7A4)], np.uint8)

    def _cut_plain(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of plain pieces, where pre-tokens start, and the piece that each comes from."""
        text = "".join(pieces.to_numpy(zero_copy_only=False)).lower()
        data = np.frombuffer(text.encode(), np.uint8)
        kind = self.kind[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        starting = np.zeros(len(data), bool)
        starting[(data & 0xC0) != 0x80] = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)]
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        starting[ends[:-1]] = True
        starts = np.flatnonzero(starting)
        return data, starts, np.searchsorted(ends, starts, "right")

    def _cut(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`_cut_plain`, for pieces of any characters."""
        plain = [self.cutter.normalizer.normalize_str(p) for p in pieces.to_pylist()]
        cut = self.cutter.pre_tokenizer.pre_tokenize_str("\n".join(plain))
        lengths = np.fromiter((len(t) for t, _ in cut), np.int64, len(cut))
        points = np.frombuffer("".join(t for t, _ in cut).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in plain])
        return self.byte[points], np.cumsum(lengths) - lengths, np.searchsorted(ends, [start for _, (start, _) in cut], "right")

    def _merge(self, tokens: pa.Array) -> np.ndarray:
        """The number of tokens that each pre-token is merged to."""
        ends = np.cumsum(pc.binary_length(tokens).to_numpy())
        data = np.frombuffer(b"".join(tokens.to_numpy(zero_copy_only=False)), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        return self.merger.count(symbols, np.r_[0, ends[:-1]])

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """The number of tokens of each piece of text between blanks."""
        counts = np.zeros(len(pieces), np.int64)
        full = pc.binary_length(pieces).to_numpy() > 0  # blanks at the end of a text leave an empty piece
        odd = pc.match_substring_regex(pieces, self.not_plain).to_numpy(zero_copy_only=False)
        for cut, chosen in ((self._cut_plain, np.flatnonzero(~odd & full)), (self._cut, np.flatnonzero(odd & full))):
            if not len(chosen):
                continue
            data, starts, owners = cut(pieces.take(pa.array(chosen)))
            if len(starts):
                bounds = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
                tokens = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
                counts[chosen] = np.bincount(owners, self._merge(tokens.dictionary)[tokens.indices.to_numpy()], len(chosen))
        return counts

    def _count_some(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        if self.special:
            counts += pc.count_substring_regex(texts, self.special).to_numpy()
            if counts.any():
                texts = pc.replace_substring_regex(texts, self.special, " ")
        pieces = pc.ascii_split_whitespace(texts)
        distinct = pieces.flatten().dictionary_encode()
        of_pieces = self._count_pieces(distinct.dictionary)[distinct.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
        return counts + np.diff(np.r_[0, np.cumsum(of_pieces)][ends], prepend=0)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text, taking about ``_AT_ONCE`` bytes at once."""
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // _AT_ONCE
        bounds = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(texts)]
        return np.concatenate([self._count_some(texts[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_bytes, n_tokens, over_limit``; ``n_bytes`` is the size
    in UTF-8 and ``over_limit`` says whether the text has more than ``limit``
    tokens. Null texts count as empty: 0 bytes and tokens. There is one row
    out per row in, repeated rows and null ids included; other columns are not
    read. The file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names, is read once by the caller and sent to the tasks.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec.value)
        for batch in batches:
            tokens = counter.count(batch["text"])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(tokens, pa.int64())})

    text = whole_text(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
