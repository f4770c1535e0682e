"""Count the tokens of whole texts under a byte-level BPE vocabulary.

A text is split into pre-tokens (words with the space before them, numbers,
punctuation, white space), which merge on their own.  A batch's pre-tokens
that are not known yet are merged together: their bytes are one ragged array
of symbols, and in every step each pre-token joins all places of its own pair
of lowest rank.  When no pair has a rank, the symbols left are the tokens.
Only their number is kept, in a table of bounded size per Python worker.
"""

from __future__ import annotations

import json
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's authors split texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_KNOWN = 1 << 20
_PART = 1 << 20         # characters split at once
_HELD = 1 << 22         # characters counted at once
_LONGEST_KNOWN = 64     # characters
_UNKNOWN = -(1 << 40)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1
    characters for themselves, then the other bytes from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pairs:
    """Numbers of known pairs of symbols, looked up by hash.

    Pairs that share a slot with another go to the next table; three tables
    hold all pairs of any usual vocabulary."""

    def __init__(self, codes: np.ndarray, bits: int = 20):
        self.codes, self.shift, self.tables = codes, np.uint64(64 - bits), []
        left = np.arange(len(codes))
        while len(left):
            odd = np.uint64(0x9E3779B97F4A7C15) + np.uint64(2 * len(self.tables))
            slot = (codes[left].view(np.uint64) * odd) >> self.shift
            table = np.zeros(1 << bits, np.int32)
            table[slot] = left
            self.tables.append((odd, table))
            left = left[table[slot] != left]

    def find(self, codes: np.ndarray, missing: int) -> np.ndarray:
        out = np.full(len(codes), missing, np.int32)
        for odd, table in self.tables:
            at = table[(codes.view(np.uint64) * odd) >> self.shift]
            np.copyto(out, at, where=self.codes[at] == codes)
        return out


class Merges:
    """The vocabulary's merges: which pairs of symbols join, in which order."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            tokenizer = json.load(file)
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        symbols = _byte_letters()
        self.results = np.array([symbols.setdefault(left + right, len(symbols)) for left, right in merges], np.int32)
        self.width = np.int64(len(symbols))
        self.pairs = Pairs(np.array([symbols[left] * self.width + symbols[right] for left, right in merges], np.int64))
        self.special = [t["content"] for t in tokenizer["added_tokens"]]

    def count(self, text: bytes, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each pre-token; ``sizes`` are their bytes in ``text``."""
        out = sizes.copy()
        symbol = np.frombuffer(text, np.uint8).astype(np.int32)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        none = len(self.results)
        while len(symbol) > 1:
            rank = self.pairs.find(symbol[:-1] * self.width + symbol[1:], none)
            rank = np.append(np.where(owner[:-1] == owner[1:], rank, none), none)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(first, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            merged = np.flatnonzero((rank == lowest) & (rank < none))
            # Of overlapping places, as in "aaa", every second one from the left is joined.
            run = np.maximum.accumulate(np.where(np.diff(merged, prepend=-2) != 1, np.arange(len(merged)), 0))
            merged = merged[(np.arange(len(merged)) - run) % 2 == 0]
            symbol[merged] = self.results[rank[merged]]
            out -= np.bincount(owner[merged], minlength=len(out))
            left = lowest < none     # the others have all their tokens
            left[merged + 1] = False
            symbol, owner = symbol[left], owner[left]
        return out


class Counter:
    """Token counts of texts.

    A pre-token always begins at a single space, so what lies between two
    such spaces is merged once and then known.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        self.merges = Merges(tokenizer_file)
        self.split = regex.compile(SPLIT)
        self.gap = regex.compile(r"(?<=\S) (?=\S)")
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special))) if self.merges.special else None
        self.words: dict[str, int] = {}     # tokens of a word and the space before it

    def _merged(self, found: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        if not found:
            return np.zeros(0, np.int64)
        text = "".join(found).encode()
        starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)     # of characters
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return self.merges.count(text, np.diff(np.append(starts, len(text))[ends], prepend=0))

    def _learn(self, words: list[str]) -> None:
        """Count new words.  Next to other white space a space is not single;
        such words are marked, and their texts are split as a whole."""
        self.words.update(dict.fromkeys(words, _UNKNOWN))
        words = [w for w in words if w and w == w.strip()]
        found = self.split.findall(" " + " ".join(words)) if words else []
        first = np.flatnonzero(np.fromiter((f[0] == " " for f in found), bool, len(found)))
        if words:
            self.words.update(zip(words, np.add.reduceat(self._merged(found), first).tolist(), strict=True))

    def _parts(self, text: str) -> Iterator[str]:
        """The text, a long one in parts that end before a single space."""
        start = 0
        while len(text) - start > _PART and (cut := self.gap.search(text, start + _PART)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _add(self, rows: list[int], texts: list[str], totals: np.ndarray) -> None:
        if len(self.words) > MOST_KNOWN:
            self.words.clear()
        words = [text.split(" ") for text in texts]
        fresh = set().union(*words).difference(self.words)
        self._learn(list(fresh))
        rest, owners = [], []      # pre-tokens of texts' beginnings, or of whole texts
        for row, text, own in zip(rows, texts, words, strict=True):
            total = sum(map(self.words.__getitem__, own[1:]))
            whole = total < 0 or own[0][-1:].isspace()
            totals[row] += 0 if whole else total
            found = self.split.findall(text if whole else own[0])
            rest += found
            owners.append(len(found))
        np.add.at(totals, np.repeat(rows, owners), self._merged(rest))
        for long in [w for w in fresh if len(w) > _LONGEST_KNOWN]:
            del self.words[long]

    def of(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text.  A special token inside a text
        is one token, and the text before and after it is split on its own."""
        totals = np.zeros(len(texts), np.int64)
        rows, held, size = [], [], 0
        for row, text in enumerate(texts):
            between = self.special.split(text) if self.special is not None else [text]
            totals[row] += len(between) - 1
            for part in (part for own in between for part in self._parts(own)):
                rows.append(row)
                held.append(part)
                size += len(part)
                if size >= _HELD:
                    self._add(rows, held, totals)
                    rows, held, size = [], [], 0
        if held:
            self._add(rows, held, totals)
        return totals


def _worker_counter(tokenizer_file: str) -> Counter:
    """The Python worker's own counter, which outlives its tasks."""
    kept = sys.modules.setdefault("_token_counter", types.ModuleType("_token_counter"))
    if getattr(kept, "file", None) != tokenizer_file:
        kept.file, kept.counter = tokenizer_file, Counter(tokenizer_file)
    return kept.counter


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit
    (n_tokens > limit) for every row of ``documents``.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the JSON form of the
    ``tokenizers`` library, whose defaults hold: no begin or end token is
    added, nothing is cut off, and a special token's string inside a text is
    that token.  (Letters that Unicode got after version 16 may be split
    otherwise.)  A null text counts as empty.  Repeated rows, null ids and
    further columns change nothing.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(tokenizer_file)
        for batch in batches:
            tokens = counter.of(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")) \
        .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
