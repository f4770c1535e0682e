"""Token ids of whole documents, cut into pieces that fit a sequence.

``token_pieces`` gives one row per piece.  Every distinct word is tokenized
once per Python worker and kept in hash tables of fixed size, so
memory stays bounded whatever the vocabulary.  This needs a tokenizer whose
tokens never cross white space.
"""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerofeed.llm.words import Block, blocks, word_hashes

SLOTS = 1 << 21
MOST_WORDS = 1 << 20
TOGETHER = 256          # words tokenized in one call
END_OF_DOCUMENT = 1


class WordTokens:
    """Token ids by word hash: ``tables`` map a hash's low bits, or those of its
    upper half if another word has the first slot, to a word.  Word 0 is none."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.tables = np.zeros((2, SLOTS), np.int32)
        self.hashes = np.zeros(1, np.uint64)
        self.first = np.zeros(2, np.int64)   # of each word in ids, and the end
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words, and how many each word has.  The words go in
        one call as a text; a token belongs to the word that it ends in."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.array([end for _, end in found.offsets], np.int64)
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        of = np.searchsorted(starts, ends - 1, "right") - 1
        return np.array(found.ids, np.uint32), np.bincount(of, minlength=len(words))

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = zip(*(self.encode(words[at:at + TOGETHER]) for at in range(0, len(words), TOGETHER)), strict=True)
        new = np.arange(len(hashes)) + len(self.hashes)
        slot, other = self.slots(hashes)
        free = self.tables[0, slot] == 0
        self.tables[0, slot[free]] = new[free]
        left = self.tables[0, slot] != new
        self.tables[1, other[left]] = new[left]
        self.hashes = np.concatenate([self.hashes, hashes])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(lengths))])
        self.ids = np.concatenate([self.ids, *ids])

    @staticmethod
    def slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes % np.uint64(SLOTS), (hashes >> np.uint64(32)) % np.uint64(SLOTS)

    def of(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's words, and the bounds of its texts in them."""
        hashes = word_hashes(block)
        if len(self.hashes) > MOST_WORDS:
            self.clear()
        slot, other = self.slots(hashes)
        row = self.tables[0, slot]
        missed = np.flatnonzero(self.hashes[row] != hashes)
        row[missed] = self.tables[1, other[missed]]
        missed = missed[self.hashes[row[missed]] != hashes[missed]]
        if len(missed):
            fresh, at, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            before = len(self.hashes)
            self.add(fresh, [block.data[block.start[i]:block.end[i]].tobytes().decode() for i in missed[at]])
            row[missed] = before + back
        lengths = self.first[row + 1] - self.first[row]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0)
                       + np.repeat(self.first[row] - (ends - lengths), lengths)]
        words = np.concatenate([[0], ends])
        return ids, words[np.searchsorted(block.doc, np.arange(block.texts + 1))]


def _worker_tokens(tokenizer_file: str) -> WordTokens:
    """The Python worker's own table, which outlives its tasks."""
    kept = sys.modules.setdefault("_word_tokens", types.ModuleType("_word_tokens"))
    if getattr(kept, "file", None) != tokenizer_file:
        kept.file, kept.tokens = tokenizer_file, WordTokens(tokenizer_file)
    return kept.tokens


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    A document's ids are those of its text and one end-of-document id; a
    null text counts as empty.  Only longer documents are cut.  Columns:
    doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers) and, if asked for, the ids themselves.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _worker_tokens(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = tokens.of(block)
                rows = []
                for i in range(block.texts):
                    own = np.concatenate([ids[bounds[i]:bounds[i + 1]], end])
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append((block.first + i, piece, start, len(part), zlib.crc32(part),
                                     *([part.astype(np.int32)] if with_ids else [])))
                at, *rest = zip(*rows, strict=True)
                types_ = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)),
                     *[pa.array(c, t) for c, t in zip(rest, types_, strict=False)]],
                    names=[x.split()[0] for x in schema.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(cut, schema)
