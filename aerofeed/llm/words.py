"""Words of whole texts as NumPy arrays, for the tasks that count or hash them.

A word is a run of bytes other than space and the controls 9 to 13, so the
words are the same for any language and need no decoding.  Texts are taken
in blocks of a few megabytes; a longer text is a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_LONG_WORD = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= _STIR
    x ^= x >> np.uint64(29)
    x *= _ODD
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Block:
    """Some consecutive texts: ``data`` holds their bytes, zero-padded."""

    first: int            # row of the first text in the batch
    data: np.ndarray      # uint8
    bounds: np.ndarray    # byte offsets of the texts, one more than texts
    start: np.ndarray     # of each word
    end: np.ndarray
    doc: np.ndarray       # text of each word, counted from 0 in this block

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, values: np.ndarray | None = None, of: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values`` (1 if none) for each text; ``of``: their texts."""
        of = self.doc if of is None else of
        sums = np.bincount(of, weights=values, minlength=self.texts)
        return sums.astype(np.int64)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = int(bounds[-1])
    text = data[:size]
    gap = (text == 32) | ((text >= 9) & (text <= 13))
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    before = np.ones(size, bool)
    before[1:] = gap[:-1]
    after = np.ones(size, bool)
    after[:-1] = gap[1:]
    start = np.flatnonzero(~gap & (before | edge[:-1]))
    end = np.flatnonzero(~gap & (after | edge[1:])) + 1
    return start, end, np.searchsorted(bounds, start, "right") - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column, nulls as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        own = np.zeros(int(offsets[last] - offsets[first]) + 8, np.uint8)
        own[:-8] = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        yield Block(first, own, bounds, *_words(own, bounds))
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of zero-padded ``data``."""
    eight = np.lib.stride_tricks.as_strided(data.view(np.uint8), (max(len(data) - 7, 1), 8), (1, 1))
    length = end - start
    out = mix(length.astype(np.uint64) + _ODD)
    at, rest, todo = start, length, slice(None)
    step = 0
    while len(rest):
        chunk = np.ascontiguousarray(eight[at]).view("<u8").ravel()
        short = np.clip(8 - rest, 0, 8).astype(np.uint64) * np.uint64(8)
        chunk = np.where(short < 64, (chunk << (short % np.uint64(64))), np.uint64(0))
        out[todo] = mix((out[todo] ^ chunk) * _ODD)
        more = rest > 8
        if not more.any():
            break
        todo = np.flatnonzero(more) if isinstance(todo, slice) else todo[more]
        at, rest = at[more] + 8, rest[more] - 8
        step += 8
        if step >= _LONG_WORD:
            for i in todo:
                digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
                out[i] = int.from_bytes(digest, "little")
            break
    return out


def word_hashes(block: Block) -> np.ndarray:
    return span_hashes(block.data, block.start, block.end)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; windows overlap texts.

    Windows of a power of two are built from two halves, other sizes from
    the powers of two that they are the sum of.
    """
    if len(values) < size:
        return np.zeros(0, np.uint64)
    out, done, width, powers = None, 0, 1, values
    while True:
        if size & width:
            part = powers[done:done + len(values) - size + 1]
            out = part.copy() if out is None else mix(out * _ODD + part)
            done += width
        if done == size:
            return out
        powers = mix(powers[:-width] * _ODD + powers[width:])
        width *= 2


def whole_windows(doc: np.ndarray, size: int) -> np.ndarray:
    """True where the window of ``size`` words from a word lies in one text."""
    if len(doc) < size:
        return np.zeros(0, bool)
    return doc[:len(doc) - size + 1] == doc[size - 1:]
