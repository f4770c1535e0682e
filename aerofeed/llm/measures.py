"""Counts taken from every whole text: words, characters, lines, repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from aerofeed.llm.words import (Block, blocks, mix, span_hashes, whole_windows, window_hashes,
                                word_hashes)

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_distinct_words", "n_upper", "n_digits", "n_marks")


def _counter(block: Block) -> Callable[[np.ndarray], np.ndarray]:
    """Counts the true bytes of each text."""
    filled = np.flatnonzero(np.diff(block.bounds))

    def count(flags: np.ndarray) -> np.ndarray:
        out = np.zeros(block.texts, np.int64)
        if len(filled):
            out[filled] = np.add.reduceat(flags, block.bounds[filled], dtype=np.int64)
        return out
    return count


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it occurs again, and whether it did before."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again, before = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again | before, before


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line that holds a word."""
    text = block.data[:block.bounds[-1]]
    breaks = np.flatnonzero(text == 10)
    start = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([block.bounds[1:], breaks]))
    filled = np.searchsorted(block.start, end) > np.searchsorted(block.start, start)
    start, end = start[filled], end[filled]
    return start, end, np.searchsorted(block.bounds, start, "right") - 1


def measure(block: Block) -> dict[str, np.ndarray]:
    """Each measure for every text of a block."""
    text = block.data[:block.bounds[-1]]
    count = _counter(block)
    gap = (text == 32) | ((text >= 9) & (text <= 13))
    kind = np.zeros(256, np.uint8)
    kind[list(SYMBOLS)] = 1
    kind[65:91], kind[48:58], kind[list(b"!?")] = 2, 3, 4
    kinds = kind[text]
    by_text = block.doc.astype(np.uint64) << np.uint64(1)
    hashes = word_hashes(block)
    start, end, of = _lines(block)
    lines = mix(span_hashes(block.data, start, end) + of.astype(np.uint64))
    covered = np.zeros(len(hashes) + 3, bool)
    if len(hashes) >= 3:
        inside = np.flatnonzero(whole_windows(block.doc, 3))
        again, _ = repeated(mix(window_hashes(hashes, 3)[inside] + by_text[inside]))
        for k in range(3):
            covered[inside[again] + k] = True
    return {
        "n_words": block.per_text(),
        "word_chars": count(~gap & ((text & 0xC0) != 0x80)),
        "n_symbols": count(kinds == 1),
        "n_lines": block.per_text(of=of),
        "n_dup_lines": block.per_text(of=of[repeated(lines)[1]]),
        "n_repeat_words": block.per_text(of=block.doc[covered[:len(hashes)]]),
        "n_distinct_words": block.per_text(of=block.doc[~repeated(mix(hashes + by_text))[1]]),
        "n_upper": count(kinds == 2),
        "n_digits": count(kinds == 3),
        "n_marks": count(kinds == 4),
    }


def measured(documents: DataFrame, *carry: str, text: str = "text") -> DataFrame:
    """The ``carry`` columns (doc_id if none) and every measure of the text,
    one row per input row.

    * n_words: runs of characters other than space and controls 9 to 13
    * word_chars: code points in words
    * n_symbols: characters that are one of ``#*$%&|<>``
    * n_lines: lines that hold a word; n_dup_lines: those equal to an earlier one
    * n_repeat_words: words in a three-word window that the text holds twice or more
    * n_distinct_words, n_upper (A-Z), n_digits (0-9), n_marks (``!`` or ``?``)

    All are 0 for a null or empty text.
    """
    carried = documents.select(*(carry or ("doc_id",)))
    schema = StructType([*carried.schema, *[StructField(m, LongType()) for m in MEASURES]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_text")):
                found = measure(block)
                own = batch.drop_columns("_text").slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([*own.columns, *[pa.array(found[m]) for m in MEASURES]],
                                                 names=[*own.schema.names, *MEASURES])

    return documents.select(*carried.columns, documents[text].alias("_text")).mapInArrow(run, schema)
