"""Remove passages that an earlier document already has.

This is relative Lempel-Ziv parsing over a corpus too large for one
reference: every document is factored against the reference blocks that it
shares a seed with.

1. Seeds: of all half-windows (25 words) in a window of 50 words, the one
   with the smallest hash.  Equal windows have equal seeds.
2. Reference blocks: for every seed that two documents share, the windows
   around it in the first document that has it.
3. Factors: around each shared seed a document is matched with the seed's
   block as far as both agree.  Factors of at least a window are duplicate
   spans.
4. Factor boundaries: a window that reaches beyond its factor is not in the
   block, so no document finds it there.  Such windows are compared by hash
   among all documents.

The spans are exactly the words of windows that a smaller key also has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.store import saved
from aerofeed.llm.words import Block, blocks, whole_windows, window_hashes, word_hashes

WINDOW = 50
_SLICE = 1 << 16


def _seeds(hashes: np.ndarray, inside: np.ndarray, window: int) -> np.ndarray:
    """For each window start in ``inside``, where its seed starts."""
    half = window // 2
    grams = window_hashes(hashes, half)
    choices = np.lib.stride_tricks.sliding_window_view(grams, window - half + 1) if len(inside) else grams
    found = [part + choices[part].argmin(1) for part in np.split(inside, range(_SLICE, len(inside), _SLICE))
             if len(part)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _windows(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows inside one text, their seeds' starts, and the
    hashes of all windows and of all half-windows."""
    hashes = word_hashes(block)
    inside = np.flatnonzero(whole_windows(block.doc, window))
    return inside, _seeds(hashes, inside, window), window_hashes(hashes, window), window_hashes(hashes, window // 2)


def _find_seeds(documents: DataFrame, key: str, window: int) -> DataFrame:
    """(seed, key, version, at) for every seed; ``at`` counts a text's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                _, seeds, _, grams = _windows(block, window)
                seeds = np.unique(seeds)
                of = block.doc[seeds]
                rows = pa.array(of + block.first)
                at = seeds - np.searchsorted(block.doc, of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[seeds].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(at.astype(np.int32))], names=["seed", key, "version", "at"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "version", "text").mapInArrow(run, f"seed long, `{key}` {kind}, version long, at int")


def _seed_windows(documents: DataFrame, key: str, window: int) -> DataFrame:
    """For every shared seed of a document (``at``: where they start), the
    hashes of the windows that have it: ``first`` is where the first of them
    starts, and the seed starts ``lead`` words later."""
    fields = ["seed", key, "version", "first", "lead", "hashes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                inside, seeds, windows, grams = _windows(block, window)
                begin = np.searchsorted(block.doc, np.arange(block.texts))
                at = batch.column(3).slice(block.first, block.texts)
                counts = np.diff(at.offsets.to_numpy())
                wanted = np.zeros(len(block.doc) + 1, bool)
                wanted[at.flatten().to_numpy() + np.repeat(begin, counts)] = True
                own = wanted[seeds]
                inside, seeds = inside[own], seeds[own]
                start = np.flatnonzero(np.diff(seeds, prepend=-1))
                of = block.doc[seeds[start]]
                rows = pa.array(of + block.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[seeds[start]].view(np.int64)), batch.column(0).take(rows),
                     batch.column(1).take(rows), pa.array((inside[start] - begin[of]).astype(np.int32)),
                     pa.array((seeds[start] - inside[start]).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(start, len(seeds)).astype(np.int32)),
                                              pa.array(windows[inside].view(np.int64)))], names=fields)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "version", "text", "at").mapInArrow(
        run, f"seed long, `{key}` {kind}, version long, first int, lead int, hashes array<long>")


def _factors(matched: DataFrame, key: str, window: int) -> DataFrame:
    """Factor each document's seed windows against the seed's block.

    Rows with ``words`` are duplicate spans; rows with ``hash`` are windows
    that the block does not have.
    """

    def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = column.offsets.to_numpy().astype(np.int64)
        return column.flatten().to_numpy(), offsets - offsets[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            (own, bounds), (block, block_bounds) = flat(column["hashes"]), flat(column["_hashes"])
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            place = np.arange(len(own)) - bounds[row]
            other = place - column["lead"].to_numpy()[row] + column["_lead"].to_numpy()[row]
            fits = (other >= 0) & (other < np.diff(block_bounds)[row])
            same = np.zeros(len(own), bool)
            same[fits] = own[fits] == block[(block_bounds[row] + other)[fits]]
            start = column["first"].to_numpy()[row] + place
            later = column["_later"].to_numpy(zero_copy_only=False)
            begins = same & ~np.concatenate([[False], same[:-1] & (row[1:] == row[:-1])])
            ends = same & ~np.concatenate([same[1:] & (row[1:] == row[:-1]), [False]])
            spans = row[begins]
            length = start[ends] - start[begins] + window
            keep = later[spans]
            for rows, at, words, hashes in (
                    (spans[keep], start[begins][keep], pa.array(length[keep], pa.int32()), None),
                    (row[~same], start[~same], None, pa.array(own[~same]))):
                nulls = pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [column[key].take(pa.array(rows)), column["version"].take(pa.array(rows)),
                     pa.array(at, pa.int32()), words if words is not None else nulls[0],
                     hashes if hashes is not None else nulls[1]], names=[key, "version", "at", "words", "hash"])

    kind = matched.schema[key].dataType.simpleString()
    return matched.mapInArrow(run, f"`{key}` {kind}, version long, at int, words int, hash long")


def duplicate_spans(documents: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """(key, version, at, words): spans whose windows a smaller key also has.

    ``documents`` has the key, ``text`` and ``version``, a hash of the text;
    ``at`` counts words from 0.  Spans may overlap.  Rows with a null key
    neither have spans nor cause any; rows with the same key do not affect
    each other.
    """
    keyed = documents.where(F.col(key).isNotNull())
    seeds = saved(_find_seeds(keyed, key, window), "seeds")
    # Saved before the join, as Spark splits a hot key only where nothing is grouped between shuffle and join.
    shared = saved(seeds.groupBy("seed").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
                   .where(F.col("_first") < F.col("_last")).select("seed"), "common-seeds")
    wanted = saved(seeds.join(shared, "seed", "left_semi")
                   .groupBy(key, "version").agg(F.collect_set("at").alias("at")), "shared-seeds", release=True)
    windows = saved(_seed_windows(keyed.dropDuplicates([key, "version"]).join(wanted, [key, "version"]),
                                  key, window), "seed-windows", release=True)
    reference = saved(windows.groupBy("seed").agg(
        F.min(F.struct(key, "version", "first", "lead", "hashes")).alias("_block")), "blocks", release=True)
    matched = windows.join(reference, "seed").select(
        key, "version", "first", "lead", "hashes", F.col("_block.lead").alias("_lead"),
        F.col("_block.hashes").alias("_hashes"), (F.col(f"_block.{key}") < F.col(key)).alias("_later"))
    factors = saved(_factors(matched, key, window), "factors", release=True)
    open_ends = factors.where(F.col("hash").isNotNull())
    first = saved(open_ends.groupBy("hash").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
                  .where(F.col("_first") < F.col("_last")).select("hash", "_first"), "common-windows")
    crossing = open_ends.join(first, "hash").where(F.col(key) > F.col("_first"))
    return factors.where(F.col("words").isNotNull()).select(key, "version", "at", "words") \
        .unionByName(crossing.select(key, "version", "at", F.lit(window).alias("words")))


def _cut(documents: DataFrame, key: str) -> DataFrame:
    """Texts without the words of their spans, other words joined by a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, counts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    keep[span["at"]:span["at"] + span["words"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept = words if not removed[-1] else [words[i] for i in np.flatnonzero(keep)]
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts),
                                              pa.array(removed)], names=[key, "text", "n_words", "n_removed"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text", "spans").mapInArrow(
        run, f"`{key}` {kind}, text string, n_words long, n_removed long")


def without_repeats(documents: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Every document row with the passages removed that a smaller key has.

    Columns: the key, ``text`` (kept words joined by one space; empty for a
    null text), n_words and n_removed.  Windows are judged on the input, not
    on what is left.
    """
    documents = documents.select(key, "text", F.xxhash64("text").alias("version"))
    spans = duplicate_spans(documents, key, window).groupBy(key, "version") \
        .agg(F.collect_list(F.struct("at", "words")).alias("spans"))
    return _cut(documents.join(saved(spans, "spans"), [key, "version"], "left"), key)
