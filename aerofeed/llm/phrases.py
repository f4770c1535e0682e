"""Phrases whose words occur together far more often than apart.

Set-oriented mining: the occurrences of phrases of one length are a stored
relation, sorted by piece and position.  Joining it with itself at the next
position gives the occurrences that are one word longer; these are counted
over all documents, and only those of frequent phrases are kept and extended
again.

The relation is stored in blocks of some megabytes of text.  A block's sorted
positions are one array with the number of the phrase that starts there, and
a gap between pieces or where no frequent phrase starts.  Both sides of the
join are thereby in order, and adjacent positions meet without a search.
What Spark shuffles are a block's distinct phrases with their counts, so a
phrase has at most one row per block however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.llm.store import discard, saved
from aerofeed.llm.words import blocks, mix, word_hashes

BLOCK_TEXT = 4 << 20
_FILE_BLOCKS = 4    # Parquet readers and writers hold about a file's blocks at once
NO_LANGUAGE = "und"
_SHARES = 64        # of a language's phrases, ranked apart before they are ranked together
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[list(b".,;:!?\n\v\f\r")] = ord("\n")


def _folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a line feed wherever a piece ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    data = pa.py_buffer(_FOLDED[np.frombuffer(data, np.uint8)])
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, data], offset=texts.offset)


def _one_row(*arrays: pa.Array) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]


def occurrences(documents: DataFrame) -> DataFrame:
    """(block, at, lang, word, n): ``at`` has the words of a block in order, as
    places in the lists ``lang``, ``word`` and ``n`` (its count), and -1
    between pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            langs = batch.column(0).cast(pa.string()).fill_null(NO_LANGUAGE).dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.uint64)
            for block in blocks(_folded(batch.column(1)), BLOCK_TEXT):
                if not len(block.start):
                    continue
                own = lang[block.first + block.doc]
                _, first, place, n = np.unique(mix(word_hashes(block) + own), return_index=True,
                                               return_inverse=True, return_counts=True)
                ends = np.cumsum(block.data == 10, dtype=np.int32)[block.start]
                new = (np.diff(ends, prepend=ends[0]) > 0) | (np.diff(block.doc, prepend=block.doc[0]) > 0)
                at = np.full(len(place) + int(new.sum()), -1, np.int32)
                at[np.arange(len(place)) + np.cumsum(new)] = place
                text = block.data.tobytes()
                words = pa.array([text[block.start[i]:block.end[i]].decode() for i in first], pa.string())
                spoken = langs.dictionary.take(pa.array(own[first].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *_one_row(pa.array(at), spoken, words, pa.array(n.astype(np.int64)))],
                    names=["block", "at", "lang", "word", "n"])
                number += 1

    return documents.select(F.col("lang").cast("string"), "text").mapInArrow(
        read, "block long, at array<int>, lang array<string>, word array<string>, n array<long>")


def _values(column: pa.Array | pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _numbered(found: np.ndarray, place: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place`` where ``found``, else -1, renumbered by ascending id; and the ids."""
    order = np.argsort(ids)
    rank = np.empty(len(ids), np.int32)
    rank[order] = np.arange(len(ids))
    at = np.full(len(found), -1, np.int32)
    at[found] = rank[place[found]]
    return at, ids[order]


_RELATION = "block long, at array<int>, ids array<long>"


def _relation(number: pa.Scalar, at: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number.as_py()], pa.int64()), *_one_row(pa.array(at), pa.array(ids))],
                                      names=["block", "at", "ids"])


def _kept(relation: DataFrame, frequent: DataFrame, keep: Callable[[pa.Table, pa.Table], tuple]) -> DataFrame:
    """The relation that ``keep`` makes of a block and the frequent phrases in it.

    Spark sorts both by block and hands over one block at a time, so a task
    needs the memory of one block however many it has.
    """

    def of_block(own: pa.Table, listed: pa.Table) -> pa.Table:
        found = keep(own, listed) if len(listed) else (np.empty(0, np.int32), np.empty(0, np.int64))
        return pa.Table.from_batches([_relation(own["block"][0], *found)]).slice(0, min(len(listed), 1))

    frequent = frequent.withColumnRenamed("block", "_of")    # both may come from the same table
    return relation.groupBy("block").cogroup(frequent.groupBy("_of")).applyInArrow(of_block, _RELATION)


def _frequent_words(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrences of frequent words.  ``frequent`` has block, slot, the
    word's place in the block's lists, and id."""

    def keep(own: pa.Table, listed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        at, slot = _values(own["at"], 0), listed["slot"].to_numpy()
        place = np.full(max(int(at.max()), int(slot.max())) + 2, -1, np.int32)    # the last is for gaps
        place[slot] = np.arange(len(slot))
        place = place[at]
        return _numbered(place >= 0, place, listed["id"].to_numpy())

    return _kept(relation.select("block", "at"), frequent, keep)


def _joined(at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase is followed by another at the next position, and a
    number for each such pair of phrases of this block."""
    both = (at[:-1] >= 0) & (at[1:] >= 0)
    return np.append(both, False), at[:-1][both] * np.int64(len(ids)) + at[1:][both]


def _longer(relation: DataFrame) -> DataFrame:
    """(block, left, right, n): how often each block has the phrase ``left``
    and, one word on, the phrase ``right``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, ids = _values(batch.column(1), row), _values(batch.column(2), row)
                pair, n = np.unique(_joined(at, ids)[1], return_counts=True)
                block = np.full(len(pair), batch.column(0)[row].as_py(), np.int64)
                for i in range(0, len(pair), 1 << 16):
                    part = slice(i, i + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[part]), pa.array(ids[pair[part] // len(ids)]), pa.array(ids[pair[part] % len(ids)]),
                         pa.array(n[part].astype(np.int64))], names=["block", "left", "right", "n"])

    return relation.mapInArrow(pairs, "block long, left long, right long, n long")


def _frequent_phrases(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrences, one word longer than in ``relation``, of frequent
    phrases.  ``frequent`` has block, left, right and id."""

    def keep(own: pa.Table, listed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        at, ids = _values(own["at"], 0), _values(own["ids"], 0)
        both, pair = _joined(at, ids)
        known = np.searchsorted(ids, listed["left"].to_numpy()) * np.int64(len(ids)) + np.searchsorted(ids, listed["right"].to_numpy())
        order = np.argsort(known)
        known = known[order]
        place = np.minimum(np.searchsorted(known, pair), len(order) - 1)
        all_places = np.full(len(at), -1, np.int32)
        all_places[both] = np.where(known[place] == pair, order[place], -1)
        return _numbered(all_places >= 0, all_places, listed["id"].to_numpy())

    return _kept(relation, frequent, keep)


def _described(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases (left, right, f) with an id and what their parts have:
    ``heads`` and ``tails`` count their first and last words, from one up."""
    first = shorter.select(F.col("id").alias("left"), "lang", F.col("words").alias("_words"), "heads")
    last = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("_last"), "tails")
    own = F.array("f")
    return counted.join(first, "left").join(last, "right").select(
        F.monotonically_increasing_id().alias("id"), "left", "right", "lang", F.concat("_words", F.array("_last")).alias("words"),
        "f", F.concat("heads", own).alias("heads"), F.concat("tails", own).alias("tails"))


def frequent_phrases(documents: DataFrame, most_words: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """(lang, n), all words of each language, and for each length from one
    word to ``most_words`` the phrases that occur ``least`` times or more."""
    texts = saved(occurrences(documents), "word-occurrences", file_rows=_FILE_BLOCKS)
    words = texts.select("block", F.posexplode(F.arrays_zip("lang", "word", "n")).alias("slot", "_x")).select("block", "slot", "_x.*")
    counts = saved(words.groupBy("lang", "word").agg(F.sum("n").alias("f")), "word-counts")
    own = F.array("f")
    found = saved(counts.where(F.col("f") >= least).select(
        F.monotonically_increasing_id().alias("id"), "lang", F.array("word").alias("words"), "f", own.alias("heads"), own.alias("tails")),
        "phrases")
    by_length = [found]
    known = found.select("lang", F.element_at("words", 1).alias("word"), "id")
    relation = saved(_frequent_words(texts, words.join(known, ["lang", "word"]).select("block", "slot", "id")),
                     "occurrences", release=True, file_rows=_FILE_BLOCKS)
    discard(texts)
    for size in range(2, most_words + 1):
        longer = _longer(relation)
        if size == most_words:
            counted = longer.groupBy("left", "right").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
            by_length.append(saved(_described(counted, found), "phrases", release=True))
            break
        everywhere = F.sum("n").over(Window.partitionBy("left", "right"))
        longer = saved(longer.withColumn("f", everywhere).where(F.col("f") >= least).drop("n"), "longer", release=True)
        found = saved(_described(longer.select("left", "right", "f").distinct(), found), "phrases")
        by_length.append(found)
        kept = longer.join(found.select("left", "right", "id"), ["left", "right"]).select("block", "left", "right", "id")
        former, relation = relation, saved(_frequent_phrases(relation, kept), "occurrences", release=True, file_rows=_FILE_BLOCKS)
        discard(former)
        discard(longer)
    discard(relation)
    return counts.groupBy("lang").agg(F.sum("f").alias("n")), by_length


def _weakest_cut(size: int, scale: int) -> Column:
    """(score, cut, l, r) of the cut into two parts that scores least, the
    first of equal ones.  Decimals keep the products exact."""
    exact = lambda c: c.cast("decimal(19,0)")
    square = exact(F.col("f")) * exact(F.col("f"))
    cuts = []
    for k in range(1, size):
        l, r = F.element_at("heads", k), F.element_at("tails", size - k)
        score = F.call_function("div", (square.cast("decimal(31,0)") * F.lit(scale).cast("decimal(7,0)")).cast("decimal(38,0)"),
                                (exact(l) * exact(r)).cast("decimal(38,0)"))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r")))
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, covered: int = 50,
                 top: int = 2000, scale: int = 1_000_000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``most_words`` words: lang,
    rank, phrase, a, l, r, n and score.

    Texts are taken in lower case (A-Z) and split into pieces at ``.,;:!?``
    and line ends; words are what spaces and tabs separate.  ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words
    of the language, and score is ``scale * a * a / (l * r)``, rounded down.
    A phrase counts if it occurs ``least`` times, and is left out if a longer
    one that holds it has at least ``covered`` percent of its occurrences.
    Higher scores come first, then higher counts, then the phrase in byte order.

    ``documents`` has text and lang; a null text has no words, a null lang is
    ``und``, repeated rows count as often as they occur, other columns do not
    matter, and an empty table has no phrases.
    """
    totals, found = frequent_phrases(documents, most_words, least)
    scored = []
    for size, phrases in enumerate(found[1:], 2):
        if size < most_words:
            longer = found[size]
            inside = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("_longer"))
            widest = inside.groupBy("id").agg(F.max("_longer").alias("_longer"))
            phrases = phrases.join(widest, "id", "left") \
                .where(F.col("_longer").isNull() | (100 * F.col("_longer") < covered * F.col("f")))
        scored.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"),
                                     _weakest_cut(size, scale).alias("_cut")))
    union = scored[0]
    for more in scored[1:]:
        union = union.unionByName(more)
    best = [F.col("_cut.score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    ahead = union.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("_rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")) \
        .where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
