"""Near-duplicate documents: a Jaccard join over five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 0.8.  The join is exact, and follows prefix filtering:

* One order of all shingles, rare ones first.  How common a shingle is comes
  from a table of counts over all documents with a fixed number of slots;
  shingles that share a slot only make the order less sharp.
* In that order, two similar sets share one of their first n - ceil(0.8 n) + 1
  shingles, the prefix, so only prefixes are joined.
* Length filter, positional filter, and suffix filter (an upper bound of the
  overlap from how many shingles of each set fall into each hash class)
  before two sets are compared, once per pair.

Documents with equal sets are one node.  In a first pass each node is
compared only with the centres of its prefix shingles, which ties large
groups of near copies together without forming all pairs in them.  The
second pass compares what shares a prefix shingle but is not yet in one
component, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofeed.llm.store import discard, saved
from aerofeed.llm.words import Block, blocks, mix, whole_windows, window_hashes, word_hashes
from aerofeed.operators.components import connected_components

SHINGLE_WORDS = 5
SLOTS = 1 << 20
_SLOTS_PER_ROW = 1 << 14
CLASSES = 128
CENTRES = 3


def _lowered(block: Block) -> Block:
    capital = (block.data >= 65) & (block.data <= 90)
    block.data[capital] += 32
    return block


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts and the text of each, by text.

    A text with fewer than five words has one shingle, all its words.
    """
    hashes = word_hashes(_lowered(block))
    inside = np.flatnonzero(whole_windows(block.doc, SHINGLE_WORDS))
    shingles, of = window_hashes(hashes, SHINGLE_WORDS)[inside], block.doc[inside]
    n_words = block.per_text()
    first = np.searchsorted(block.doc, np.arange(block.texts))
    short = [(i, window_hashes(hashes[first[i]:first[i] + n_words[i]], n_words[i])[0] + np.uint64(n_words[i]))
             for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))]
    if short:
        of = np.concatenate([of, [i for i, _ in short]])
        shingles = np.concatenate([shingles, np.array([h for _, h in short], np.uint64)])
    order = np.lexsort((shingles, of))
    shingles, of = shingles[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], of[new]


class _Seen:
    """Passes each node once in a task, which thins out exact copies before
    any shuffle.  It forgets when it holds ``most`` nodes."""

    def __init__(self, most: int = 1 << 20):
        self.nodes, self.most = np.zeros(0, np.int64), most

    def fresh(self, nodes: np.ndarray) -> np.ndarray:
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        first &= ~np.isin(nodes, self.nodes)
        self.nodes = np.concatenate([self.nodes if len(self.nodes) < self.most else self.nodes[:0], nodes[first]])
        return first


def _nodes(shingles: np.ndarray, of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash of the set."""
    size = np.bincount(of, minlength=texts)
    ends = np.concatenate([[0], np.cumsum(size)])
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=total[1:])
    return size, mix((total[ends[1:]] - total[ends[:-1]]) ^ size.astype(np.uint64)).view(np.int64)


def _counted(documents: DataFrame, key: str) -> tuple[DataFrame, np.ndarray]:
    """(key, n_shingles, node, classes) of every document, and how common the shingles
    of each slot are, as powers of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for block in blocks(batch.column(1)):
                shingles, of = shingle_sets(block)
                counts += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                size, node = _nodes(shingles, of, block.texts)
                cell = of * CLASSES + (shingles % np.uint64(CLASSES)).astype(np.int64)
                classes = np.bincount(cell, minlength=block.texts * CLASSES).astype("<u4").reshape(-1, CLASSES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.texts), pa.array(size), pa.array(node),
                     pa.array([c.tobytes() for c in classes], pa.binary()), pa.nulls(block.texts, pa.int32()), pa.nulls(block.texts, pa.binary())], names=fields)
        if kind is not None:
            rows = counts.astype("<u4").reshape(-1, _SLOTS_PER_ROW)
            empty = [pa.nulls(len(rows), t) for t in (kind, pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*empty, pa.array(np.arange(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], names=fields)

    def summed(width: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Add up rows as they come, so a task holds one sum per part however many tasks counted."""

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[int, np.ndarray] = {}
            for frame in frames:
                for part, counts in frame.itertuples(index=False):
                    totals[part] = totals.get(part, 0) + np.frombuffer(counts, width).astype(np.int64)
            yield pd.DataFrame({"part": list(totals), "counts": [t.astype("<u8").tobytes() for t in totals.values()]})

        return add

    fields = [key, "n_shingles", "node", "classes", "part", "counts"]
    kind = documents.schema[key].dataType.simpleString()
    found = saved(documents.select(key, "text").mapInArrow(
        run, f"`{key}` {kind}, n_shingles long, node long, classes binary, part int, counts binary"), "sets")
    sums = (found.where(F.col("part").isNotNull()).select("part", "counts").mapInPandas(summed("<u4"), "part int, counts binary")
            .repartition("part").mapInPandas(summed("<u8"), "part int, counts binary").toPandas())
    table = np.zeros((SLOTS // _SLOTS_PER_ROW, _SLOTS_PER_ROW), np.uint8)
    for part, counts in sums.itertuples(index=False):
        table[part] = np.ceil(np.log2(np.frombuffer(counts, "<u8") + 1.0))
    return found.where(F.col("part").isNull()).select(key, "n_shingles", "node", "classes"), table.ravel()


def _prefixes(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """(node, size, place, shingle) for the prefix of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            for block in blocks(batch.column(0)):
                shingles, of = shingle_sets(block)
                size, node = _nodes(shingles, of, block.texts)
                order = np.lexsort((shingles, common[shingles % np.uint64(SLOTS)], of))
                shingles = shingles[order]
                place = np.arange(len(of)) - (np.cumsum(size) - size)[of]
                prefix = (place <= size[of] - (4 * size[of] + 4) // 5) & seen.fresh(node)[of]
                of = of[prefix]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[of]), pa.array(size[of].astype(np.int32)), pa.array(place[prefix].astype(np.int32)),
                     pa.array(shingles[prefix].view(np.int64))], names=["node", "size", "place", "shingle"])

    return documents.select("text").mapInArrow(run, "node long, size int, place int, shingle long")


def _whole_sets(documents: DataFrame) -> DataFrame:
    """(node, shingles) of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            for block in blocks(batch.column(0)):
                shingles, of = shingle_sets(block)
                size, node = _nodes(shingles, of, block.texts)
                bounds = np.concatenate([[0], np.cumsum(size)])
                fresh = np.flatnonzero(seen.fresh(node))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[fresh]), pa.array([shingles[bounds[i]:bounds[i + 1]].tobytes() for i in fresh],
                                                     pa.binary())], names=["node", "shingles"])

    return documents.select("text").mapInArrow(run, "node long, shingles binary")


def _side(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{c}_{side}") for c in columns])


def _may_link(a: str = "a", b: str = "b"):
    """Length and positional filters on two rows that share a prefix shingle.

    The overlap is bounded as if the shingle were the first that the two sets
    share.  Similar sets pass at the one that is the first.
    """
    size_a, size_b, place_a, place_b = (F.col(f"{c}_{s}") for c in ("size", "place") for s in (a, b))
    overlap = F.least(size_a - place_a, size_b - place_b)
    return (5 * size_a >= 4 * size_b) & (5 * size_b >= 4 * size_a) & (9 * overlap >= 4 * (size_a + size_b))


def _centres(rows: DataFrame) -> DataFrame:
    """(shingle, node_b, size_b, place_b): for each shingle the node where it comes first.

    Changed words give a copy rare shingles, which push the others back, so
    this is the text that the copies were made from, or one close to it.
    """
    rank = F.shiftleft(F.col("place").cast("long"), 32) + F.col("node").bitwiseAND(0xFFFFFFFF)
    return rows.withColumn("_rank", rank).groupBy("shingle").agg(
        F.min_by("node", "_rank").alias("node_b"), F.min_by("size", "_rank").alias("size_b"),
        F.shiftright(F.min("_rank"), 32).cast("int").alias("place_b"))


def _links(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """The pairs (node_a, node_b) whose sets are similar enough.

    ``nodes`` has each node's hash classes and a document that holds its
    set.  Whole sets are made only for pairs that pass the suffix filter.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, CLASSES).astype(np.int64)
                    for i in (2, 3))
            keep = 9 * np.minimum(a, b).sum(1) >= 4 * (a.sum(1) + b.sum(1))
            yield batch.select([0, 1]).filter(pa.array(keep))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= 80 * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def joined(table: DataFrame, column: str) -> DataFrame:
        return pairs.join(_side(table, "a", "node", column), "node_a").join(_side(table, "b", "node", column), "node_b") \
            .select("node_a", "node_b", f"{column}_a", f"{column}_b")

    pairs = saved(joined(nodes, "classes").mapInArrow(bounded, "node_a long, node_b long"), "pairs", release=True)
    ends = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    holders = nodes.join(ends, "node").select(key).distinct().hint("shuffle_hash")
    sets = saved(_whole_sets(documents.select(key, "text").join(holders, key)), "whole-sets", release=True)
    links = saved(joined(sets, "shingles").mapInArrow(compared, "node_a long, node_b long"), "links", release=True)
    discard(sets)
    return links


def similar_groups(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) for every document row.

    Words are compared with A-Z in lower case.  ``component_id`` is the
    smallest key that a document reaches over links; texts without words, and
    nulls, link with nothing.
    """
    members, common = _counted(documents, key)
    prefixes = saved(_prefixes(documents, common), "prefixes")
    shared = prefixes.groupBy("shingle").agg(F.min("node").alias("_first"), F.max("node").alias("_last")) \
        .where(F.col("_first") < F.col("_last")).select("shingle")
    shared = saved(shared, "shared-shingles", release=True)
    rows = saved(prefixes.join(shared, "shingle").dropDuplicates(["shingle", "node"]), "shared-prefixes", release=True)
    discard(prefixes)
    often = rows.withColumnsRenamed({"size": "size_a", "place": "place_a"}).join(_centres(rows), "shingle") \
        .where((F.col("node") != F.col("node_b")) & _may_link()).groupBy("node", "node_b").count()
    first = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), "node_b"))
    pairs = saved(often.withColumn("_first", first).where(F.col("_first") <= CENTRES)
                  .select(F.col("node").alias("node_a"), "node_b"), "centres")

    nodes = saved(members.join(rows.select("node").distinct(), "node").groupBy("node")
                  .agg(F.min(key).alias(key), F.first("classes").alias("classes")), "nodes")
    links = _links(pairs, nodes, documents, key)

    def labelled(found: DataFrame) -> DataFrame:
        return connected_components(found.select(F.col("node_a").alias("src"), F.col("node_b").alias("dst")))

    grouped = rows.select("shingle", "node", "size", "place").join(labelled(links), "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    # Of each shingle, the component with most nodes is only compared with the others, not with itself.
    most = grouped.groupBy("shingle", "label").count().groupBy("shingle") \
        .agg(F.max_by("label", "count").alias("main"), F.count("*").alias("_labels")).where(F.col("_labels") > 1)
    grouped = saved(grouped.join(most.select("shingle", "main"), "shingle"), "apart")
    discard(rows)
    columns = ["shingle", "node", "size", "place", "label", "main"]
    other = _side(grouped.where(F.col("label") != F.col("main")), "b", *columns)
    across = (_side(grouped, "a", *columns)
              .join(other, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("label_a") != F.col("label_b"))
                    & ((F.col("label_a") == F.col("main_a")) | (F.col("node_a") < F.col("node_b"))) & _may_link())
              .select(F.least("node_a", "node_b").alias("node_a"), F.greatest("node_a", "node_b").alias("node_b"))
              .distinct())
    links = links.unionByName(_links(across, nodes, documents, key))
    discard(grouped)
    discard(nodes)
    smallest = members.where(F.col("n_shingles") > 0).join(labelled(links), "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    smallest = saved(smallest.select("node", "label", key), "labels")
    component = smallest.groupBy("label").agg(F.min(key).alias("component_id"))
    of_node = smallest.select("node", "label").distinct().join(component, "label").select("node", "component_id")
    return members.join(of_node, "node", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))
