"""Near-duplicate embeddings: all pairs above a cosine, by cover trees.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart, so
balls of vectors whose centres are further apart than that plus both radii
hold no pair.  The top level of the search deals the vectors of each label
into blocks around a few pivots and drops pairs of blocks by this bound.
Each remaining pair of blocks is one unit of work for Spark: both get a
cover tree, whose levels halve the radius, and the two trees are descended
together with the same bound.  Blocks have a bounded size; a crowded ball
is dealt into several.

Equal vectors of a label are one node with a count.  A unit of work reports
the number of links of each node and a star for each group that it connects,
not the links themselves, whose number grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.store import saved
from aerofeed.operators.components import connected_components

BLOCK = 1024
PIVOTS = 8
LEAF = 64


@dataclass
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, reach: float = 1.0) -> Ball:
    """Balls within balls: children lie within ``reach`` of their centres, and
    those within half of it.  Vectors that this does not bring together stay
    a leaf."""
    own = vectors[rows]
    ball = Ball(rows, own[0], float(np.sqrt(((own - own[0]) ** 2).sum(1).max())))
    if len(rows) <= LEAF or reach < 0.05:
        return ball
    left, parts = np.arange(len(rows)), []
    while len(left):
        if len(parts) * 4 > len(rows):
            return ball
        near = ((own[left] - own[left[0]]) ** 2).sum(1) <= reach * reach
        parts.append(left[near])
        left = left[~near]
    ball.children = [cover_tree(vectors, rows[part], reach / 2) for part in parts]
    return ball


def close_pairs(a: Ball, b: Ball, vectors_a: np.ndarray, vectors_b: np.ndarray,
                cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of both sides whose cosine is at least ``cosine``."""
    distance = np.sqrt(2 - 2 * cosine) + 1e-9
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + distance:
            continue
        if not a.children and not b.children:
            i, j = np.nonzero(vectors_a[a.rows] @ vectors_b[b.rows].T >= cosine)
            yield a.rows[i], b.rows[j]
        elif a.children and (a.radius >= b.radius or not b.children):
            todo += [(child, b) for child in a.children]
        else:
            todo += [(a, child) for child in b.children]


def stars(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the smallest one that the links (i, j) connect it to."""
    label = np.arange(nodes)
    while True:
        lowest = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, lowest)
        np.minimum.at(new, j, lowest)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _blocks(vectors: DataFrame, block: int, pivots: int) -> DataFrame:
    """(label, block, ids, copies, vectors, centre, radius): unit vectors as doubles."""
    chosen = np.array([r.unit for r in vectors.orderBy(F.xxhash64("unit"), "id").limit(pivots).select("unit").collect()],
                      object)

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best, cell = np.full(len(frame), -2.0), np.zeros(len(frame), np.int32)
            size = frame["unit"].map(len).to_numpy()
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                own = np.stack(frame["unit"].iloc[rows])
                for k, pivot in enumerate(chosen):
                    if len(pivot) == width:
                        score = own @ np.array(pivot, np.float64)
                        better = score > best[rows]
                        best[rows[better]], cell[rows[better]] = score[better], k
            yield frame.assign(cell=cell)

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(frame["unit"])
        centre = own.mean(0)
        return pd.DataFrame({
            "label": frame["label"].iloc[:1], "width": [own.shape[1]], "block": [f"{frame['cell'].iloc[0]}.{frame['part'].iloc[0]}"],
            "ids": [frame["id"].to_numpy()], "copies": [frame["copies"].to_numpy()], "vectors": [own.tobytes()],
            "centre": [centre], "radius": [np.sqrt(((own - centre) ** 2).sum(1).max())]})

    kind = vectors.schema["label"].dataType.simpleString()
    dealt = saved(vectors.mapInPandas(nearest, f"id long, label {kind}, copies long, unit array<double>, cell int")
                  .withColumn("width", F.size("unit")), "cells")
    parts = saved(dealt.groupBy("label", "width", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts")), "parts")
    dealt = dealt.join(parts, ["label", "width", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    # Shuffled by block: Spark would leave the rows where the join by cell put them, a whole cell in one task.
    key = ["label", "width", "cell", "part"]
    return saved(dealt.repartition(*key).groupBy(*key).applyInPandas(
        packed, f"label {kind}, width int, block string, ids array<long>, copies array<long>, vectors binary, "
                "centre array<double>, radius double"), "vector-blocks")


def _found(blocks: DataFrame, cosine: float) -> DataFrame:
    """(id, links, other): links of each node in each pair of blocks, and a
    node that they connect it to."""
    key = ["label", "width", "block"]

    def side(suffix: str, *columns: str) -> DataFrame:
        return blocks.select("label", "width", *[F.col(c).alias(c + suffix) for c in ("block", *columns)])

    square = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    bound = F.col("radius_a") + F.col("radius_b") + float(np.sqrt(2 - 2 * cosine)) + 1e-9
    pairs = saved(side("_a", "centre", "radius").join(side("_b", "centre", "radius"), ["label", "width"])
                  .where((F.col("block_a") <= F.col("block_b")) & (F.sqrt(square) <= bound))
                  .select("label", "width", "block_a", "block_b"), "block-pairs")
    wide = ("ids", "copies", "vectors")
    work = pairs.join(side("_a", *wide), [*key[:2], "block_a"]).join(side("_b", *wide), [*key[:2], "block_b"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                same = row.block_a == row.block_b
                a, b = (np.frombuffer(x, np.float64).reshape(-1, row.width) for x in (row.vectors_a, row.vectors_b))
                tree = cover_tree(a, np.arange(len(a)))
                found = list(close_pairs(tree, tree if same else cover_tree(b, np.arange(len(b))), a, b, cosine))
                i, j = (np.concatenate([np.zeros(0, np.int64), *[f[k] for f in found]]) for k in (0, 1))
                if same:
                    i, j = i[i != j], j[i != j]      # both (i, j) and (j, i) are there
                    links = np.bincount(i, row.copies_b[j], len(a))
                    ids, star = row.ids_a, stars(i, j, len(a))
                else:
                    links = np.concatenate([np.bincount(i, row.copies_b[j], len(a)), np.bincount(j, row.copies_a[i], len(b))])
                    ids, star = np.concatenate([row.ids_a, row.ids_b]), stars(i, j + len(a), len(a) + len(b))
                linked = links > 0
                yield pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "other": ids[star[linked]]})

    return work.repartition(*key[:2], "block_a", "block_b").mapInPandas(run, "id long, links long, other long")


def similar_vectors(embeddings: DataFrame, cosine: float, key: str = "vec_id", block: int = BLOCK,
                    pivots: int = PIVOTS) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  A vector that is null, zero, or holds
    a null or a value that is not finite, and one without a label, links with
    nothing.  ``component_id`` is the smallest key reachable by links, and
    ``kept`` marks the row that has it.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda s, x: s + x * x))
    usable = (F.col("label").isNotNull() & F.col("_v").isNotNull() & (F.size("_v") > 0)
              & ~F.exists("_v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = embeddings.select(F.col(key).alias("id"), "label", value.alias("_v"))
    rows = rows.where(usable).withColumn("_norm", norm).where((F.col("_norm") > 0) & F.col("id").isNotNull())
    rows = saved(rows.select("id", "label", F.transform("_v", lambda x: x / F.col("_norm")).alias("unit")), "units")
    nodes = saved(rows.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                  .select("id", "label", "copies", "unit"), "nodes")
    found = saved(_found(_blocks(nodes, block, pivots), cosine), "links")
    labels = connected_components(found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    node = (nodes.select("id", "label", "copies", "unit").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(labels.select(F.col("node").alias("id"), F.col("label").alias("root")), "id", "left")
            .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("root", "id").alias("component_id")))
    linked = rows.join(node, ["label", "unit"]).select(F.col("id").alias(key), "n_links", "component_id").dropDuplicates([key])
    component = F.coalesce("component_id", F.col(key))
    return embeddings.select(key).join(linked, key, "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col(key) == component).alias("kept"))
