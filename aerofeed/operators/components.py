"""Connected components of an id graph, by contracting it round after round.

In each round every node picks, among itself and its neighbours, the one
that comes first in an order drawn anew for the round, and the graph of the
picked nodes takes the place of the graph.  On average a constant share of
the nodes goes in each round whatever the graph's shape, so a long chain
takes a number of rounds that grows with the logarithm of its length.  A hub
with very many neighbours is reduced on the map side, never held as a group.
Each round is written to the shared checkpoint folder and read back, which
gives the next round short lineage and true table sizes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.runtime import written

log = logging.getLogger("aerofeed.components")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node that has an edge to another one; label is
    the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; edges
    with a null end and edges from a node to itself are left out.
    """
    graph = written(edges.where(F.col("src") != F.col("dst")).select("src", "dst"), "edges")
    rounds: list[DataFrame] = []
    while graph.head(1):
        ends = graph.select("src", "dst").unionByName(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        order = F.struct(F.xxhash64(F.lit(len(rounds)), "dst"), F.col("dst"))
        own = F.struct(F.xxhash64(F.lit(len(rounds)), "src"), F.col("src").alias("dst"))
        picked = ends.groupBy("src").agg(F.min(order).alias("first")) \
            .select(F.col("src").alias("node"), F.least("first", own)["dst"].alias("label"))
        picked = written(picked, "picked")
        rounds.append(picked)
        for end in ("src", "dst"):
            graph = graph.join(picked.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        graph = written(graph.where(F.col("src") != F.col("dst"))
                         .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(),
                         "edges")
        log.info("components round %d done", len(rounds))
    if not rounds:
        return graph.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    # Follow the picks from the last round, which has the fewest nodes, back to the first.
    labels = rounds.pop()
    while rounds:
        last = labels.select(F.col("node").alias("label"), F.col("label").alias("_root"))
        labels = rounds.pop().join(last, "label", "left").select("node", F.coalesce("_root", "label").alias("label"))
        labels = written(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("_least"))
    return labels.join(smallest, "label").select("node", F.col("_least").alias("label"))
