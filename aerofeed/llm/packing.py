"""Pack pieces of known length into as few sequences as possible.

Pieces are dealt by hash into shards of bounded size, and each shard is
packed by a grouping genetic algorithm: a solution's genes are whole
sequences.  Crossover injects well-filled sequences of one parent into the
other, removes the sequences that held the same pieces, and puts the
displaced pieces where they fit best, after swapping them for shorter ones
wherever that fills a sequence better.  Every shard evolves on several
islands, which are separate Spark tasks; after each epoch the best solutions
of an island also go to the next one.  A shard that reaches the lower bound
(total length over capacity, rounded up) stops evolving.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.store import saved

SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 40
PATIENCE = 6        # generations without fewer sequences that end an epoch
POPULATION = 4
ELITES = 2
INJECTED = 0.03     # of the donor's better filled sequences
BROKEN = 0.02       # of the other parent's sequences


def best_fit(lengths: np.ndarray, items: np.ndarray, home: np.ndarray, free: np.ndarray,
             capacity: int) -> np.ndarray:
    """Put ``items`` into the fullest sequences that still hold them.

    ``home`` gets each item's sequence; ``free`` has the room left in the
    sequences that exist.  Returns the room of old and new sequences.
    """
    room = sorted((int(f), s) for s, f in enumerate(free) if f)
    free = free.tolist()
    for i in items.tolist():
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, s = room.pop(at)
        else:
            left, s = capacity, len(free)
            free.append(capacity)
        home[i] = s
        free[s] = left - length
        if free[s]:
            insort(room, (free[s], s))
    return np.array(free, np.int64)


def dense(home: np.ndarray) -> np.ndarray:
    return np.unique(home, return_inverse=True)[1].reshape(-1)


def fitness(home: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer sequences first, then more uneven filling; lower is better."""
    fill = np.bincount(home, weights=lengths)
    return len(fill), -float((fill ** 2).sum())


def exchange(lengths: np.ndarray, displaced: np.ndarray, home: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Swap each displaced item, longest first, for a shorter one of the
    sequence that it then fills best.  Returns the items displaced in the end,
    which are shorter and fit into gaps more easily."""
    placed = np.flatnonzero(home >= 0)
    size, room = lengths[placed], free[home[placed]]
    out = displaced[np.argsort(-lengths[displaced], kind="stable")]
    for i, item in enumerate(out.tolist()):
        if not len(placed):
            break
        longer = lengths[item] - size
        left = np.where((longer > 0) & (longer <= room), room - longer, np.iinfo(np.int64).max)
        k = int(left.argmin())
        if left[k] < room[k]:
            out[i], placed[k] = placed[k], item
            home[item], home[out[i]] = home[out[i]], -1
            size[k] = lengths[item]
            free[home[item]] = left[k]
            room[home[placed] == home[item]] = left[k]
    return out


def crossover(donor: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int,
              chance: np.random.Generator) -> np.ndarray:
    """``other`` with some well-filled sequences of ``donor``; what these and a
    few badly filled ones displace is put back where it fits best."""
    fill = np.bincount(donor, weights=lengths)
    injected = ((fill >= np.median(fill)) & (chance.random(len(fill)) < INJECTED))[donor]
    gaps = capacity - np.bincount(other, weights=lengths)
    broken = np.zeros(len(gaps), bool)
    broken[other[injected]] = True
    broken[np.argsort(-gaps * chance.random(len(gaps)))[:max(2, int(BROKEN * len(gaps)))]] = True
    displaced = np.flatnonzero(broken[other] & ~injected)
    child = np.where(injected, len(gaps) + donor, other)
    child[displaced] = -1
    stay = child >= 0
    child[stay] = dense(child[stay])
    free = capacity - np.bincount(child[stay], weights=lengths[stay]).astype(np.int64)
    displaced = exchange(lengths, displaced, child, free)
    displaced = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(lengths, displaced, child, free, capacity)
    return dense(child)


def evolve(lengths: np.ndarray, settlers: list[np.ndarray], capacity: int, seed: int,
           generations: int = GENERATIONS) -> list[np.ndarray]:
    """The best solutions after some generations, best first."""
    chance = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = list(settlers)
    while len(people) < POPULATION:
        if people and len(np.unique(people[0])) == least:
            return people[:1]
        blur = chance.random(len(lengths)) * capacity * 0.1 * len(people)
        home = np.full(len(lengths), -1, np.int64)
        best_fit(lengths, np.argsort(-(lengths + blur), kind="stable"), home, np.zeros(0, np.int64), capacity)
        people.append(home)
    fewest, since = len(lengths) + 1, 0
    for _ in range(generations):
        people.sort(key=lambda p: fitness(p, lengths))
        sequences = len(np.unique(people[0]))
        fewest, since = (sequences, 0) if sequences < fewest else (fewest, since + 1)
        if fewest == least or since > PATIENCE:
            break
        a, b = chance.choice(len(people), 2, replace=False)
        child = crossover(people[a], people[b], lengths, capacity, chance)
        if len(people) < POPULATION or fitness(child, lengths) < fitness(people[-1], lengths):
            people = [*people[:POPULATION - 1], child]
    people.sort(key=lambda p: fitness(p, lengths))
    return people[:ELITES]


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES, islands: int = ISLANDS,
         epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in there.

    ``pieces`` has a column ``length`` of 1 to ``capacity``; other columns
    are carried along, and repeated rows are packed as often as they occur.
    A sequence's pieces follow one another without gaps.  Full-length pieces
    are sequences of their own.  An empty table gives an empty table.
    """
    columns = pieces.columns
    pieces = saved(pieces.withColumn("_key", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") >= capacity
    shards = max(1, round(pieces.where(~full).count() / shard_pieces))
    problems = saved(
        pieces.where(~full)
        .groupBy(F.pmod(F.xxhash64("_key"), F.lit(shards)).alias("_shard"))
        .agg(F.sort_array(F.collect_list(F.struct("_key", *columns))).alias("_items")), "shards")
    lengths = F.transform("_items", lambda x: x["length"]).alias("lengths")
    every_island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    state = problems.select("_shard", every_island, lengths, F.array().cast("array<array<int>>").alias("elites"))

    def epoch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                settlers = [np.array(x, np.int64) for x in row.elites]
                best = evolve(np.array(row.lengths, np.int64), settlers, capacity,
                              seed + 7919 * int(row[0]) + int(row.island))
                yield pd.DataFrame({"_shard": [row[0]], "island": [row.island],
                                    "elites": [[x.astype(np.int32) for x in best]]})

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, sizes, elites in frame.itertuples(index=False):
                sizes = np.array(sizes, np.int64)
                home = min((np.array(x, np.int64) for x in elites), key=lambda p: fitness(p, sizes))
                order = np.argsort(home, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                first = np.flatnonzero(np.diff(home[order], prepend=-1))
                offset = np.empty(len(home), np.int64)
                offset[order] = before - np.repeat(before[first], np.diff(first, append=len(home)))
                yield pd.DataFrame({"_shard": [shard], "_home": [home], "_offset": [offset]})

    for k in range(epochs):
        state = state.repartition(max(1, shards * islands), "_shard", "island") if k == 0 else state
        evolved = state.mapInPandas(epoch, "_shard long, island int, elites array<array<int>>")
        if k < epochs - 1:
            moved = F.explode(F.array_distinct(F.array(F.col("island"), (F.col("island") + 1) % islands)))
            arrived = (evolved.select("_shard", moved.alias("island"), "elites")
                       .groupBy("_shard", "island").agg(F.flatten(F.collect_list("elites")).alias("elites")))
            state = problems.select("_shard", lengths).join(arrived, "_shard") \
                .select("_shard", "island", "lengths", "elites")
    best = evolved.groupBy("_shard").agg(F.flatten(F.collect_list("elites")).alias("elites"))
    placed = (problems.select("_shard", lengths).join(best, "_shard").select("_shard", "lengths", "elites")
              .mapInPandas(places, "_shard long, _home array<long>, _offset array<long>"))
    packed = (problems.join(placed, "_shard")
              .select("_shard", F.explode(F.arrays_zip("_items", "_home", "_offset")).alias("x"))
              .select(*[F.col(f"x._items.{c}").alias(c) for c in columns],
                      (F.col("_shard") * F.lit(1 << 32) + F.col("x._home")).alias("sequence_id"),
                      F.col("x._offset").alias("offset")))
    alone = pieces.where(full).select(*columns, (-1 - F.col("_key")).alias("sequence_id"),
                                      F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)
