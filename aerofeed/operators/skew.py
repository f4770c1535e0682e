"""Joins in which a few keys hold very many rows.

An equality join sends all rows of a key to one task.  Here the keys that
have too many rows on either side are found first, from their counts, and
only their rows are dealt into shares: every share of one side meets every
share of the other in a task of its own, so each pair of rows still meets
exactly once and no task holds more than about ``share_rows`` rows of a key
from each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.runtime import written

SHARE_ROWS = 20_000
ROWS = "_rows"


def key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, _rows): how many rows every key has."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))


def heavy_keys(left_sizes: DataFrame, right_sizes: DataFrame, keys: Sequence[str],
               share_rows: int = SHARE_ROWS) -> DataFrame:
    """(keys, _left, _right): the keys with more than ``share_rows`` rows on a
    side, and into how many shares each side is dealt.

    At most one key for every ``share_rows`` rows of input gets here, and the
    result is stored, so Spark knows its size when it plans the join.
    """
    sides = left_sizes.select(*keys, F.col(ROWS).alias("_left"), F.lit(0).alias("_right")) \
        .unionByName(right_sizes.select(*keys, F.lit(0).alias("_left"), F.col(ROWS).alias("_right")))
    totals = sides.groupBy(*keys).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    shares = [F.greatest(F.ceil(F.col(side) / share_rows), F.lit(1)).cast("int").alias(side) for side in ("_left", "_right")]
    return written(totals.where(F.greatest("_left", "_right") > share_rows).select(*keys, *shares), "heavy-keys")


def _dealt(side: DataFrame, keys: Sequence[str], heavy: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in one share of its own side, once for every share of the other."""
    shares = lambda name: F.coalesce(F.col(name), F.lit(1))
    return side.join(heavy, list(keys), "left").select(
        *side.columns, F.pmod(F.xxhash64(*side.columns), shares(own)).cast("int").alias(f"{own}_share"),
        F.explode(F.sequence(F.lit(0), shares(other) - 1)).alias(f"{other}_share"))


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], heavy: DataFrame) -> DataFrame:
    """The inner join of both sides on ``keys``, with the rows of ``heavy``
    keys spread over tasks.

    A row's share follows from a hash of its columns, so a task that runs
    again after a lost executor deals alike; rows that are equal in all
    columns stay together.  Without heavy keys this is the plain join.
    """
    if not heavy.head(1):
        return left.join(right, list(keys))
    return _dealt(left, keys, heavy, "_left", "_right") \
        .join(_dealt(right, keys, heavy, "_right", "_left"), [*keys, "_left_share", "_right_share"]) \
        .drop("_left_share", "_right_share")
