"""Insert-once loading: keep the first coded version of each new airport id.

``first_versions`` picks, per id, the coded item earliest in arrival order;
``new_rows`` drops ids the target already holds with a null-safe anti-join
(a null id matches a stored null id, so replaying a batch adds nothing);
``insert_if_absent`` does both against a ``Target`` and appends.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerofeed.operators.dedup import earliest_per_key
from aerofeed.schemas import AIRPORT_COLUMNS, ARRIVAL_ORDER, KEY_COLUMN
from aerofeed.runtime import written
from aerofeed.sources.table import Target, stored_ids, table_append, table_scan

log = logging.getLogger("aerofeed.load")


def first_versions(coded: DataFrame, keys: Sequence[str] = (KEY_COLUMN,),
                   order: Sequence[str] = ARRIVAL_ORDER,
                   columns: Sequence[str] = AIRPORT_COLUMNS,
                   count_as: str | None = None) -> DataFrame:
    """The earliest row of every key (null keys form one group).

    With ``count_as``, a column of that name holds how many rows the key had.
    """
    rest = [c for c in columns if c not in keys]
    if count_as is None:
        return earliest_per_key(coded, keys, order, columns=rest).select(*columns)
    order_cols = [F.col(o) for o in order]
    agg = coded.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_row"),
        F.count(F.lit(1)).alias(count_as))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest], count_as) \
        .select(*columns, count_as)


def stored_keys(existing: DataFrame, keys: Sequence[str] = (KEY_COLUMN,)) -> DataFrame:
    """Distinct stored keys without nulls.

    The distinct is aggregated on the map side, so an id stored many times
    is shuffled once per map task, and its output is partitioned by the key
    itself: the anti-join reuses that partitioning, and a table bucketed by
    the key needs no shuffle at all.
    """
    return existing.select(*keys).dropna().distinct()


def new_rows(incoming: DataFrame, existing: DataFrame,
             keys: Sequence[str] = (KEY_COLUMN,)) -> DataFrame:
    """Incoming rows whose key the existing table does not hold (null = null).

    One equality anti-join against the distinct stored keys, so the incoming
    rows are computed once and, if already grouped by the key, not shuffled
    again.  A null key never matches there; whether the table holds one is a
    single value, asked on the side.  With several keys, the join itself
    compares nulls.  No broadcast is forced, because the stored side grows
    without bound.
    """
    if len(keys) > 1:
        stored = existing.select(*[F.col(k).alias(f"_stored_{k}") for k in keys]).distinct()
        same = [incoming[k].eqNullSafe(stored[f"_stored_{k}"]) for k in keys]
        return incoming.join(stored, same, "left_anti")
    key = keys[0]
    has_null = existing.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n")).scalar() > 0
    return incoming.join(stored_keys(existing, keys), key, "left_anti") \
        .select(*incoming.columns).where(F.col(key).isNotNull() | ~has_null)


def batch_metrics(coded: DataFrame, existing: DataFrame,
                  keys: Sequence[str] = (KEY_COLUMN,),
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The four load counts of a batch as one row, without writing anything:
    n_received (coded rows), n_unique (distinct keys, null as one),
    n_existing (stored rows) and n_new (rows the load would insert)."""
    first = first_versions(coded, keys, order)
    received = coded.agg(F.count(F.lit(1)).alias("n_received"))
    unique = first.agg(F.count(F.lit(1)).alias("n_unique"))
    stored = existing.agg(F.count(F.lit(1)).alias("n_existing"))
    fresh = new_rows(first, existing, keys).agg(F.count(F.lit(1)).alias("n_new"))
    return received.select(
        "n_received", unique.select("n_unique").scalar().alias("n_unique"),
        stored.select("n_existing").scalar().alias("n_existing"),
        fresh.select("n_new").scalar().alias("n_new"))


@dataclass
class BatchMetrics:
    """Row counts at each load step of one batch."""

    n_received: int
    n_unique: int
    n_existing: int
    n_new: int


def _observed(obs: Observation, name: str) -> int:
    """An observed count; 0 when the optimiser removed the observed node
    because its input was empty (for example a missing target)."""
    try:
        value = obs.get.get(name)
    except Exception:
        return 0
    return int(value or 0)


def insert_if_absent(coded: DataFrame, target: Target, keys: Sequence[str] = (KEY_COLUMN,),
                     order: Sequence[str] = ARRIVAL_ORDER, batch_id: int | None = None) -> BatchMetrics:
    """Append the first version of every id the target lacks.

    ``coded`` holds flat airport rows with their arrival order.  The items
    are read once, by the append; its counts are observed on the way.
    Reading the target fails the batch unless the target does not exist yet;
    write errors fail it too.  Of a target with shares, only those of the
    batch's ids are read, and ``n_existing`` counts their rows.
    """
    obs = {name: Observation(name) for name in ("first", "inserted")}
    first = first_versions(coded, keys, order, count_as="_n").observe(
        obs["first"], F.count(F.lit(1)).alias("rows"), F.sum("_n").alias("received"))
    if target.shares:
        # Stored once, because the shares are looked up before the rows are compared.
        first = written(first, "first-versions")
        existing = stored_ids(coded.sparkSession, target, first, *keys)
    else:
        existing = table_scan(coded.sparkSession, target, columns=list(keys))
    n_existing = existing.count()
    fresh = new_rows(first, existing, keys).drop("_n").observe(obs["inserted"], F.count(F.lit(1)).alias("rows"))
    table_append(fresh, target)
    metrics = BatchMetrics(_observed(obs["first"], "received"), _observed(obs["first"], "rows"),
                           n_existing, _observed(obs["inserted"], "rows"))
    log.info("batch %s: received=%d unique=%d existing=%d new=%d", batch_id,
             metrics.n_received, metrics.n_unique, metrics.n_existing, metrics.n_new)
    return metrics
