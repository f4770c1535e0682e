"""Whiten embeddings: uncorrelated components of unit variance.

The sums and products that the covariance needs are added up in Spark, one
pass each.  What reaches the driver is one matrix as wide as the vectors.
There a pivoted Cholesky factorisation turns the centred scatter into a
triangular factor, and one-sided Jacobi rotations make the factor's columns
orthogonal: their squared norms are the eigenvalues, their directions the
components.  Working on the factor keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.store import saved

STEPS = 256     # of a vector entry's unit
_MOST_LONG = float(2 ** 63)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(factor, order): factor @ factor.T is the positive semidefinite
    ``matrix`` with rows and columns in ``order``.  The factor has as many
    columns as the matrix has rank."""
    rest, order = matrix.astype(np.float64).copy(), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    smallest = len(matrix) * np.finfo(np.float64).eps * max(rest.diagonal().max(initial=0.0), 0.0)
    for k in range(len(matrix)):
        p = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[p, p] <= smallest:
            return factor[:, :k], order
        for side in (rest, rest.T, factor, order):
            side[[k, p]] = side[[p, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` times the rotations that make its columns orthogonal.

    Columns meet in the pairings of a round-robin tournament, so the pairs of
    one step are disjoint and turn together.
    """
    columns = factor.shape[1]
    even = columns + columns % 2
    turned = np.zeros((len(factor), even))
    turned[:, :columns] = factor
    for _ in range(most_sweeps if columns > 1 else 0):
        seats, worst = np.arange(even), 0.0
        for _ in range(even - 1):
            i, j = seats[:even // 2], seats[even // 2:][::-1]
            a, b = turned[:, i], turned[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * size
            worst = max(worst, float((np.abs(ab[turn]) / size[turn]).max(initial=0.0)))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            t = np.where(turn, np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.sqrt(1 + slope * slope)), 0.0)
            c = 1 / np.sqrt(1 + t * t)
            turned[:, i], turned[:, j] = c * a - c * t * b, c * t * a + c * b
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-14:
            break
    return turned[:, :columns]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(covariance)
    turned = orthogonal_columns(factor)
    size = np.sqrt((turned ** 2).sum(0))
    by_size = np.argsort(-size, kind="stable")
    components = np.empty_like(turned)
    components[order] = turned[:, by_size] / size[by_size]
    return size[by_size] ** 2, components


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, a matrix of as many columns as
    vectors have entries: each task adds up its own, Spark adds the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toPandas()["value"].to_numpy().reshape(-1, width)


def whiten(embeddings: DataFrame, components: int = 4, key: str = "vec_id", steps: int = STEPS) -> DataFrame:
    """The first principal components of every vector, scaled to unit variance.

    Entries are first rounded down to ``1 / steps``.  The components are
    fitted on every distinct rounded vector once, n of them.  One row per
    vector and component: the key, component (from 1, by falling variance), n,
    deviation (n * n times the squared distance from the mean, exact; null if
    it passes 64 bits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity, at most, in one entry).

    Left out are vectors that are null or empty or hold a null or a value that
    is not finite, and those of another length than most (of equally common
    lengths the longest counts).  Components without variance are left out, so
    a table with one distinct vector, or none, gives no rows.  Repeated rows
    and null keys stay; other columns do not matter.
    """
    value = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.col("v").isNotNull() & (F.size("v") > 0) \
        & ~F.exists("v", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = embeddings.select(F.col(key).alias("key"), value.alias("v")).where(usable)
    rows = saved(rows.select("key", F.transform("v", lambda v: F.floor(v * steps).cast("long")).alias("x")), "rounded")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 1
    rows = rows.where(F.size("x") == width)
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    key_type = embeddings.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, component int, n long, deviation long, whitened double, explained double"
    if n < 2:
        return embeddings.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    sums = _summed(distinct, width, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, width, scatter, "double") / n
    variance, directions = principal_components(covariance)
    found = min(components, len(variance))
    scaled = directions[:, :found] / np.sqrt(variance[:found])
    explained = variance[:found] / np.trace(covariance)

    def product(x: np.ndarray) -> np.ndarray:
        white = np.zeros((len(x), width))
        white[:, :found] = (x - mean) @ scaled
        return np.vstack([white.T[:found] @ white, white.sum(0)])

    products = _summed(distinct, width, product, "double")[:, :found] / n
    error = float(np.abs(products[:-1] - np.outer(products[-1], products[-1]) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            away = n * x - sums
            deviation = (away ** 2).sum(1)
            fits = (away.astype(np.float64) ** 2).sum(1) < _MOST_LONG * (1 - 1e-9)
            white = (x - mean) @ scaled
            row, component = np.divmod(np.arange(white.size), found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array((component + 1).astype(np.int32)),
                 pa.array(np.full(white.size, n)), pa.array(pd.arrays.IntegerArray(deviation, ~fits)).take(pa.array(row)),
                 pa.array(white.ravel()), pa.array(explained[component])],
                names=[key, "component", "n", "deviation", "whitened", "explained"])

    return rows.select("key", "x").mapInArrow(project, schema).withColumn("identity_error", F.lit(error))
