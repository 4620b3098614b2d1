"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Entries are rounded down to a fixed-point grid, so that sums are exact whatever the order of
the rows. The components come from the distinct vectors only: a vector stored many times does
not pull them towards itself. Executors add up the centred scatter; the driver holds one
square matrix of the vectors' length and factorises it: a pivoted Cholesky factor, whose
columns one-sided Jacobi rotations then make orthogonal.

Rows whose vector is null, or holds a null or non-finite entry, are left out. Vectors shorter
than the longest are filled up with zeros after the distinct ones are found. Repeated rows stay, each with its own result.
Directions without variance give no component, so an empty table, or one distinct vector,
gives no rows. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.session import run_scoped_path

#: Share of the total variance below which a direction counts as having none.
NEGLIGIBLE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors give: their number, their sums per dimension, and the components."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame, column: str, grid: int) -> DataFrame:
    """The rows with a complete vector, and in ``x`` its entries in steps of 1/``grid``, rounded down."""
    entries = F.col(column).cast("array<double>")
    # Zero times a finite number is zero; times anything else, or null, it is not.
    complete = F.forall(entries, lambda entry: F.coalesce(entry * 0.0 == 0.0, F.lit(False)))
    return vectors.where(F.coalesce(complete, F.lit(False))).withColumn("x", F.transform(entries, lambda entry: F.floor(entry * grid)))


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors of a batch as rows, filled up with zeros to the longest or to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, np.zeros(0, np.int64)
    for batch in batches:
        rows = _matrix(batch.column("x"), len(sums))
        n, sums = n + len(rows), np.pad(sums, (0, rows.shape[1] - len(sums))) + rows.sum(axis=0)
    yield pa.RecordBatch.from_pydict({"place": np.arange(-1, len(sums)), "total": np.concatenate([[n], sums])})


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean: the whole numbers are subtracted before anything is rounded."""
    return (n * rows - sums) / n


def covariance(distinct: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors in ``x``, each centred before it is multiplied."""
    width = len(sums)
    upper = np.triu_indices(width)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(_matrix(batch.column("x"), width), n, sums)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(upper[0])), "total": total[upper]})

    found = distinct.select("x").mapInArrow(scatter, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    values = found.toPandas().sort_values("place")["total"].to_numpy()
    result = np.zeros((width, width))
    result[upper] = values / n
    return result + np.triu(result, 1).T


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = NEGLIGIBLE) -> np.ndarray:
    """L with L L' = ``matrix``, one column per pivot; rows are in the order of the matrix.

    The largest remaining diagonal entry is eliminated next, until none exceeds ``tolerance`` times the trace.
    """
    left, least = np.diagonal(matrix).copy(), tolerance * np.trace(matrix)
    factor = np.zeros_like(matrix)
    for step in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :step]
        column = (matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0  # rows already eliminated
        factor[:, step] = column
        left -= column**2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal (one-sided Jacobi).

    Each round of a sweep rotates pairs that share no column, all at once.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(order) - 1):
            first, second = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, first], columns[:, second]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            turn = np.abs(ab) > tolerance * scale
            largest = max(largest, np.max(np.abs(ab[turn]) / scale[turn], initial=0.0))
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, first], columns[:, second] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if largest <= 1e-14:
            break
    return columns[:, : factor.shape[1]]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` components of the distinct vectors in ``x``; None where nothing varies."""
    spark = vectors.sparkSession
    path = run_scoped_path(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.schema("x array<long>").parquet(path)
    found = distinct.mapInArrow(_add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    n, *sums = found.toPandas().sort_values("place")["total"].tolist() or [0]
    if n == 0 or not sums:
        return None
    sums = np.array(sums, np.int64)
    matrix = covariance(distinct, n, sums)
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    variances = (columns**2).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:components]
    first = first[variances[first] > 0]
    if not len(first):
        return None
    variances, directions = variances[first], columns[:, first] / np.sqrt(variances[first])
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ matrix @ scaled - np.eye(len(first))).max()
    return Whitening(n, sums, directions, variances, variances / np.trace(matrix), float(error))


def squared_deviation(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Per vector, the sum over its dimensions of (n x - sum)², exact at any size."""
    apart = n * rows - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) < 2**62:
        return (apart * apart).sum(axis=1).tolist()
    return (apart.astype(object) ** 2).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding", components: int = 4, grid: int = 256) -> DataFrame:
    """One row per complete vector and component, numbered from 1.

    ``id``, ``component``, ``n`` (distinct vectors), ``deviation`` (exact, see :func:`squared_deviation`),
    ``whitened`` (the centred vector along the component, in standard deviations), ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity).
    """
    rows = on_grid(embeddings.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")), "vector", grid).select("id", "x")
    found = fit(rows, components)
    kind = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if found is None:
        return embeddings.sparkSession.createDataFrame([], kind)
    count = len(found.variances)
    scaled = found.components / np.sqrt(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("x"), len(found.sums))
            every = np.repeat(np.arange(len(vectors)), count)
            deviation = pa.array(squared_deviation(vectors, found.n, found.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(every)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
                pa.array(np.full(len(every), found.n)),
                deviation.take(pa.array(every)),
                pa.array((centred(vectors, found.n, found.sums) @ scaled).ravel()),
                pa.array(np.tile(found.explained, len(vectors))),
                pa.array(np.full(len(every), found.identity_error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, kind)
