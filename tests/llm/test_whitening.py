"""Whitened embeddings agree with a dense eigendecomposition, and odd vectors have defined results."""

import math

import numpy as np
import pytest

from demandlake.llm import queries
from demandlake.llm.whitening import orthogonal_columns, pivoted_cholesky, squared_deviation, whiten


def by_hand(vectors, components):
    """n, deviations, whitened vectors and shares of variance, from numpy's own solver."""
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ directions / np.sqrt(values), values / np.trace(np.cov(distinct.T, bias=True))


def test_against_dense_solver(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 7)) * [5, 3, 2, 1, 1, 0.5, 0.1]).tolist()
    vectors += [vectors[0]] * 150  # a third of all rows is one vector
    frame = spark.createDataFrame([(i, v, "other", "other") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string, id string")
    rows = whiten(frame.repartition(5)).collect()
    n, deviation, whitened, explained = by_hand(np.float32(vectors), 4)
    assert len(rows) == 4 * len(vectors)
    signs = {}
    for row in rows:
        k = row.component - 1
        wanted = whitened[row.id, k]
        sign = signs.setdefault(k, math.copysign(1, wanted * row.whitened))
        assert row.whitened == pytest.approx(sign * wanted, abs=1e-9)
        assert (row.n, int(row.deviation)) == (n, deviation[row.id])
        assert row.explained == pytest.approx(explained[k], rel=1e-9)
        assert row.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [1.0, None, 0.0], [nan, 0.0, 0.0], [0.0, -inf, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0], [], [-0.0, 2.0, 0.0], [-0.0, 2.0, 0.0]]
    frame = spark.createDataFrame([(None if i == 4 else i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = whiten(frame).collect()
    assert {r.id for r in rows} == {None, 5, 6, 7, 8}
    assert {r.component for r in rows} == {1, 2}  # the distinct vectors vary in two directions
    assert {r.n for r in rows} == {4}  # the empty vector and the two zeros are told apart
    same = [[r.whitened for r in sorted(rows, key=lambda r: r.component) if r.id == i] for i in (5, 6)]
    assert same[0] == same[1]  # missing entries count as zeros


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, vectors):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whiten(frame).collect() == []


def test_factor_and_rotations():
    random = np.random.default_rng(5)
    for width, rank in ((1, 1), (6, 3), (9, 9)):
        part = random.normal(size=(width, rank))
        matrix = part @ part.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (width, rank)
        assert np.allclose(factor @ factor.T, matrix)
        columns = orthogonal_columns(factor)
        assert np.allclose(columns @ columns.T, matrix)
        products = columns.T @ columns
        assert np.allclose(products, np.diag(np.diagonal(products)))
        assert np.allclose(np.sort(np.diagonal(products)), np.linalg.eigvalsh(matrix)[-rank:])


def test_deviations_beyond_long():
    rows, sums, n = np.array([[10**4, -5], [3, 4]]), np.array([10**13, 7]), 10**10
    assert squared_deviation(rows, n, sums) == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows]


def test_query_on_stored_embeddings(spark, small_root):
    rows = queries.whitened_embeddings(spark, small_root)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(rows.dtypes)["deviation"] == "bigint"
    stored = spark.read.parquet(f"{small_root}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in stored.collect()}
    n, deviation, _, explained = by_hand(list(vectors.values()), 4)
    wanted = {(i, k + 1, n, int(d)) for i, d in zip(vectors, deviation) for k in range(4)}
    found = rows.collect()
    assert {(r.vec_id, r.component, r.n, r.deviation) for r in found} == wanted and len(found) == len(wanted)
    assert max(abs(r.explained / explained[r.component - 1] - 1) for r in found) < 1e-9
