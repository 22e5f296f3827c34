"""Whitened vectors against NumPy's eigenvectors of the same integers."""

import math

import numpy as np
import pytest
from tests.support import data_dir

from salesflow.llm import whitening


def integers(vectors: list) -> dict[int, list[int]]:
    fine = {i: v for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    return {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in fine.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whitened_embeddings(spark, name):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir(name)}/embeddings.parquet").collect()]
    x = integers(vectors)
    matrix = np.array(list(x.values()), np.float64)
    got = whitening.whitened_embeddings(spark, data_dir(name)).toPandas()
    assert len(got) == 32 * len(x) and set(got.vec_id) == set(x)
    assert (got.n == len(x)).all() and (got.identity_error < 1e-9).all()
    sums = [sum(c) for c in zip(*x.values())]
    exact = {i: sum((len(x) * c - s) ** 2 for c, s in zip(v, sums)) for i, v in x.items()}
    assert dict(zip(got.vec_id, got.deviation)) == exact
    centred = matrix - matrix.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, axes = np.linalg.eigh(covariance)
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(x)].to_numpy()
    for k in range(32):
        mine = table[:, k]
        want = centred @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-6
        assert np.allclose(got.explained[got.component == k + 1], values[-1 - k] / values.sum(), rtol=1e-9)


def test_vectors_of_low_rank(spark):
    rows = [(k, [0.5 * k, 1.0 * k, 3.0]) for k in range(5)] + [(9, None), (10, [1.0, None, 2.0]), (11, [1.0, float("nan"), 2.0]), (12, [1.0]), (3, [1.5, 3.0, 3.0]), (13, [1e300, 0.0, 0.0])]
    schema = "vec_id bigint, embedding array<double>"
    table, model = whitening.whiten(spark.createDataFrame(rows, schema))
    got = table.collect()
    assert model.n == 6 and model.components.shape == (3, 1)
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 3, 3, 4] and {len(r.whitened) for r in got} == {1}
    assert whitening.identity_error(table) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance(spark, rows):
    table, model = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert all(r.whitened == [] and r.deviation == 0 for r in table.collect())
    assert model.components.shape[1] == 0 and whitening.identity_error(table) == 0


def test_factor_and_rotations():
    pick = np.random.default_rng(2)
    for rank in (1, 7, 40):
        half = pick.standard_normal((40, rank)) * 10.0 ** pick.integers(-3, 3, rank)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-9 * matrix.max())
        turned = whitening.rotated(factor)
        products = turned.T @ turned
        assert np.abs(products - np.diag(products.diagonal())).max() < 1e-9 * matrix.max()
        assert np.allclose(np.sort(products.diagonal())[-rank:], np.linalg.eigvalsh(matrix)[-rank:], atol=1e-9 * matrix.max())


def test_large_deviations_stay_exact(spark):
    rows = [(k, [float(k % 2) * 2.0**38, 1.0]) for k in range(4)]
    table, _ = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {int(r.deviation) for r in table.collect()} == {(2 * 2**44) ** 2}
