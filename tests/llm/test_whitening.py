import numpy as np
import pytest
from pyspark.sql import functions as F

from fxledger.llm.whitening import (
    eigenvalues_above,
    fit_whitening,
    fixed_point,
    identity_error,
    leading_eigenvectors,
    usable_vectors,
    whiten,
)

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def spectrum(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    matrix = turn * np.array(values, float) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    range(1, 65), np.geomspace(1, 1e-9, 40), [3.0] * 20 + [1.0] * 20, [0.0] * 12 + [5.0],
    [1 + 1e-9 * i for i in range(30)], [7.0], 100 + np.geomspace(1e-3, 50, 64)])
def test_eigenvectors_equal_a_full_decomposition(values):
    matrix, count = spectrum(values), min(len(values), 32)
    got, vectors = leading_eigenvectors(matrix, count)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert got == pytest.approx(want[:count], abs=1e-12 * want[0])
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12 * want[0]
    for point in (-1.0, 0.5, 2.2, 1e3):
        assert eigenvalues_above(matrix, point) == (want > point).sum()


def test_inertia_without_a_diagonal():
    matrix = np.array([[0.0, 2, 0], [2, 0, 1], [0, 1, 0]])
    assert eigenvalues_above(matrix, 0.1) == (np.linalg.eigvalsh(matrix) > 0.1).sum() == 1


def whitened(spark, rows):
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    points = vectors.select("vec_id", F.transform(fixed_point("embedding", 64),
                                                  lambda c: c + 1_000_000).alias("x"))
    fitted = fit_whitening(points, "x", 5)
    return fitted, points.select("vec_id", whiten("x", fitted).alias("w"))


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((400, 8)) * np.arange(1, 9)) @ spectrum(range(1, 9))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [
        (1000, None, None), (1001, [1.0] * 7 + [None], None), (1002, [float("nan")] * 8, None),
        (1003, [float("-inf")] + [0.0] * 7, None), (1004, [], None), (1005, [1.0], None),
        (1, data[1].tolist(), "again")]
    fitted, found = whitened(spark, rows)
    got = found.collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(400), 1]) and fitted.n == 401
    x = np.floor(64 * np.vstack([data, data[1]]).astype(np.float32).astype(float)) + 1e6
    assert fitted.sums == x.sum(axis=0).astype(int).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ (vectors / np.sqrt(values))[:, ::-1][:, :5]
    have = np.array([r.w for r in sorted(got, key=lambda r: r.vec_id)])
    want = want[np.argsort([*range(400), 1], kind="stable")]
    assert np.abs(np.abs(have) - np.abs(want)).max() < 1e-8
    assert identity_error(found.select("w"), fitted) < 1e-10


def test_few_or_equal_or_no_vectors(spark):
    for rows, n in (([], 0), ([(1, None, None)], 0), ([(1, [1.0, 2.0], "")], 1),
                    ([(i, [1.0, 2.0], "") for i in range(9)], 9)):
        fitted, found = whitened(spark, rows)
        assert fitted.n == n and [r.w for r in found.collect()] == [[]] * n
    fitted, found = whitened(spark, [(i, [float(i), 2.0, 3e38], "") for i in range(9)])
    assert len(fitted.eigenvalues) == 1 and len(found.first().w) == 1
