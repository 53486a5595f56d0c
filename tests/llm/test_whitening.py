import math

import numpy as np
import pytest

from quarry.llm import spectrum, whitening
from quarry.llm.queries import whitened_embeddings


def exact_polynomial(matrix):
    """Faddeev-LeVerrier in integers, lowest power first."""
    size = len(matrix)
    a, m, found = np.array(matrix, dtype=object), np.zeros((size, size), dtype=object), [1]
    for k in range(1, size + 1):
        m = a.dot(m) + found[-1] * np.eye(size, dtype=int).astype(object)
        found.append(-a.dot(m).trace() // k)
    return found[::-1]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 12])
def test_polynomial_equals_direct_computation(size):
    draw = np.random.default_rng(size)
    rows = draw.integers(-10**6, 10**6, (size + 3, size))
    rows[:, size // 2] = 5 if size > 2 else rows[:, size // 2]
    scatter = [[int(x) for x in row] for row in rows.astype(object).T.dot(rows.astype(object))]
    primes = spectrum.primes_for(size, sum(scatter[i][i] for i in range(size)))
    found = spectrum.combine(zip(primes, spectrum.polynomials_modulo(scatter, primes).tolist()))
    assert found == exact_polynomial(scatter)


def test_repeated_and_zero_roots():
    matrix = [[2, 0, 0, 0], [0, 5, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]]
    roots = spectrum.largest_roots(exact_polynomial(matrix), 8)
    assert [root / 2**spectrum.ROOT_BITS for root in roots] == [5, 5, 2]
    vectors = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(vectors @ np.array(matrix), np.array([5, 5, 2])[:, None] * vectors, atol=1e-15)


def test_products_of_large_entries_are_exact():
    rows = np.random.default_rng(1).integers(-2**50, 2**50, (9, 3))
    assert (whitening.products(rows) == rows.astype(object).T.dot(rows.astype(object))).all()


def test_query_equals_dense_computation(spark, tmp_path):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(60, 10)) * np.arange(1, 11)).astype(np.float32)
    odd = [(100, None), (101, [1.0] * 9 + [None]), (102, [float("nan")] * 10), (103, [float("inf")] * 10), (104, []), (105, [1.0])]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, str(tmp_path)).collect()}
    assert len(got) == 60 * 8
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(8):
        want = (x - x.mean(axis=0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        found = np.array([got[i, k + 1].whitened for i in range(60)])
        assert np.allclose(found * np.sign(found[0] * want[0]), want, atol=1e-9)
        assert got[0, k + 1].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    for i in range(60):
        assert got[i, 1].deviation == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
    assert {r.n for r in got.values()} == {60} and max(r.identity_error for r in got.values()) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0]), (1, [1.0]), (2, None)]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
