import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.nearest import TABLES, Hashing, nearest, rotate

VECTORS = "vec_id long, embedding array<float>, rank int, score string"


def table(spark, ids, vectors):
    return spark.createDataFrame([(i, v, None, None) for i, v in zip(ids, vectors)], VECTORS)


def brute_force(ids, matrix, queries, k):
    scores = matrix.astype(np.float64) @ matrix.astype(np.float64).T
    at = {i: n for n, i in enumerate(ids)}
    for q in queries:
        others = sorted((i for i in ids if i != q), key=lambda i: (-scores[at[q], at[i]], i))
        yield from ((q, n + 1, i, pytest.approx(scores[at[q], at[i]])) for n, i in enumerate(others[:k]))


def test_small_tables_are_searched_whole(spark):
    """Repeated vectors, ties, other lengths and unusable rows."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(60, 10)).astype(np.float32)
    matrix[30:55] = matrix[0]
    matrix[57] *= 100
    matrix[58] /= 1000
    ids = list(range(10, 70))
    odd = [None, [], [0.0] * 10, [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] * 10, [1.0, 2.0]]
    rows = table(spark, ids + ids[:3] + [None, *range(100, 140, 5)[:7]], [*matrix.tolist(), *matrix[:3].tolist(), matrix[0].tolist(), *odd])
    got = nearest(rows, F.col("vec_id") % 5 == 0, k=4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == list(brute_force(ids, matrix, range(10, 70, 5), 4))


def test_recall_on_a_larger_table(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(8000, 32)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert Hashing(32, 8000).probes < Hashing(32, 8000).cells
    rows = table(spark, range(8000), matrix.tolist())
    got = {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 100 == 0).collect()}
    expected = {row[:3:2] for row in brute_force(range(8000), matrix, range(0, 8000, 100), 20)}
    assert len(got & expected) >= 0.9 * len(expected)


def test_finer_cells_for_large_collections():
    small, large = Hashing(64, 50_000), Hashing(64, 50_000_000)
    assert (small.cells, small.probes) == (128, 12)
    assert large.cells > 10_000
    assert large.probes / large.cells < 0.5 * small.probes / small.cells
    vectors = np.random.default_rng(1).normal(size=(3, 64))
    assert large.closeness(vectors, 0).shape == (3, large.cells)


def test_recall_with_a_second_rotation():
    """Cells made for two million vectors, which a test can't search, still find the nearest of a few."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 64))
    vectors = centres[rng.integers(0, 300, 12_000)] + 0.6 * rng.normal(size=(12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashing = Hashing(64, 2_000_000)
    assert hashing.second_axes
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -1)
    best = np.argsort(-scores, axis=1)[:, :20]
    found = np.zeros(best.shape, bool)
    for table in range(TABLES):
        closeness = hashing.closeness(vectors, table)
        probed = np.argsort(-closeness[:200], axis=1)[:, : hashing.probes]
        found |= (closeness.argmax(axis=1)[best][:, :, None] == probed[:, None, :]).any(axis=2)
    assert found.mean() >= 0.9


def test_rotation_keeps_inner_products():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5, 16))
    turned = rotate(vectors, rng.choice([-1.0, 1.0], (3, 16)))
    assert np.allclose(turned @ turned.T, vectors @ vectors.T)


def test_no_vectors(spark):
    assert nearest(table(spark, [], []), F.lit(True)).collect() == []
    assert nearest(table(spark, [1], [[1.0]]), F.lit(True)).collect() == []
