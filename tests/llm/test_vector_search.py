"""Vector searches against brute force on small tables with odd rows."""

import numpy as np
import pytest

from airlens.llm import exact_search, multi_index, vectors

ODD = [(10_000, None), (10_020, []), (10_040, [None] * 8), (10_060, [float("nan")] * 8),
       (10_080, [float("inf")] * 8), (10_100, [1.0, 2.0]), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def points():
    """Clustered vectors, a tenth of them equal."""
    rng = np.random.default_rng(2)
    found = rng.normal(size=(12, 8))[rng.integers(0, 12, 1_500)] + rng.normal(size=(1_500, 8)) / 3
    found[::10] = found[0]
    return found.astype(np.float32)


def table(spark, points, extra=()):
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)]
    return spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<float>")


def brute(points, every, k):
    scores = points @ points.T
    out = {}
    for query in range(0, len(points), every):
        order = np.lexsort((np.arange(len(points)), -scores[query]))
        out[query] = [(int(i), scores[query, i]) for i in order if i != query][:k]
    return out


def by_query(frame):
    found = {}
    for row in frame.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


@pytest.mark.parametrize("block", [400, 5_000])
def test_exact_products(spark, points, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    expected = brute(np.floor(256 * points.astype(np.float64)).astype(np.int64), 50, 5)
    assert by_query(exact_search.top_products(table(spark, points, ODD))) == expected


def test_neighbours_reach_nine_in_ten(spark, points, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 600)
    zero = [(10_120, [0.0] * 8)]
    found = by_query(multi_index.nearest_neighbours(table(spark, points, ODD + zero)))
    expected = brute(points.astype(np.float64), 20, 20)
    assert found.keys() == expected.keys()
    shared = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(shared) >= 18
    assert all(abs(score - points[q].astype(float) @ points[i].astype(float)) < 1e-9
               for q in found for i, score in found[q])


def test_few_and_no_vectors(spark, points):
    for search in (multi_index.nearest_neighbours, exact_search.top_products):
        assert {q: len(rows) for q, rows in by_query(search(table(spark, points[:4]))).items()} == {0: 3}
        assert search(table(spark, [], ODD[:5])).count() == 0


def test_cells_come_by_ascending_sum():
    rng = np.random.default_rng(1)
    first, second, counts = rng.random(6), rng.random(5), rng.integers(0, 9, (6, 5))
    order = np.argsort((first[:, None] + second).ravel())
    for wanted in (1, 20, 10_000):
        seen = multi_index.visited_cells(first, second, counts, wanted).ravel()
        n = seen.sum()
        assert seen[order[:n]].all()
        assert counts.ravel()[order[:n - 1]].sum() < wanted
