"""Vector codes and centroid clusters against plain loops over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from carepulse.llm.vector_codes import encode_vectors
from carepulse.llm.zone_clusters import cluster_vectors, hilbert_place, possible_centroids

SCHEMA = "vec_id long, embedding array<double>, label string, `a.b` int"


def _vectors(n: int, length: int) -> list[list[float]]:
    """Vectors around a few centres, with repeats and ties."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, length))
    x = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, length)) / 5
    x[: n // 3] = x[0]
    return np.round(x, 2).tolist()


def _odd(length: int) -> list[tuple]:
    """Rows that can't be encoded."""
    bad = [None, [], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0]]
    return [(1000 + i, v, None, i) for i, v in enumerate(bad)]


def _nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((values[:, None] - entries[None]) ** 2).sum(-1)
    return distances.argmin(1), distances.min(1)


def _moved(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    own = _nearest(values, entries)[0]
    return np.array([values[own == i].sum(0) // (own == i).sum() if (own == i).any() else e for i, e in enumerate(entries)])


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_are_those_of_the_nearest_entries(spark, rounds):
    x = _vectors(300, 10)
    rows = [(i, v, str(i % 3), i) for i, v in enumerate(x)]
    coded, books = encode_vectors(spark.createDataFrame(rows + _odd(10), SCHEMA), parts=4, entries=24, rounds=rounds, scale=100)
    values = np.pad(np.floor(np.array(x) * 100).astype(int), ((0, 0), (0, 2))).reshape(300, 4, 3)
    expected, error = [], 0
    for part in range(4):
        entries = values[:24, part]
        for _ in range(rounds):
            entries = _moved(values[:, part], entries)
        assert (books[part] == entries).all()
        codes, distance = _nearest(values[:, part], entries)
        expected.append(codes)
        error = error + distance
    got = {r["row"]["vec_id"]: r for r in coded.collect()}
    assert {i: (r["codes"], r["error"]) for i, r in got.items()} == {i: ([int(c[i]) for c in expected], int(error[i])) for i in range(300)}
    assert got[7]["row"]["a.b"] == 7


def test_clusters_are_those_of_the_nearest_centroids(spark):
    x = _vectors(700, 8)
    rows = [(i, v, None, i) for i, v in enumerate(x)] + [(None, x[5], "no id", 0)]
    table = spark.createDataFrame(rows + _odd(8), SCHEMA)
    found, centroids = cluster_vectors(table, table.where("vec_id in (0, 1, 2, 300, 301, 302)").orderBy("vec_id"), rounds=3, scale=64, length=8)
    values = np.floor(np.array(x + [x[5]]) * 64).astype(int)
    entries = values[[0, 1, 2, 300, 301, 302]]  # the first three are equal: ties go to the first
    for _ in range(3):
        entries = _moved(values, entries)
    assert (centroids == entries).all()
    cluster, distance = _nearest(values, entries)
    got = sorted((-1 if r["vec_id"] is None else r["vec_id"], r["cluster"], r["distance"]) for r in found.collect())
    assert got == sorted(zip([*range(700), -1], cluster.tolist(), distance.tolist(), strict=True))


def test_very_large_components_are_cut_off(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0], "", 0), (2, [-1e300, 0.0], "", 0), (3, [0.0, 0.0], "", 0)], SCHEMA)
    found, _ = cluster_vectors(table, table.orderBy("vec_id").limit(1), rounds=0, scale=64, length=2)
    assert all(r["distance"] >= 0 for r in found.collect())
    assert encode_vectors(table, parts=2, entries=2)[0].count() == 3


def test_tables_without_usable_vectors(spark):
    empty = spark.createDataFrame(_odd(8)[:5], SCHEMA)
    assert encode_vectors(empty)[0].count() == 0
    found, centroids = cluster_vectors(empty, empty.limit(0), rounds=3, scale=64, length=8)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and not len(centroids)


def test_the_curve_visits_every_cell_and_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert_place(grid, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids_and_keep_every_nearest_one():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-100, 100, (20, 3))
    sizes = []
    for _ in range(50):
        points = rng.integers(-100, 100, 3) + rng.integers(-8, 9, (200, 3))
        some = possible_centroids(points.min(0), points.max(0), centroids)
        distances = ((points[:, None] - centroids[None]) ** 2).sum(-1)
        assert set(np.nonzero(distances == distances.min(1)[:, None])[1]) <= set(some.tolist())
        sizes.append(len(some))
    assert np.mean(sizes) < 6
