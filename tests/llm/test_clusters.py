"""k-means against a plain version over all distances."""

import hashlib

import numpy as np
import pytest

from quaytrace.llm.clustering import Pivots, clusters, nearest

VECTORS = "vec_id long, embedding array<double>, cluster string"


def _plain(rows, count, rounds):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    table = np.array([r[1] for r in rows])
    centroids = table[:count].copy()
    for turn in range(rounds + 1):
        distance = ((table[:, None] - centroids[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        if turn < rounds:
            centroids = np.array([table[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else c
                                  for k, c in enumerate(centroids)])
    least = distance.min(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((r[0], int(k), int(d), int(least[cluster == k].sum()), int(least.sum()), names[k]) for r, k, d in zip(rows, cluster, least))


@pytest.mark.parametrize("vectors", [3, 200])
def test_clusters(spark, vectors):
    generator = np.random.default_rng(8)
    centres = generator.normal(0, 3, (5, 6))
    table = centres[generator.integers(0, 5, vectors)] + generator.normal(0, 0.5, (vectors, 6))
    table[vectors // 2:] = np.round(table[vectors // 2:])  # many ties
    rows = [(i // 2, v.tolist(), "own") for i, v in enumerate(table)]
    odd = [(900, None, ""), (901, [1.0] * 5, ""), (902, [None] * 6, ""), (903, [float("nan")] * 6, ""), (904, [float("inf")] * 6, "")]
    got = clusters(spark.createDataFrame(rows + odd, VECTORS), count=8, rounds=4, dimensions=6).collect()
    whole = [(r[0], np.floor(np.array(r[1]) * 1024).astype(np.int64)) for r in rows]
    assert sorted(map(tuple, got)) == _plain(whole, 8, 4)


def test_no_vectors(spark):
    assert clusters(spark.createDataFrame([], VECTORS)).count() == 0


def test_bounds_spare_distances():
    generator = np.random.default_rng(2)
    centres = generator.integers(-9000, 9000, (6, 16))
    table = centres[generator.integers(0, 6, 500)] + generator.integers(-300, 300, (500, 16))
    pivots = Pivots(centres)
    cluster, distance, computed = nearest(table, pivots.distances(table), centres + 40, pivots)
    exact = ((table[:, None] - centres[None] - 40) ** 2).sum(2)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all() and computed < 1.2 * len(table)
