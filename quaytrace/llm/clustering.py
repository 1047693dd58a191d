"""Exact k-means on integer vectors, with most distances ruled out by Ptolemy's inequality."""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytrace.llm.staging import staged
from quaytrace.sources.tables import read_table

# Components are multiplied by this before they are rounded down.
SCALE = 1024
# Largest scaled component for which squared distances of 64 components fit into 64 bits.
LARGEST = 1 << 27
# Relative error that a bound may have collected; doubles carry 2^-53 a step.
ROUNDING = 2.0 ** -46


class Pivots:
    """Fixed points to which every vector's distance is known.

    For a vector x, a centroid c and pivots p and q, Ptolemy's inequality gives
    ``|x c| * |p q| >= | |x p| * |c q| - |x q| * |c p| |``.
    """

    def __init__(self, points: np.ndarray):
        self.points = np.unique(points, axis=0)
        self.pairs = list(combinations(range(len(self.points)), 2))
        self.apart = self.distances(self.points)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot."""
        return np.sqrt(np.array([squared(vectors, p) for p in self.points], float).reshape(len(self.points), len(vectors)).T)

    def bounds(self, known: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """Numbers that the vectors' distances to ``centroid`` reach at least, after any rounding."""
        to = self.distances(centroid[None])[0]
        best = np.zeros(len(known))
        for p, q in self.pairs:
            one, other = known[:, p] * to[q], known[:, q] * to[p]
            least = np.abs(one - other) - ROUNDING * (one + other)
            np.maximum(best, least / (self.apart[p, q] * (1 + ROUNDING)), out=best)
        return best


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to ``point``."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def nearest(vectors: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector (ties: the smaller), its squared distance, and distances computed."""
    bounds = np.stack([pivots.bounds(known, c) for c in centroids], 1)
    cluster = bounds.argmin(1)
    distance = np.zeros(len(vectors), np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(cluster == number)
        distance[rows] = squared(vectors[rows], centroid)
    guess, computed = cluster.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        # A centroid is passed over only if it is farther for certain.
        reach = np.sqrt(distance.astype(float)) * (1 + ROUNDING)
        rows = np.flatnonzero((bounds[:, number] <= reach) & (guess != number))
        exact = squared(vectors[rows], centroid)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
        computed += len(rows)
    return cluster, distance, computed


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id, embedding``) after ``rounds`` of k-means.

    Vectors take part if they have ``dimensions`` components, none of them null,
    not finite or so large (beyond 131,072) that exact distances no longer fit into
    64 bits; others get no row. The first centroids are the ``count`` vectors
    with the smallest hash of ``seed`` and id (equal ids: the smaller vector),
    or all if there are fewer. Repeated rows count as often as they occur. An
    empty table gives an empty result.

    All arithmetic is on whole numbers, so the result does not depend on how
    rows are spread or on tasks that run again. Every vector's distances to the
    first centroids are stored with it. They bound its distance to each later
    centroid from below, and only centroids that might be nearest are compared
    in full. A task sends one sum a cluster and component, and only centroids
    pass through the driver.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia,
    centroid_sha256`` (of the final centroid's components).
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    kept = vectors.where(usable).select("vec_id", scaled.alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "point").limit(count).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(len(first), dimensions)
    pivots = Pivots(centroids)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    points = staged(kept.mapInArrow(partial(_measured, pivots=pivots), f"vec_id {kind}, point binary, known binary"))
    for _ in range(rounds if len(first) else 0):
        sums = points.select("point", "known").mapInArrow(
            partial(_summed, centroids=centroids, pivots=pivots), "cluster int, component int, total long, size long")
        # Totals of many tasks may pass 64 bits.
        totals = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("size")).collect()
        centroids = centroids.copy()
        for cluster, component, total, size in totals:
            centroids[cluster, component] = int(total) // size
    found = staged(points.mapInArrow(partial(_assigned, centroids=centroids, pivots=pivots), f"vec_id {kind}, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    ends = [(i, int(inertia.get(i, 0)), int(sum(inertia.values())), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
            for i, c in enumerate(centroids)]
    ends = found.sparkSession.createDataFrame(ends, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(ends), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _measured(batches, pivots: Pivots):
    for batch in batches:
        vectors = np.asarray(batch.column("point").flatten(), np.int64).reshape(len(batch), -1)
        known = pivots.distances(vectors)
        yield pa.record_batch([batch.column("vec_id"), _rows(vectors), _rows(known)], ["vec_id", "point", "known"])


def _rows(table: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in table], pa.binary())


def _table(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _nearest(batches, centroids: np.ndarray, pivots: Pivots):
    for batch in batches:
        if len(batch):
            vectors = _table(batch.column("point"), np.int64)
            yield batch, vectors, *nearest(vectors, _table(batch.column("known"), float), centroids, pivots)[:2]


def _summed(batches, centroids: np.ndarray, pivots: Pivots):
    for _, vectors, cluster, _ in _nearest(batches, centroids, pivots):
        for number in np.unique(cluster):
            members = vectors[cluster == number]
            width = members.shape[1]
            yield pa.record_batch([pa.array(np.full(width, number, np.int32)), pa.array(np.arange(width, dtype=np.int32)),
                                   pa.array(members.sum(0)), pa.array(np.full(width, len(members), np.int64))],
                                  ["cluster", "component", "total", "size"])


def _assigned(batches, centroids: np.ndarray, pivots: Pivots):
    for batch, _, cluster, distance in _nearest(batches, centroids, pivots):
        yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                              ["vec_id", "cluster", "distance"])


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of all stored embeddings."""
    return clusters(read_table(spark, base, "embeddings"))
