"""Group vectors around centroids, with a table of pivot distances that spares most comparisons.

A few fixed vectors serve as pivots.  Each vector's distances to them are
computed once and stored beside it.  In every round the centroids' own
distances to the pivots are computed, and by the triangle inequality the
largest difference of two pivot distances bounds how near a centroid can be.
Only centroids that this bound leaves in the race are compared exactly, in
whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read_table, staged

PIVOTS = 8
"""Fixed vectors whose distances every vector keeps."""

PIVOT_POOL = 256
"""Pivots are chosen far apart among so many vectors."""

LARGEST = 1 << 27
"""Scaled components stay below this, so that squared distances fit 64 bits."""


def whole_vectors(vectors: DataFrame, width: int, scale: int, key: str, vector: str) -> DataFrame:
    """``(key, point)`` of the usable vectors; a point holds each component times ``scale``, rounded down.

    Unusable are vectors that are null, do not have ``width`` components, or
    hold one that is null or not finite.
    """
    def whole(x):
        return F.floor(F.lit(float(scale)) * x.cast("double"))

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(vectors[key].cast("long").alias("key"), vectors[vector].alias(vector)).where(
        (F.size(vector) == width) & finite)
    fits = F.forall(vector, lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    return usable.select("key", F.when(fits, F.transform(vector, whole)).otherwise(
        F.raise_error(F.lit("a vector component is too large for exact distances"))).alias("point"))


def first_by_hash(points: DataFrame, seed: int, n: int) -> np.ndarray:
    """The ``n`` points whose keys have the smallest SHA-256 together with ``seed``, in that order."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = points.orderBy(rank.asc_nulls_last(), "point").limit(n).select("point").collect()
    return np.array([r.point for r in rows], dtype=np.int64)


def far_apart(pool: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct points of the pool, each as far as possible from those before it."""
    chosen, nearest = [0], squared(pool, pool[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(pool, pool[chosen[-1:]])[:, 0])
    return pool[chosen]


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to a few others."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


def nearest_centroids(points: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each point (ties: the smaller number), its squared distance, and distances computed."""
    own = np.sqrt(squared(centroids, pivots).astype(float))
    bound = np.zeros((len(points), len(centroids)))
    for at in range(len(pivots)):
        np.maximum(bound, np.abs(pivot_distances[:, at:at + 1] - own[:, at]), out=bound)
    bound = bound * (1 - 1e-9) - 1e-6  # safe from rounding
    best = bound.argmin(axis=1)
    distance = ((points - centroids[best]) ** 2).sum(axis=1)
    compared, first = len(points), best.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= np.sqrt(distance.astype(float))) & (first != number))
        exact = ((points[rows] - centroid) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (number < best[rows])
        best[rows[better]], distance[rows[better]] = number, exact[better]
        compared += len(rows)
    return best, distance, compared


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids.

    Centroids start as the vectors whose keys hash smallest; each of
    ``rounds`` rounds moves them to the rounded-down means of their vectors,
    and one without vectors stays.  Returns the key, ``cluster``, ``distance``
    (squared, in units of 1 / ``scale``), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and ``centroid_sha256``,
    a digest of the centroid's components.

    Vectors of another width, or with null or non-finite components, have no
    row.  Repeated rows are clustered as often as they occur, rows without a
    key too; with fewer vectors than clusters there are fewer centroids.  A
    component of ``LARGEST / scale`` or more is an error.
    """
    points = whole_vectors(vectors, width, scale, key, vector)
    pool = first_by_hash(points, seed, max(clusters, PIVOT_POOL))
    if not len(pool):
        pool = np.zeros((1, width), np.int64)
    centroids, pivots = pool[:clusters], far_apart(pool, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            far = np.sqrt(squared(values, pivots).astype(float))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([v.tobytes() for v in values.astype("<i4")], pa.binary()),
                pa.array([f.tobytes() for f in far], pa.binary())], names=["key", "point", "pivots"])

    table = staged(points.mapInArrow(measure, "key bigint, point binary, pivots binary"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
        far = np.frombuffer(b"".join(batch.column(2).to_pylist())).reshape(-1, len(pivots))
        return values, *nearest_centroids(values, far, centroids, pivots)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if batch.num_rows:
                    values, best, _ = assigned(batch, centroids)
                    np.add.at(sums, best, values)
                    counts += np.bincount(best, minlength=len(centroids))
            full = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]),
                                              pa.array(list(sums[full]), pa.list_(pa.int64()))], names=["c", "n", "sums"])

        parts = table.mapInArrow(total, "c bigint, n bigint, sums array<bigint>")
        sums = [F.sum(F.col("sums")[i].cast("decimal(28)")).alias(str(i)) for i in range(width)]
        new = centroids.copy()
        for row in parts.groupBy("c").agg(F.sum("n").alias("n"), *sums).collect():
            new[row["c"]] = [int(row[str(i)]) // row["n"] for i in range(width)]
        return new

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, best, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(distance)],
                                                 names=["key", "cluster", "distance"])

    rows = staged(table.mapInArrow(assign, "key bigint, cluster int, distance bigint"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return rows.select(
        F.col("key").alias(key), "cluster", "distance",
        F.get(F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))]),
              F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding with its cluster of 16."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
