"""Vector clusters against plain comparisons with every centroid."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from triplake.llm.vector_clusters import cluster_vectors, far_apart, nearest_centroids, squared

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, width, clusters, rounds=3):
    """(id, cluster, distance) of each usable row and the final centroids, by comparing with every centroid."""
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]

    def digest(row):
        return row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    centroids = [v for _, v in sorted(kept, key=digest)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        best = [nearest(v)[1] for _, v in kept]
        for number in range(len(centroids)):
            own = [v for (_, v), b in zip(kept, best, strict=True) if b == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return [(key, *nearest(v)[::-1]) for key, v in kept], centroids


def check(spark, rows, width, clusters):
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], SCHEMA).repartition(3)
    got = cluster_vectors(df, clusters=clusters, width=width).collect()
    want, centroids = plain(rows, width, clusters)
    order = [(r.vec_id is None, r.vec_id, r.cluster, r.distance) for r in got]
    assert sorted(order, key=str) == sorted(((k is None, k, c, d) for k, c, d in want), key=str)
    for row in got:
        assert row.cluster_inertia == sum(d for _, c, d in want if c == row.cluster)
        assert row.inertia == sum(d for _, _, d in want)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_clusters_with_ties_repeats_and_unusable_vectors(spark):
    make = np.random.default_rng(4)
    rows = [(i, (make.integers(-3, 4, 4) / 64).tolist()) for i in range(300)]  # many equal distances
    rows += [(5, rows[5][1]), (None, [0.5, 0.5, 0.5, 0.5]), (900, None), (901, []), (902, [1.0, None, 1.0, 1.0]),
             (903, [1.0, math.nan, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [1.0] * 5)]
    check(spark, rows, width=4, clusters=6)


def test_few_equal_and_no_vectors(spark):
    check(spark, [(1, [1.0, -0.01]), (2, [1.0, -0.01])], width=2, clusters=5)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), width=2).collect()


def test_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    got = {r.vec_id: (r.cluster, r.distance) for r in cluster_vectors(table).collect()}
    want, _ = plain([(r.vec_id, r.embedding) for r in table.collect()], 64, 16)
    assert got == {key: (cluster, distance) for key, cluster, distance in want}


def test_pivots_spare_comparisons():
    make = np.random.default_rng(1)
    centres = make.integers(-2000, 2000, (16, 64))
    points = centres[make.integers(0, 16, 2000)] + make.integers(-30, 30, (2000, 64))
    pivots = far_apart(points[:256], 8)
    far = np.sqrt(squared(points, pivots).astype(float))
    best, distance, compared = nearest_centroids(points, far, centres, pivots)
    every = squared(points, centres)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 0.3 * every.size
