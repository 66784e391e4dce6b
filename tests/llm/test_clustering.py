"""Clustering against plain Lloyd rounds that compare every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from demandkit.llm.clustering import LARGEST, cluster_vectors, nearest, walsh_hadamard


def plain_clusters(vectors, size, clusters, rounds):
    """vec_id -> (cluster, distance, cluster inertia, inertia, centroid)."""
    kept = {i: [math.floor(64 * float(x)) for x in v] for i, v in vectors.items()
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [kept[i] for i in kept if found[i][0] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inside = lambda c: sum(d for own, d in found.values() if own == c)
    return {i: (c, d, inside(c), inside(c) + sum(d for own, d in found.values() if own != c), centroids[c])
            for i, (c, d) in found.items()}


def test_transform_keeps_distances_and_order():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-99, 99, (2, 50, 64))
    assert (((walsh_hadamard(a) - walsh_hadamard(b)) ** 2).sum(1) == 64 * ((a - b) ** 2).sum(1)).all()
    assert (walsh_hadamard(a)[:, 0] == a.sum(1)).all()
    assert (walsh_hadamard(a)[:, 1] == a[:, :32].sum(1) - a[:, 32:].sum(1)).all()


def test_nearest_prefers_the_smaller_number():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-3, 4, (5000, 8)), rng.integers(-3, 4, (40, 8))
    centroids[20:] = centroids[:20]
    far = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = nearest(vectors, centroids)
    assert (cluster == far.argmin(1)).all() and (distance == far.min(1)).all()


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in a few crowds, many equal ones, and odd ones."""
    rng = np.random.default_rng(3)
    crowds = rng.normal(size=(5, 8))
    out = {i: (crowds[i % 5] + rng.normal(size=8) / 3).tolist() for i in range(300)}
    out |= {i: [0.5] * 8 for i in range(300, 400)}
    return out | {400: None, 401: [], 402: [1.0] * 7, 403: [None, *[1.0] * 7], 404: [math.nan] * 8,
                  405: [-math.inf] * 8, 406: [0.0] * 8, 407: [-0.001] * 8}


def test_clusters_match_plain_rounds(spark, vectors):
    rows = [(i, v, 0, "x") for i, v in vectors.items()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, vector string").repartition(5)
    for clusters, rounds in ((16, 3), (3, 1), (1000, 2)):
        found = cluster_vectors(df, 8, clusters, rounds).collect()
        assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(vectors, 8, clusters, rounds)


def test_empty_and_huge(spark):
    df = spark.createDataFrame([(1, [1e300] * 8), (2, [-1e300] * 8), (None, [0.0] * 8)], "vec_id long, embedding array<double>")
    assert cluster_vectors(df.where("false"), 8).count() == 0
    assert cluster_vectors(df.where("vec_id = 9 OR embedding IS NULL"), 8).count() == 0
    found = {r.vec_id: r for r in cluster_vectors(df, 8, 1, 0).collect()}
    assert len(found) == 3 and {r.distance for r in found.values()} <= {0, 8 * LARGEST**2, 32 * LARGEST**2}
