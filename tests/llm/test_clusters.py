"""Vector clustering against plain Python with exact numbers."""

import hashlib
import math
import random

import pytest

import tickwise.llm.vector_clusters as module
from tickwise.llm.vector_clusters import cluster_vectors, with_inertia

VECTORS = "vec_id long, embedding array<double>, label string"


def clustered(rows, clusters, rounds, scale=1024):
    """Centroids, and the cluster and squared distance of each of the given (id, vector) rows."""
    whole = [[math.floor(v * scale) if abs(v) < 2**40 else int(v) * scale for v in x] for _, x in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = [whole[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        placed = [nearest(v)[1] for v in whole]
        for c in range(len(centroids)):
            members = [v for v, own in zip(whole, placed, strict=True) if own == c]
            centroids[c] = [sum(part) // len(members) for part in zip(*members, strict=True)] if members else centroids[c]
    return centroids, [nearest(v) for v in whole]


@pytest.mark.parametrize("large", [0, 1e8, 1e200])
def test_clusters_equal_exact_arithmetic(spark, large):
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(i % 3, 0.4) for _ in range(5)]) for i in range(200)]
    rows += rows[:3]  # repeated rows count each
    if large:
        rows += [(1000, [large, -large, 1.0, 2.0, 0.5]), (1001, [large, -large, 1.0, 2.5, 0.5])]
    frame = spark.createDataFrame([(i, x, "as before") for i, x in rows], VECTORS).repartition(5)
    placed, centroids = cluster_vectors(frame, clusters=4, rounds=3, dimensions=5)
    expected, nearest = clustered(rows, 4, 3)
    assert centroids == expected
    want = sorted((i, c, min(d, module.LARGEST)) for (i, _), (d, c) in zip(rows, nearest, strict=True))
    assert sorted((r.vec_id, r.cluster, r.distance) for r in placed.collect()) == want
    assert set(placed.columns) == {"vec_id", "embedding", "label", "cluster", "distance"}
    sums = {r.cluster: (r.cluster_inertia, r.inertia) for r in with_inertia(placed, centroids).collect()}
    for c, (own, everything) in sums.items():
        assert own == min(sum(d for _, k, d in want if k == c), module.LARGEST)
        assert everything == min(sum(d for *_, d in want), module.LARGEST)


def test_unfit_vectors_are_left_out(spark):
    odd = [(1, None, "x"), (2, [1.0, None], "x"), (3, [float("nan"), 1.0], "x"), (4, [float("inf"), 1.0], "x"), (5, [1.0], "x"), (None, [1.0, 2.0], "x"), (7, [0.5, 2.0], "x")]
    placed, centroids = cluster_vectors(spark.createDataFrame(odd, VECTORS), dimensions=2)
    assert sorted(r.vec_id or 0 for r in placed.collect()) == [0, 7]
    assert centroids == [[512, 2048], [1024, 2048]]
    nothing, centroids = cluster_vectors(spark.createDataFrame(odd[:5], VECTORS), dimensions=2)
    assert nothing.collect() == [] and centroids == []
    assert with_inertia(nothing, centroids).collect() == []


def test_callers_columns_stay(spark):
    frame = spark.createDataFrame([(1, [1.0], 5, 6, 7)], "vec_id long, embedding array<float>, x int, pivots int, cluster int")
    (row,) = cluster_vectors(frame, dimensions=1)[0].collect()
    assert (row.x, row.pivots, row.cluster, row.distance) == (5, 6, 0, 0)
