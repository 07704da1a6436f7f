"""Centroid clustering of vectors with a table of distances to fixed pivots.

Every vector's distances to a few pivots are computed and stored once. In each round only the
distances between centroids and pivots are new: by the triangle inequality, the difference of two such
distances is a lower bound for the distance of vector and centroid. Centroids whose bound is above the
distance to the most promising one are left out; the others get exact distances in whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.texts import session_for_text, stored

PIVOTS, PIVOT_CHOICE = 8, 64
LARGEST = 2**63 - 1
# Squares of whole numbers up to NARROW, summed over up to 128 components, fit in 64 bits; others take Python's integers.
NARROW = 2**27
DIGIT = 2**40


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, dimensions: int = 64
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors(vec_id, embedding)``; returns them with their cluster, and the centroids.

    Each component x counts as ``floor(scale * x)``. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. A round assigns every vector to its nearest centroid (ties: smaller number) and moves each
    centroid to the floor of its vectors' mean; one without vectors stays. The result has a last assignment:
    ``cluster`` and ``distance``, the squared Euclidean distance, or the largest long if it does not fit.

    Vectors that are null, have another number of components, or hold a null or non-finite one are left out. Repeated
    rows count each. Rows with a null id never start a cluster before others. With fewer vectors than clusters,
    each vector starts one; without any, the result is empty. Earlier columns ``cluster`` and ``distance`` are
    replaced, all others stay.
    """
    session_for_text(vectors.sparkSession)
    own = F.struct(*(c for c in vectors.columns if c not in ("cluster", "distance"))).alias("own")
    x = F.col("embedding").cast("array<double>")
    fine = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where(x.isNotNull() & fine).select(own, x.alias("x"), "vec_id")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "x").select("x").limit(max(clusters, PIVOT_CHOICE)).collect()
    chosen = [whole_numbers(np.array([r.x]), scale)[0] for r in first]
    pivots = np.array(_far_apart(chosen[:PIVOT_CHOICE])).reshape(-1, dimensions)
    centroids = np.array(chosen[:clusters]).reshape(-1, dimensions)

    rows = kept.select("own", "x")
    distances = T.StructType([*rows.schema.fields, T.StructField("pivots", T.ArrayType(T.DoubleType()))])
    table = stored(rows.mapInArrow(_measured(pivots, scale), distances), "pivot-table")
    for _ in range(rounds):
        sums = table.select("x", "pivots").mapInArrow(_summed(pivots, centroids, scale), "cluster int, part int, digit int, total long")
        moved = _means(centroids, sums.groupBy("cluster", "part", "digit").agg(F.sum("total").alias("total")).collect())
        if np.array_equal(moved, centroids):
            break  # every later round would give the same
        centroids = moved
    result = T.StructType([rows.schema["own"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    placed = table.mapInArrow(_assigned(pivots, centroids, scale), result)
    return placed.select("own.*", "cluster", "distance"), [[int(v) for v in c] for c in centroids]


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as 64-bit integers, or as Python's where the values are large."""
    if np.abs(x).max(initial=0) * scale <= NARROW:
        return np.floor(x * scale).astype(np.int64)
    exact = [int(v) * scale if abs(v) >= 2**53 else math.floor(v * scale) for v in x.ravel().tolist()]
    return np.array(exact, dtype=object).reshape(x.shape)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to the same row of ``b``."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) > NARROW:
        a = a.astype(object)
    return ((a - b) ** 2).sum(axis=1)


def _lengths(squares: np.ndarray) -> np.ndarray:
    """Square roots, at most 1e300 and at most 1 too small."""
    if squares.dtype == object:
        return np.array([float(min(math.isqrt(s), 10**300)) for s in squares])
    return np.sqrt(squares.astype(float))


def _far_apart(vectors: list[np.ndarray]) -> list[np.ndarray]:
    """Up to ``PIVOTS`` of the vectors, each the furthest from those before it."""
    pivots = vectors[:1]
    while pivots and len(pivots) < min(PIVOTS, len(vectors)):
        nearest = [min(int(squared_distances(v[None], p[None])[0]) for p in pivots) for v in vectors]
        pivots.append(vectors[nearest.index(max(nearest))])
    return pivots


def _to_each(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of all ``vectors`` to all ``others``, one column for each."""
    columns = [_lengths(squared_distances(vectors, np.broadcast_to(other, vectors.shape))) for other in others]
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 0))


def nearest(vectors: np.ndarray, known: np.ndarray, centroids: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid.

    ``known`` holds the vectors' distances to the pivots, ``between`` those of the centroids.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(known.T, between.T, strict=True):
        slack = 2 + 1e-12 * (own[:, None] + theirs)  # for rounding
        np.maximum(bound, np.abs(own[:, None] - theirs) - slack, out=bound)
    promising = bound.argmin(axis=1)
    reached = squared_distances(vectors, centroids[promising])
    row, centroid = np.nonzero(bound <= (_lengths(reached) * (1 + 1e-12) + 1)[:, None])
    found = squared_distances(vectors[row], centroids[centroid])
    distance = np.repeat((reached + 1)[:, None], len(centroids), axis=1).astype(found.dtype)
    distance[row, centroid] = found
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(vectors)), best]


def _rows(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _measured(pivots: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                known = _to_each(whole_numbers(_rows(batch.column("x")), scale), pivots)
                yield batch.append_column("pivots", pa.array(list(known), pa.list_(pa.float64())))

    return run


def _assignments(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, centroids: np.ndarray, scale: int):
    between = _to_each(centroids, pivots)
    for batch in batches:
        if len(batch):
            vectors = whole_numbers(_rows(batch.column("x")), scale)
            yield batch, vectors, *nearest(vectors, _rows(batch.column("pivots")), centroids, between)


def _summed(pivots: np.ndarray, centroids: np.ndarray, scale: int):
    """For each cluster of a task, its vectors' sum by component, and their number as one more component.

    Sums can outgrow 64 bits, so they are given as digits of base ``DIGIT``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
        for _, vectors, cluster, _ in _assignments(batches, pivots, centroids, scale):
            for c in np.unique(cluster):
                members = vectors[cluster == c]
                sums[c] += np.append(members.sum(axis=0).astype(object), len(members))
        rows = [
            {"cluster": c, "part": part, "digit": at, "total": digit}
            for c in np.flatnonzero(sums[:, -1]).tolist() for part, total in enumerate(sums[c]) for at, digit in enumerate(_digits(int(total)))
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("cluster", pa.int32()), ("part", pa.int32()), ("digit", pa.int32()), ("total", pa.int64())]))

    return run


def _digits(total: int) -> list[int]:
    """Digits from the lowest; only the last can be negative."""
    out = []
    while not -DIGIT <= total < DIGIT:
        total, digit = divmod(total, DIGIT)
        out.append(digit)
    return [*out, total]


def _means(centroids: np.ndarray, sums: list) -> np.ndarray:
    """The new centroids from ``cluster, part, digit, total``: one row for each digit of each component."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for r in sums:
        totals[r.cluster, r.part] += r.total * DIGIT**r.digit
    moved = [[t // row[-1] for t in row[:-1]] if row[-1] else list(old) for row, old in zip(totals, centroids, strict=True)]
    wide = any(abs(v) > NARROW for row in moved for v in row)
    return np.array(moved, dtype=object if wide else np.int64).reshape(centroids.shape)


def _assigned(pivots: np.ndarray, centroids: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assignments(batches, pivots, centroids, scale):
            fitting = [min(int(d), LARGEST) for d in distance]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(cluster, pa.int32()), pa.array(fitting, pa.int64())], ["own", "cluster", "distance"])

    return run


def with_inertia(placed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Clustered vectors with the sums of distances over their cluster and over all, and a digest of their centroid.

    Adds ``cluster_inertia``, ``inertia`` (each the largest long if it does not fit) and ``centroid_sha256``, the
    digest of the centroid's components as decimal numbers joined by commas.
    """
    placed = stored(placed, "clustered-vectors")
    per_cluster = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    names = placed.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")

    def fitting(total: Column) -> Column:
        return F.least(total, F.lit(LARGEST).cast("decimal(38,0)")).cast("bigint")

    everything = fitting(per_cluster.select(F.sum("total")).scalar())
    clusters = per_cluster.join(names, "cluster").select("cluster", fitting(F.col("total")).alias("cluster_inertia"), "centroid_sha256")
    return placed.join(F.broadcast(clusters), "cluster").withColumn("inertia", everything)  # one row for each cluster
