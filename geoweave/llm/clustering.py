"""Exact k-means over all vectors, with distance bounds that outlast many rounds.

Vectors are quantised to whole numbers, and centroids are whole numbers too, so
every assignment is exact and the same on any cluster.

For each vector and centroid a lower bound of their distance is kept: the last
distance that was measured, and the round in which that was. All earlier centroids
are remembered. A bound is loosened by how far the centroid is now from where it
was then, which is never more than the way it has gone since, and less if it went
to and fro. Only where the bound is no greater than the distance to the vector's
own centroid is the distance measured again.

A round is one pass over the stored vectors. Each task adds up its own clusters,
so the driver gets as many rows as there are centroids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.storage import Successor, store

#: Doubles hold all whole numbers up to here.
EXACT = 2**53
LARGEST_LONG = 2**63 - 1

Centroids = list[list[int]]


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _whole(points: np.ndarray) -> np.ndarray:
    return np.array([[int(v) for v in row] for row in points], object).reshape(points.shape)


def _comparable(points: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Both as numbers whose squared distances are exact.

    These are doubles, or Python's own integers where doubles are too short.
    """
    largest = max(int(np.abs(points).max(initial=0)), *(abs(v) for c in centroids for v in c))
    if (2 * largest) ** 2 * points.shape[1] < EXACT:
        return points, np.array(centroids, np.float64)
    return _whole(points), np.array(centroids, object)


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    away = points - centroids
    return (away * away).sum(axis=1)


def _root(squared: np.ndarray) -> np.ndarray:
    if squared.dtype != object:
        return np.sqrt(squared)
    # The longest squares don't fit a double, but their roots do.
    return np.array([math.sqrt(v) if v < 10**300 else float(math.isqrt(v)) for v in squared], np.float64)


class Bounds:
    """Lower bounds of the distances between some vectors and all centroids."""

    def __init__(self, measured: np.ndarray, since: np.ndarray):
        self.measured, self.since = measured, since

    @classmethod
    def none(cls, vectors: int, centroids: int) -> Bounds:
        return cls(np.zeros((vectors, centroids), np.float16), np.zeros((vectors, centroids), np.uint8))

    def loosened(self, moved: np.ndarray) -> np.ndarray:
        """The bounds now; ``moved`` has a row for each round and a column for each centroid."""
        return self.measured - moved[self.since, np.arange(self.measured.shape[1])]

    def measure(self, vectors: np.ndarray, centroid: int, squared: np.ndarray, now: int) -> None:
        # Rounded down, so that a bound never exceeds the distance.
        distance = np.minimum(_root(squared), 65504)
        self.measured[vectors, centroid] = np.nextafter(distance.astype(np.float16), np.float16(0))
        self.since[vectors, centroid] = now


def displacements(history: list[Centroids]) -> np.ndarray:
    """How far each centroid is now from where it was in each round, rounded up."""
    now = history[-1]
    moved = [[math.dist(*pair) for pair in zip(then, now, strict=True)] for then in history]
    return np.array(moved) * (1 + 1e-9)


def nearest(points: np.ndarray, own: np.ndarray, bounds: Bounds, history: list[Centroids]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the newest centroids to each point, and its squared distance.

    Of equally near ones the first counts. ``own`` has the clusters of the last round.
    ``bounds`` are brought up to date.
    """
    points, centroids = _comparable(points, history[-1])
    now = len(history) - 1
    squared = _squared(points, centroids[own])
    # In the first round nothing has been measured, so all bounds are 0.
    open_ = bounds.loosened(displacements(history)) <= _root(squared)[:, None] * (1 + 1e-9)
    best = own.copy()
    for j in range(len(centroids)):
        at = np.flatnonzero(open_[:, j] | (own == j))
        found = _squared(points[at], centroids[j])
        bounds.measure(at, j, found, now)
        closer = (found < squared[at]) | (found == squared[at]) & (j < best[at])
        best[at[closer]], squared[at[closer]] = j, found[closer]
    return best, squared


def _assigned(vectors: DataFrame, history: list[Centroids]) -> DataFrame:
    """``vectors`` with the clusters, distances and bounds of the next round."""
    shared = vectors.sparkSession.sparkContext.broadcast(history)
    count, width = len(history[0]), len(history[0][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _rows(batch["point"], width)
            if len(shared.value) > 1:
                measured, since = (
                    np.frombuffer(b"".join(batch[c].to_pylist()), kind).reshape(-1, count).copy()
                    for c, kind in (("measured", np.float16), ("since", np.uint8))
                )
                own, bounds = batch["cluster"].to_numpy().astype(np.int64), Bounds(measured, since)
            else:
                own, bounds = np.zeros(len(batch), np.int64), Bounds.none(len(batch), count)
            own, squared = nearest(points, own, bounds, shared.value)
            columns = [
                batch["vec_id"],
                batch["point"],
                pa.array(own, pa.int32()),
                pa.array([min(int(d), LARGEST_LONG) for d in squared], pa.int64()),
                pa.array([row.tobytes() for row in bounds.measured], pa.binary()),
                pa.array([row.tobytes() for row in bounds.since], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "point", "cluster", "distance", "measured", "since"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, point array<double>, cluster int, distance bigint, measured binary, since binary")


def _means(vectors: DataFrame, before: Centroids) -> Centroids:
    """Each cluster's mean, rounded down; an empty one keeps its centroid."""
    width = len(before[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(before), np.int64), np.zeros((len(before), width), object)
        for batch in batches:
            points, cluster = _rows(batch["point"], width), batch["cluster"].to_numpy()
            if np.abs(points).max(initial=0) * len(points) >= EXACT:
                points = _whole(points)
            for j in np.unique(cluster):
                count[j] += (cluster == j).sum()
                total[j] += [int(v) for v in points[cluster == j].sum(axis=0)]
        yield batch_of(np.flatnonzero(count), count, total)

    def merge(rows: pa.Table) -> pa.Table:
        total = sum(np.array([int(v) for v in row], object) for row in rows["total"].to_pylist())
        count = sum(rows["n"].to_pylist())
        return pa.table({"cluster": rows["cluster"][:1], "n": [count], "total": [[str(v) for v in total]]})

    def batch_of(clusters: np.ndarray, count: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        # Sums travel as text, which holds whole numbers of any size.
        sums = pa.array([[str(v) for v in total[j]] for j in clusters], pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(count[clusters]), sums], ["cluster", "n", "total"])

    schema = "cluster int, n bigint, total array<string>"
    means = list(before)
    for row in vectors.select("point", "cluster").mapInArrow(add, schema).groupBy("cluster").applyInArrow(merge, schema).collect():
        means[row.cluster] = [int(v) // row.n for v in row.total]
    return means


def quantised(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point): floor(scale * component) of the vectors that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch["embedding"].flatten().to_numpy(zero_copy_only=False) * float(scale))
            offsets = pa.array(np.arange(len(batch) + 1) * dimensions, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(offsets, pa.array(values))], ["vec_id", "point"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.where((F.size("embedding") == dimensions) & finite)
    return usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(run, f"vec_id {kind}, point array<double>")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, Centroids]:
    """(vec_id, cluster, distance) of every vector that takes part, and the centroids.

    ``vectors`` holds ``vec_id`` and ``embedding``; no other column is read. Vectors
    take part that have exactly ``dimensions`` components, none of them null or
    non-finite. The ``clusters`` vectors with the least SHA-256 of ``seed:vec_id``
    are the first centroids; if there are fewer vectors, so are the clusters.
    After ``rounds`` rounds all vectors are assigned once more.

    ``distance`` is squared Euclidean, in units of the quantised components; one
    beyond the largest long is given as that. Repeated rows count as often as they
    occur. Empty tables give no rows and no centroids.
    """
    points = quantised(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(F.asc_nulls_last(order), "point").limit(clusters).collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    history = [[[int(v) for v in row.point] for row in first]]
    versions, state = Successor("clustered-vectors"), points
    for _ in range(rounds):
        state = versions.store(_assigned(state, history))
        history.append(_means(state, history[-1]))
    return store(_assigned(state, history).select("vec_id", "cluster", "distance"), "clusters"), history[-1]


def with_inertia(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """``assigned`` with its cluster's and the total sum of distances, and a digest of its centroid."""
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    inertia = {row.cluster: int(row.total) for row in sums.collect()}
    rows = [
        (j, min(inertia.get(j, 0), LARGEST_LONG), min(sum(inertia.values()), LARGEST_LONG), ",".join(map(str, centroid)))
        for j, centroid in enumerate(centroids)
    ]
    known = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    known = known.withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256)).drop("centroid")
    return assigned.join(F.broadcast(known), "cluster").select(*assigned.columns, *known.columns[1:])
