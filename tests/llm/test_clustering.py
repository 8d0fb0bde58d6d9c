import hashlib
import random

import numpy as np
import pytest

from geoweave.llm.clustering import LARGEST_LONG, Bounds, cluster_vectors, nearest, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def slow_clusters(rows, clusters, rounds, dimensions):
    """Plain k-means in whole numbers of any size."""
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((vec_id, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        found = []
        for _, v in kept:
            away = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((min(away), away.index(min(away))))
        return found

    for _ in range(rounds):
        members = {}
        for (_, v), (_, j) in zip(kept, assign(), strict=True):
            members.setdefault(j, []).append(v)
        for j, vectors in members.items():
            centroids[j] = [sum(c) // len(vectors) for c in zip(*vectors, strict=True)]
    return sorted((i, j, min(d, LARGEST_LONG)) for (i, _), (d, j) in zip(kept, assign(), strict=True)), centroids


@pytest.mark.parametrize("largest", [1.0, 1e5, 3e38])
def test_clusters_equal_plain_k_means(spark, largest):
    draw = random.Random(5)
    # Few different values, so that distances tie.
    rows = [(i, [draw.choice([0.0, 0.1, -0.25, 0.5]) for _ in range(4)]) for i in range(300)]
    rows += [(1000, None), (1001, [0.1] * 3), (1002, [0.1, None, 0.1, 0.1]), (1003, [float("nan")] * 4), (1004, [float("inf")] * 4)]
    rows += [(1005, [largest, 0.0, 0.0, -largest]), rows[7], rows[7]]
    vectors = spark.createDataFrame([(*r, "own", 0) for r in rows], SCHEMA)
    found, centroids = cluster_vectors(vectors, clusters=6, rounds=4, dimensions=4)
    expected, known = slow_clusters(rows, 6, 4, 4)
    assert centroids == known
    assert sorted(map(tuple, found.collect())) == expected


def test_inertia_and_small_tables(spark):
    vectors = spark.createDataFrame([(i, [float(i), 0.0], "own", 0) for i in range(3)], SCHEMA)
    rows = with_inertia(*cluster_vectors(vectors, clusters=5, rounds=2, dimensions=2)).collect()
    assert {r.distance for r in rows} == {r.inertia for r in rows} == {0} and len({r.cluster for r in rows}) == 3
    assert {r.centroid_sha256 for r in rows} == {hashlib.sha256(f"{256 * i},0".encode()).hexdigest() for i in range(3)}
    empty = with_inertia(*cluster_vectors(vectors.limit(0), dimensions=2))
    assert empty.count() == 0 and empty.columns == list(rows[0].asDict())


def test_bounds_spare_measurements():
    draw = np.random.default_rng(4)
    centres = draw.integers(-200, 200, (8, 16))
    points = (centres[np.arange(400) % 8] + draw.integers(-9, 9, (400, 16))).astype(float)
    bounds, history = Bounds.none(400, 8), [centres.tolist()]
    own, _ = nearest(points, np.zeros(400, int), bounds, history)
    history.append((centres + 1).tolist())
    again, _ = nearest(points, own, bounds, history)
    assert (own == np.arange(400) % 8).all() and (again == own).all()
    # In the second round only the own centroid is measured.
    assert (bounds.since.sum(axis=1) == 1).all()
