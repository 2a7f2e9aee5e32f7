"""Centroid clusters against a brute-force version."""

import hashlib
import math

import numpy as np

from tessera.llm import clustering


def _brute(rows, k, dims, rounds, seed):
    """Clusters by comparing every distance, in plain Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    draw = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in draw[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == i]
            if members:
                centroids[i] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = sum(d for _, d, _ in found)
    return sorted((i is None, i or 0, c, d, sum(e for _, e, o in found if o == c), inertia, centroids[c]) for i, d, c in found)


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    # Coarse values, so that many vectors lie equally near to two centroids.
    rows = [(i, (rng.integers(-2, 3, 4) / 256).tolist()) for i in range(300)]
    rows += [(i, (rng.normal(size=4) * 3).tolist()) for i in range(300, 500)]
    rows += [(7, rows[7][1]), (None, [1.0, 2.0, 3.0, 4.0]), (501, None), (502, []), (503, [1.0] * 5),
             (504, [1.0, None, 1.0, 1.0]), (505, [1.0, math.nan, 1.0, 1.0]), (506, [math.inf, 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for k in (1, 12):
        got = clustering.cluster(vectors.repartition(5), k=k, dims=4, rounds=3, seed=2).collect()
        assert sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance, r.cluster_inertia, r.inertia,
                       list(r.centroid)) for r in got) == _brute(rows, k, 4, 3, 2)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [9.0, 9.0])], "vec_id long, embedding array<float>")
    got = clustering.cluster(vectors, k=40, dims=2, rounds=5).collect()
    assert {r.distance for r in got} == {0} and len({r.cluster for r in got}) == 2
    assert clustering.cluster(vectors.limit(0), k=40, dims=2, rounds=5).count() == 0


def test_largest_components_fit():
    top = clustering.largest_component(64)
    centroids = np.array([[top] * 64, [-top] * 64], np.int64)
    planes = clustering.Bisectors(centroids)
    assert planes.nearest(centroids).tolist() == [0, 1]
    assert planes.distance(centroids, np.array([1, 0])).tolist() == [64 * (2 * top) ** 2] * 2
