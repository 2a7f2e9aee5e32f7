"""Centroid clustering of vectors in exact integer arithmetic.

Between every two centroids lies a bisector: a plane whose integer normal and
threshold say on which side, and so nearer to which of the two, a vector is. A
vector finds its centroid in a tournament: the first centroid meets the second,
the winner the third, and so on, each time by the sign of one linear test. Zero
means equally near and keeps the smaller number. Only the distance to the final
winner is worked out.

Sums and distances are whole numbers, so the clusters do not depend on how Spark
splits or orders the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SCALE = 256
# Vectors tested together.
BLOCK_ROWS = 4096


def largest_component(dims: int) -> int:
    """The largest whole component with which all tests and distances fit in 64 bits."""
    return int((2**60 / dims) ** 0.5) // 2


def whole_vectors(vectors: DataFrame, dims: int, vector: str = "embedding", key: str = "vec_id",
                  scale: int = SCALE) -> DataFrame:
    """``id, point``: every usable vector with each component x as floor(scale * x).

    Vectors of another length are left out, as are those that are null or have a
    component that is null, not finite or beyond ``largest_component``."""
    limit = largest_component(dims) / scale

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)

    values = F.col(vector).cast("array<double>")
    return (vectors.select(F.col(key).alias("id"), values.alias("values"))
            .where((F.size("values") == dims) & F.forall("values", usable))
            .select("id", F.transform("values", lambda x: F.floor(x * scale).cast("int")).alias("point")))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k points with the smallest SHA-256 of ``<seed>:<id>``, in that order;
    repeated ids follow the order of their points, and a null id counts as empty."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = points.select(draw.alias("draw"), "point").orderBy("draw", "point").limit(k).collect()
    return np.array([row["point"] for row in drawn], np.int64)


class Bisectors:
    """The planes between all pairs of centroids: a vector x is nearer to
    centroid j than to i if x · normals[i, j] > thresholds[i, j]."""

    def __init__(self, centroids: np.ndarray):
        lengths = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's centroid, after k - 1 tests."""
        winner = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", points, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distance(self, points: np.ndarray, winner: np.ndarray) -> np.ndarray:
        gap = points - self.centroids[winner]
        return (gap * gap).sum(axis=1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    """The points of a batch as rows of a matrix, a block at a time."""
    points = batch.column("point")
    flat = points.flatten().to_numpy()
    dims = len(flat) // max(len(points), 1)
    for i in range(0, len(points), BLOCK_ROWS):
        rows = slice(i, min(i + BLOCK_ROWS, len(points)))
        yield rows, flat[rows.start * dims:rows.stop * dims].reshape(-1, dims).astype(np.int64)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the floored mean of the points nearest to it; one
    without points stays. Only sums per centroid and component leave a task."""
    planes = Bisectors(centroids)
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, block in _blocks(batch):
                winner = planes.nearest(block)
                order = np.argsort(winner, kind="stable")
                used, first = np.unique(winner[order], return_index=True)
                total[used] += np.add.reduceat(block[order], first, axis=0)
                count += np.bincount(winner, minlength=k)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dims)), pa.array(np.tile(np.arange(dims), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(count[used], dims))], ["cluster", "axis", "total", "n"])

    summed = (points.mapInArrow(sums, "cluster long, axis long, total long, n long").groupBy("cluster", "axis")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in summed.collect():
        moved[row["cluster"], row["axis"]] = int(row["total"]) // row["n"]
    return moved


def cluster(vectors: DataFrame, k: int, dims: int, rounds: int, seed: int = 0, vector: str = "embedding",
            key: str = "vec_id", scale: int = SCALE) -> DataFrame:
    """``<key>, cluster, distance, cluster_inertia, inertia, centroid`` for every
    usable vector (see ``whole_vectors``), after ``rounds`` moves of the centroids.

    ``distance`` is squared, and the inertias are its sums over the cluster and
    over all vectors. With fewer than k vectors there are fewer clusters; an
    empty table gives an empty result. Repeated rows count each time."""
    ensure_checkpoint_dir(vectors.sparkSession)
    points = whole_vectors(vectors, dims, vector, key, scale).checkpoint()
    kind = points.schema["id"].dataType.simpleString()
    centroids = first_centroids(points, k, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(points, centroids)
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _blocks(batch):
                winner = planes.nearest(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[rows.start:rows.stop], pa.array(winner.astype(np.int32)),
                     pa.array(planes.distance(block, winner))], ["id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, f"id {kind}, cluster int, distance long")
    inertia = {row["cluster"]: row["total"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), centroid) for i, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
