"""Clustering of whole-number vectors around centroids, in exact arithmetic.

Most distances between vectors and centroids are never computed. Each vector's
distances to a few pivots are measured once and turned into the apex of a
simplex over the pivots: coordinates in few dimensions, from which the distance
of two points can be bounded from below and above. Centroids whose lower bound
lies above another one's upper bound are out; the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.matrices import from_bytes, matrix, to_bytes, total, usable

#: Pivots of the simplex.
PIVOTS = 16
#: Least height of a pivot over the simplex of those before it, as a share of its squared distance to the first.
LEAST_HEIGHT = 0.01
#: Allowance for rounding in the bounds, as a share of the squared distances they come from.
ROUNDING = 1e-6


def squared_distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every point."""
    return np.stack([((x - point) ** 2).sum(axis=1) for point in points], axis=1)


class Simplex:
    """A simplex over pivots, in which any point is an apex given by its distances to them."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        self.pivots, self.corners, self.inverse = candidates[:1], np.empty((0, 0)), np.empty((0, 0))
        for point in candidates[1:]:
            apex = self.apexes(squared_distances(point[None], self.pivots))[0]
            if len(self.pivots) < most and apex[-1] ** 2 > LEAST_HEIGHT * (apex**2).sum():
                self.pivots = np.vstack([self.pivots, point])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.inverse = np.linalg.inv(self.corners)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates of points from their squared distances to the pivots; the last one is the height."""
        first = distances[:, :1].astype(float)
        along = (first + (self.corners**2).sum(axis=1) - distances[:, 1:]) / 2
        flat = along @ self.inverse.T
        return np.hstack([flat, np.sqrt(np.maximum(first - (flat**2).sum(axis=1, keepdims=True), 0))])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Whether each centre can be the nearest of a point, going by the bounds on its distance."""
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = flat + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = ROUNDING * ((apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1))
    return lower - slack <= (upper + slack).min(axis=1, keepdims=True)


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one in a tie, and the squared distance."""
    left = possible(apexes, simplex.apexes(squared_distances(centroids, simplex.pivots)))
    cluster, distance = np.zeros(len(x), dtype=np.int32), np.full(len(x), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(left[:, number])
        found = ((x[rows] - centroid) ** 2).sum(axis=1)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign vectors to ``count`` clusters after ``rounds`` rounds of moving the centroids.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, equally many in
    each). The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. A round assigns each vector to the nearest centroid,
    the one with the smaller number in a tie, and moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all) and
    ``centroid_sha256``, the digest of the centroid's components joined by
    commas. Vectors that are null, empty or hold nulls or numbers beyond
    ``matrices.LARGEST`` take no part; repeated rows count each time. With fewer
    vectors than ``count``, each is a first centroid.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").filter(usable(F.col("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = given.orderBy(order, "vec_id", "vector").limit(count + 2 * PIVOTS).collect()
    if not first:
        return given.select(
            "vec_id",
            F.lit(0).alias("cluster"),
            *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")),
            F.lit("").alias("centroid_sha256"),
        )
    candidates = np.array([row["vector"] for row in first], dtype=np.int64)
    centroids, simplex = candidates[:count], Simplex(candidates)
    width = candidates.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            apexes = simplex.apexes(squared_distances(x, simplex.pivots))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], to_bytes(x.astype("<i4")), to_bytes(apexes)], names=["vec_id", "numbers", "apex"])

    measured = stored(given.mapInArrow(measure, "vec_id long, numbers binary, apex binary"), "cluster-vectors")

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = from_bytes(batch["numbers"], "<i4").astype(np.int64)
        return x, *nearest(x, from_bytes(batch["apex"], "<f8"), centroids, simplex)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, cluster, _ = assign(batch)
        members = [x[cluster == number] for number in range(len(centroids))]
        return np.array([[len(m), *m.sum(axis=0)] for m in members])

    for _ in range(rounds):
        found = total(measured.select("numbers", "apex"), sums)
        moved = np.where(found[:, :1] > 0, found[:, 1:] // np.maximum(found[:, :1], 1), centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    labelled = stored(measured.mapInArrow(label, "vec_id long, cluster int, distance long"), "cluster-labels")
    inertia = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return labelled.select(
        "*",
        F.get(F.array(*(F.lit(inertia.get(i, 0)).cast("long") for i in range(len(digests)))), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"),
    )
