"""k-means over whole-number vectors, searching centroids by n-simplex projection.

A few spread-out vectors serve as pivots.  Their mutual distances fix a simplex; every
vector's distances to them, measured once, make it the apex above that simplex.  Between
two such apexes the true distance has a lower bound (both on the same side) and an upper
bound (on opposite sides), from a handful of coordinates.  A centroid whose lower bound
exceeds the least upper bound can't be nearest; the others are compared exactly, in whole
numbers, so results don't depend on partitioning or rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from grantscape.storage import materialize, new_run_dir

#: Rows compared with all centroids at once.
ROWS = 8192
#: Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 26
#: Share of the squared distances that rounding may falsify in a bound.
SLACK = 1e-6


class Simplex:
    """Places vectors above a simplex of pivots by nothing but their distances to them."""

    def __init__(self, vectors: np.ndarray, most: int):
        """Picks up to ``most`` pivots, each the vector highest above the simplex of those before."""
        vectors = vectors.astype(float)
        self.pivots, corners = vectors[:1], np.zeros((1, 0))
        self.corners, self.inverse = corners, np.zeros((0, 0))
        while len(self.pivots) < min(most, len(vectors)):
            apexes = self.apexes(vectors)
            highest = int(np.argmax(apexes[:, -1]))
            if apexes[highest, -1] <= 0.01 * np.sqrt((apexes ** 2).sum(axis=1).max()):
                break  # the rest lies in the plane of the pivots
            self.pivots = np.vstack((self.pivots, vectors[highest]))
            self.corners = np.vstack((np.pad(self.corners, ((0, 0), (0, 1))), apexes[highest]))
            self.inverse = np.linalg.inv(self.corners[1:])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of coordinates per vector; the last is its height above the simplex."""
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(float)
        base = (squares[:, :1] - squares[:, 1:] + (self.corners[1:] ** 2).sum(axis=1)) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(axis=1), 0))
        return np.column_stack((base, height))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (ties: the smaller number) and its squared distance."""
    tops = simplex.apexes(centroids)
    lower = np.stack([((apexes - top) ** 2).sum(axis=1) for top in tops], axis=1)
    upper = lower + 4 * apexes[:, -1:] * tops[:, -1]
    slack = SLACK * (1 + (apexes ** 2).sum(axis=1) + (tops ** 2).sum(axis=1).max())
    possible = lower <= (upper.min(axis=1) + slack)[:, None]
    cluster, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x); rows of another size, or with a null or non-finite component, go."""
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size(x) == size) & finite).select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten()).astype(kind, copy=False).reshape(len(column), -1)


def _with_apexes(rows: DataFrame, simplex: Simplex) -> DataFrame:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            vectors = _matrix(batch.column("vector"), np.int64)
            if np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"a component is {LARGEST} or more after scaling; use a smaller scale")
            apexes = simplex.apexes(vectors)
            lists = lambda values, width: pa.ListArray.from_arrays(np.arange(0, width * len(vectors) + 1, width, dtype=np.int32), values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists(vectors.astype(np.int32), vectors.shape[1]), lists(apexes, apexes.shape[1])], ["vec_id", "vector", "apex"])

    return rows.mapInArrow(placed, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector array<int>, apex array<double>")


def _sums(rows: DataFrame, centroids: np.ndarray, simplex: Simplex) -> dict[int, list[int]]:
    """Per non-empty cluster the number of vectors, then the sum of each component."""
    k, size = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            vectors = _matrix(batch.column("vector"), np.int64)
            cluster, _ = nearest(vectors, _matrix(batch.column("apex"), float), centroids, simplex)
            for number in np.unique(cluster):
                members = vectors[cluster == number]
                total[number] += [len(members), *members.sum(axis=0)]
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = rows.select("vector", "apex").mapInArrow(partial, "cluster int, sums array<long>")
    sums = parts.groupBy("cluster").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 1))).alias("sums"))
    return {r.cluster: r.sums for r in sums.collect()}  # at most k rows


@dataclass
class Clusters:
    """``members``: ``vec_id``, ``cluster`` and squared ``distance`` of every vector kept; ``centroids``: by number."""

    members: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, vec_id: str = "vec_id", embedding: str = "embedding",
                    size: int = 64, scale: int = 64, pivots: int = 16, order: Column | None = None) -> Clusters:
    """Cluster the vectors of ``size`` components around ``k`` centroids.

    The first ``k`` vectors by ``order`` (else by a hash of their ids) start as centroids.
    Each round assigns every vector to the nearest one, then moves each centroid to the
    floor of its vectors' mean; a centroid without vectors stays.  Null ids are ordered
    last and ties by their components; repeated rows count each; with fewer than ``k``
    vectors there are as many clusters as vectors, with none the result is empty.
    """
    rows = whole_vectors(vectors, vec_id, embedding, size, scale)
    order = F.sha2(F.col("vec_id").cast("string"), 256) if order is None else order
    centroids = np.array([r.vector for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return Clusters(rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    simplex = Simplex(centroids, pivots)
    placed = materialize(_with_apexes(rows, simplex), new_run_dir(vectors.sparkSession, "simplex_clusters"))
    for _ in range(rounds):
        for number, (n, *sums) in _sums(placed, centroids, simplex).items():
            centroids[number] = [x // n for x in sums]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            cluster, distance = nearest(_matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), float), centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    members = placed.mapInArrow(assigned, f"vec_id {placed.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
    return Clusters(members, centroids.tolist())
