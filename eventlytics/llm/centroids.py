"""Exact k-means over whole-number vectors, with a vector approximation file.

Each dimension is cut into cells that hold about equally many values, and a vector's
approximation is its cell numbers, half a byte each.  For every centroid a lookup table
gives the least and the greatest squared distance that a cell allows in its dimension; their
sums bound the distance of a vector from its approximation alone.  Only where the
intervals of several centroids overlap are full vectors fetched and measured.

The bounds hold for every vector, so the cells change the speed and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlytics.session import ensure_checkpoint_dir

CELLS = 16
TOGETHER = 2048


def cell_edges(vectors: DataFrame, width: int) -> np.ndarray:
    """Ends of the cells of each dimension, from the smallest value to the largest, as one row per dimension."""
    inner = F.percentile_approx("value", [i / CELLS for i in range(1, CELLS)], 1000)
    found = vectors.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(
        F.min("value").alias("low"), inner.alias("inner"), F.max("value").alias("high"))
    edges = np.zeros((width, CELLS + 1), np.int64)
    for row in found.collect():  # one row per dimension
        edges[row.place] = [row.low, *row.inner, row.high]
    return edges


def approximate(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Cell numbers of vectors, two to a byte; an odd last dimension has a byte of its own."""
    cells = np.zeros((len(vectors), len(edges) + len(edges) % 2), np.uint8)
    for place, ends in enumerate(edges):
        cells[:, place] = np.searchsorted(ends[1:-1], vectors[:, place], side="right")
    return cells[:, ::2] + CELLS * cells[:, 1::2]


class Distances:
    """Nearest centroids of approximated vectors."""

    def __init__(self, centroids: np.ndarray, edges: np.ndarray):
        self.centroids = centroids
        below, above = edges[:, :-1] - centroids[:, :, None], centroids[:, :, None] - edges[:, 1:]
        self.least = self._table(np.maximum(np.maximum(below, above), 0) ** 2)
        self.most = self._table(np.maximum(np.abs(below), np.abs(above)) ** 2)

    @staticmethod
    def _table(squares: np.ndarray) -> np.ndarray:
        """Sums for each byte of an approximation, its 256 values and each centroid."""
        squares = np.concatenate([squares, np.zeros((len(squares), squares.shape[1] % 2, CELLS), np.int64)], 1).transpose(1, 2, 0)
        return (squares[1::2, :, None] + squares[::2, None, :]).reshape(len(squares) // 2, CELLS * CELLS, -1)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the smaller one of equally near ones."""
        least, most = (np.zeros((len(cells), len(self.centroids)), np.int64) for _ in range(2))
        for byte, (low, high) in enumerate(zip(self.least, self.most)):
            least += low[cells[:, byte]]
            most += high[cells[:, byte]]
        possible = least <= most.min(1, keepdims=True)
        found = possible.argmax(1)
        unsure = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        measured = np.full((len(unsure), len(self.centroids)), np.iinfo(np.int64).max)
        measured[row, centroid] = self.measure(vectors, unsure[row], centroid)
        found[unsure] = measured.argmin(1)
        return found

    def measure(self, vectors: np.ndarray, rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Exact squared distances of chosen vectors to one centroid each."""
        out = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), 8 * TOGETHER):
            some = slice(start, start + 8 * TOGETHER)
            out[some] = ((vectors[rows[some]] - self.centroids[centroids[some]]) ** 2).sum(1)
        return out


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, approximations and full vectors of some rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), TOGETHER):
            some = batch.slice(start, TOGETHER)
            cells = np.frombuffer(b"".join(some.column("cells").to_pylist()), np.uint8).reshape(len(some), -1)
            yield some.column("vec_id"), cells, _matrix(some.column("vector"), width)


def cluster(vectors: DataFrame, width: int, order: Column, k: int = 40, rounds: int = 5) -> DataFrame:
    """Clusters of all vectors of (vec_id long, vector array<long>) after ``rounds`` of k-means.

    The first centroids are the ``k`` vectors that come first by ``order`` (all, if there are
    fewer).  A round assigns every vector to its nearest centroid, ties to the smaller number, and moves
    each centroid that has vectors to their mean, rounded down.  Result: vec_id, cluster,
    distance (squared), cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid.  Rows without an id, and vectors that are null, hold nulls or have another
    length than ``width`` take no part; repeated rows all count.  Squared distances must fit a long.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") == width) & whole).select("vec_id", "vector")
    first = vectors.orderBy(order, "vector").limit(k).collect()
    edges = cell_edges(vectors, width)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = approximate(_matrix(batch.column("vector"), width), edges)
            yield batch.append_column("cells", pa.array([row.tobytes() for row in cells], pa.binary()))

    stored = vectors.mapInArrow(with_cells, "vec_id long, vector array<long>, cells binary").checkpoint()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(stored, centroids, edges)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = Distances(centroids, edges)
        for ids, cells, full in _parts(batches, width):
            found = distances.nearest(cells, full)
            yield pa.record_batch({"vec_id": ids, "cluster": found.astype(np.int32), "distance": distances.measure(full, np.arange(len(full)), found)})

    assigned = stored.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(c, inertia, sum(sums.values()), centroids[c].tolist()) for c, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(stored: DataFrame, centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The centroids after one round; tasks send one row per cluster and dimension, and these are added up by Spark."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances, total, count = Distances(centroids, edges), np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, cells, full in _parts(batches, width):
            found = distances.nearest(cells, full)
            order = np.argsort(found, kind="stable")
            held, starts = np.unique(found[order], return_index=True)
            total[held] += np.add.reduceat(full[order], starts)
            count += np.bincount(found, minlength=k)
        cluster, place = np.indices((k, width), np.int32).reshape(2, -1)
        yield pa.record_batch({"cluster": cluster, "place": place, "total": total.ravel(), "vectors": np.repeat(count, width)})

    moved = centroids.copy()
    added = stored.mapInArrow(sums, "cluster int, place int, total long, vectors long").groupBy("cluster", "place").agg(
        F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).where("vectors > 0")
    for row in added.collect():  # one row per centroid and dimension
        moved[row.cluster, row.place] = row.total // row.vectors
    return moved
