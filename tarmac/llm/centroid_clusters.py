"""Clusters whole-number vectors around centroids, with a vector approximation file.

Each vector is also kept as a few bits per component: the cell that the component lies in. For a centroid, a table tells
how near and how far a component can be in each cell; summed up, these bound the distance from the cells alone. Most
vectors then have one centroid that is surely nearest. Only where bounds of several centroids overlap are the full vectors
fetched and measured, and only against these centroids. Beyond that, full vectors only enter the means, and the distance from
the centroid that they end up with. All sums are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

SCALE = 256
# Larger components would let squared distances pass 64 bits.
LARGEST = 1 << 27
CELLS = 16
# Vectors looked at to place the edges of cells, which changes speed only, and vectors measured at a time.
EDGE_SAMPLE = 1000
BLOCK = 4096


def whole_vectors(rows: DataFrame, size: int) -> DataFrame:
    """The columns vec_id and vector: components times 256, rounded down, of vectors with `size` usable components."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    whole = F.when((F.size("embedding") == size) & usable, scaled)
    return rows.select("vec_id", whole.cast("array<int>").alias("vector")).where("vector IS NOT NULL")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


@dataclass
class Cells:
    """The edges of the cells of each component: the least value, the inner edges and one more than the largest value."""

    edges: np.ndarray

    @classmethod
    def place(cls, sample: np.ndarray, least: int, largest: int) -> Cells:
        """Cells that hold about as many of the sampled vectors each, and reach over all values."""
        inner = np.quantile(sample, np.linspace(0, 1, CELLS + 1)[1:-1], axis=0, method="nearest").T
        ends = np.full((len(inner), 1), 1)
        return cls(np.hstack([ends * least, inner, ends * (largest + 1)]))

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, two components a byte."""
        cell = [np.searchsorted(edges[1:-1], column, "right") for edges, column in zip(self.edges, vectors.T, strict=True)]
        return (np.array(cell[::2]) * CELLS + np.array(cell[1::2])).T.astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> np.ndarray:
        """The least and the largest squared distance for each two components, byte of cells and centroid."""
        low, high = self.edges[:, :-1, None], self.edges[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        near = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        far = np.maximum(np.abs(at - low), np.abs(at - high)) ** 2
        both = np.concatenate([near, far], axis=2)
        pairs = both[::2, :, None, :] + both[1::2, None, :, :]
        return pairs.reshape(len(pairs), CELLS * CELLS, -1)


def nearest(vectors: np.ndarray, packed: np.ndarray, centroids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smaller of equally near ones."""
    bounds = np.zeros((len(packed), 2 * len(centroids)), np.int64)
    for pair, cells in zip(table, packed.T, strict=True):
        bounds += pair[cells]
    near, far = np.hsplit(bounds, 2)
    possible = near <= far.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    unsure = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[unsure])
    distance = np.full(possible[unsure].shape, np.iinfo(np.int64).max)
    for part in np.array_split(np.arange(len(row)), len(row) // BLOCK + 1):
        gap = vectors[unsure[row[part]]] - centroids[centroid[part]]
        distance[row[part], centroid[part]] = np.einsum("ij,ij->i", gap, gap)
    found[unsure] = distance.argmin(axis=1)
    return found


def assign(vectors: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """The columns vec_id, cluster and distance (squared) of every vector."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, full, cluster in clustered(batches, cells, centroids):
            gap = full - centroids[cluster]
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(np.einsum("ij,ij->i", gap, gap))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(measure, "vec_id long, cluster int, distance long")


def clustered(batches: Iterator[pa.RecordBatch], cells: Cells, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, full vectors and clusters, a block at a time."""
    table, size = cells.bounds(centroids), centroids.shape[1]
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            full = matrix(part.column("vector"), size)
            packed = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(full), -1)
            yield part.column("vec_id"), full, nearest(full, packed, centroids, table)


def moved_centroids(vectors: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The means of the vectors nearest to each centroid, rounded down; a centroid without vectors stays.

    Every task adds up its own vectors, so one row a centroid and task is shuffled.
    """
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for _, full, cluster in clustered(batches, cells, centroids):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present, :-1] += np.add.reduceat(full[order], first, axis=0)
            sums[:, -1] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster int, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size + 1)]).alias("sums"))
    moved = centroids.copy()
    for cluster, sums in totals.collect():
        if sums[-1]:
            moved[cluster] = [total // sums[-1] for total in sums[:-1]]
    return moved


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The columns vec_id, cluster and distance of every usable vector, stored, and the final centroids.

    `rows` has vec_id and embedding; `size` is even. Vectors count if they have `size` components, none null, infinite, not
    a number or beyond half a million. The centroids start as the `k` vectors whose ids have the smallest seeded hashes, or
    all if there are fewer; repeated rows count each time. Each round moves the centroids to the means of their vectors.
    Without vectors there are no centroids and no rows.
    """
    whole = whole_vectors(rows, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order, "vector").limit(max(k, EDGE_SAMPLE)).select("vector").collect()
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    sample = np.array([row["vector"] for row in first], np.int64)
    least, largest = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    cells = Cells.place(sample, least, largest)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in cells.pack(matrix(batch.column("vector"), size))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed, pa.binary())], ["vec_id", "vector", "cells"])

    vectors = stored(whole.mapInArrow(approximate, "vec_id long, vector array<int>, cells binary"), "vectors")
    centroids = sample[:k]
    for _ in range(rounds):
        centroids = moved_centroids(vectors, cells, centroids)
    return stored(assign(vectors, cells, centroids), "clusters"), centroids


def by_cluster(values: Sequence[int | str]) -> Column:
    """The value of a row's cluster."""
    return F.get(F.array(*[F.lit(value) for value in values]), F.col("cluster"))
