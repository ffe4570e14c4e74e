"""Centroid clustering of integer vectors, with a table of pivot distances to skip centroids.

Every vector's distances to a few fixed pivots are computed once and stored beside it.  By the triangle
inequality, a vector and a centroid are at least as far apart as their distances to any pivot differ.
Each round compares these differences first; only centroids that may still be nearest get an exact
distance, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches, materialize
from dimfold.llm.vector_search import matrix, unpack

#: Vectors that are compared with all centroids at once.
ROWS = 1024


@dataclass(frozen=True)
class Clustering:
    """``assigned``: ``vec_id``, ``cluster``, ``distance`` (squared).  ``centroids``: one row each."""

    assigned: DataFrame
    centroids: np.ndarray


def _integers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x).  Raises ValueError where a squared distance could pass 64 bits."""
    scaled = np.floor(scale * values)
    most = int(2 ** 30.5 / max(1, values.shape[1]) ** 0.5)
    if scaled.size and np.abs(scaled).max() > most:
        raise ValueError(f"components of {most / scale:g} and more give distances beyond 64 bits")
    return scaled.astype(np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` and ``b``, pair by pair."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every vector to every pivot."""
    return np.stack([np.sqrt(_squared(vectors, p[None]).astype(float)) for p in pivots], axis=1)


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every vector's nearest centroid, ties to the smaller number.

    ``table`` has the vectors' distances to the pivots.
    """
    own = to_pivots(centroids, pivots)
    apart = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(apart, np.abs(table[:, p, None] - own[None, :, p]), out=apart)
    rows = np.arange(len(vectors))
    found = np.full(apart.shape, np.iinfo(np.int64).max)
    first = apart.argmin(axis=1)
    found[rows, first] = _squared(vectors, centroids[first])
    # Square roots are rounded, so a centroid is skipped only if its bound is clearly too large.
    slack = 1e-9 * (1 + table.max(axis=1, initial=0) + own.max(initial=0))
    left = apart <= (np.sqrt(found[rows, first].astype(float)) + slack)[:, None]
    left[rows, first] = False
    v, c = np.nonzero(left)
    found[v, c] = _squared(vectors[v], centroids[c])
    chosen = found.argmin(axis=1)
    return chosen, found[rows, chosen]


def cluster(vectors: DataFrame, width: int = 64, scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> Clustering:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) whose vector has ``width`` components.

    Components x count as floor(scale * x).  Rows with a null id, and vectors with null or non-finite
    components, are left out; rows that repeat an id are vectors of their own.  The ``k`` vectors whose
    ids have the smallest SHA-256 (of ``seed:vec_id``) are the first centroids, and the pivots.  Each
    round assigns all vectors and replaces every centroid that has any by the floor of their mean; then
    they are assigned once more.  With fewer than ``k`` vectors there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    bound_batches(spark, rows=4096)
    value = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") == width) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")).filter("vec_id is not null").filter(usable)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    ids = [r.vec_id for r in kept.select("vec_id", order.alias("order")).distinct().orderBy("order").limit(k).collect()]
    rows = kept.filter(F.col("vec_id").isin(ids)).withColumn("order", order).orderBy("order", "embedding").limit(k).toArrow() if ids else None
    pivots = _integers(matrix(rows.column("embedding").combine_chunks(), width), scale) if rows is not None else np.zeros((0, width), np.int64)

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _integers(matrix(batch.column("embedding"), width), scale)
            table = to_pivots(whole, pivots) if len(whole) else np.zeros((0, k))
            packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (whole.astype("<i4"), table.astype("<f8"))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed], ["vec_id", "vector", "pivots"])

    stored = materialize(kept.mapInArrow(tabulate, "vec_id long, vector binary, pivots binary"), "pivots")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            whole = unpack(part.column("vector"), "<i4").astype(np.int64)
            yield part, whole, *nearest(whole, unpack(part.column("pivots"), "<f8"), centroids, pivots)

    def sums_of(centroids: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts the vectors
            for batch in batches:
                for _, whole, chosen, _ in assigned(batch, centroids):
                    np.add.at(total, chosen, np.pad(whole, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

        return sums

    def labels_of(centroids: np.ndarray):
        def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, _, chosen, distance in assigned(batch, centroids):
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

        return labels

    centroids = pivots
    for _ in range(rounds if len(pivots) else 0):
        # One row per centroid and component, however many vectors there are.
        cells = stored.mapInArrow(sums_of(centroids), "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(centroids.shape[0] * (width + 1), np.int64)
        total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
        total = total.reshape(-1, width + 1)
        size = total[:, -1:]
        centroids = np.where(size > 0, total[:, :-1] // np.maximum(size, 1), centroids)
    return Clustering(materialize(stored.mapInArrow(labels_of(centroids), "vec_id long, cluster int, distance long"), "clusters"), centroids)
