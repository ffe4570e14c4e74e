"""Exact top-k inner products: longest vectors first, partial sums after an SVD rotation.

The rotation gathers most of the vectors' length in the first dimensions.  The inner product of
those, plus the product of the two remaining lengths (Cauchy-Schwarz), bounds the whole product;
only pairs whose bound reaches the query's k-th best score are computed in full.  Where that leaves
many pairs, one matrix product in floating point sorts out those that miss the score after all, and
only the others are computed as integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches, materialize
from dimfold.llm.vector_search import PROBES, matrix, search, unpack, usable

SCALE = 256
#: Vectors of this length or more could have inner products beyond 64 bits.
LONGEST = 2 ** 31.5
#: Share of open pairs from which one matrix product costs less than a product for each pair.
MANY = 1 / 32


class _Products:
    """Scores are integer inner products of floor(SCALE * x); pairs beaten by ``k`` others may be left out."""

    def __init__(self, rotation: np.ndarray, k: int) -> None:
        self.rotation, self.head, self.k = rotation, max(1, len(rotation) // 4), k

    def load(self, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        whole = unpack(rows.column("vector"), "<i8") if rows.num_rows else np.zeros((0, len(self.rotation)), np.int64)
        turned = whole @ self.rotation
        return {"id": rows.column("vec_id").to_numpy(), "whole": whole, "head": turned[:, :self.head], "kind": np.zeros(len(whole), np.int64),
                "rest": np.linalg.norm(turned[:, self.head:], axis=1), "length": np.linalg.norm(turned, axis=1)}

    def pairs(self, queries: dict, vectors: dict, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        longest = vectors["length"].max(initial=0)
        slack = 1 + 1e-9 * queries["length"] * longest  # rounding of the rotated sums
        open_ = np.flatnonzero(queries["length"] * longest + slack >= least)
        reached = (queries["head"][open_] @ vectors["head"].T + np.outer(queries["rest"][open_], vectors["rest"])
                   >= (least - slack)[open_, None])
        if np.count_nonzero(reached) > MANY * reached.size:
            open_ = open_[reached.any(axis=1)]
            reached = self._reached(queries["whole"][open_], vectors["whole"], least[open_], slack[open_])
        q, v = np.nonzero(reached)
        q = open_[q]
        scores = np.concatenate([np.zeros(0, np.int64), *(
            np.einsum("ij,ij->i", queries["whole"][q[i:i + 65536]], vectors["whole"][v[i:i + 65536]]) for i in range(0, len(q), 65536))])
        return q, v, scores

    def _reached(self, queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Which products may reach ``least`` and the query's ``k`` best among these vectors."""
        products = queries.astype(float) @ vectors.T.astype(float)
        if len(vectors) > self.k:
            # One of the k + 1 highest may be the query's product with itself.
            least = np.maximum(least, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1])
        return products >= (least - slack)[:, None]


def top_inner_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the ``k`` others of highest integer
    inner product, ties to the smaller vec_id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components x count as floor(256 x).  See ``vector_search.usable`` for the rows that take part;
    vectors shorter than the longest count as filled up with zeros.  An empty table gives no rows.  A
    vector so long that a product could pass 64 bits (``LONGEST``) raises a ValueError.
    """
    bound_batches(vectors.sparkSession, rows=4096)
    rows = usable(vectors)
    width = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * matrix(batch.column("embedding"), width))
            lengths = np.linalg.norm(values, axis=1)
            if not (lengths < LONGEST).all():
                raise ValueError("inner products of these vectors could pass 64 bits")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(lengths), pa.array([r.tobytes() for r in values.astype("<i8")], pa.binary())],
                ["vec_id", "length", "vector"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = unpack(batch.column("vector"), "<i8").astype(float) if batch.num_rows else np.zeros((0, width))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    index = rows.mapInArrow(whole, "vec_id long, length double, vector binary")
    index = materialize(index.repartitionByRange(F.col("length").desc()).sortWithinPartitions(F.col("length").desc()), "lengths")
    # The right singular vectors of all vectors are the eigenvectors of their (small) Gram matrix.
    cells = index.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    rotation = np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]
    n, lengths = index.agg(F.count("*"), F.percentile_approx("length", [1 - 2.0 ** -i for i in range(40)], 1000)).first()
    # Among the longest vectors, about twice as many as wanted; they only give first bounds.
    long_enough = lengths[min(39, int(math.log2(max(1.0, n / (2 * PROBES)))))] if n else 0.0
    return search(index, index.filter(F.col("length") >= long_enough).limit(PROBES), _Products(rotation, k), every, k, "long")
