"""Approximate nearest neighbours by one bit per dimension of randomly rotated vectors.

A unit vector is rotated at random and only the signs of its components are kept, with the inner
product between the vector and its sign vector as correction.  For a query, popcounts of the packed
bits estimate the cosine with a known error; only vectors whose estimate plus error reaches the
query's k-th best cosine are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches, materialize
from dimfold.llm.vector_search import PROBES, matrix, search, unpack, usable

#: Bits per component of a query.
LEVELS = 4
#: Error bound in standard deviations of the estimate.
CERTAINTY = 3.0


def rotation(width: int, bits: int) -> np.ndarray:
    """A random orthonormal map from ``width`` to ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(41).normal(size=(bits, bits)))[0][:width]


class _Codes:
    """Scores are cosines in double precision."""

    def __init__(self, width: int) -> None:
        self.width, self.bits = width, 64 * max(1, -(-2 * width // 64))

    def load(self, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        n = rows.num_rows
        return {"id": rows.column("vec_id").to_numpy(), "kind": np.zeros(n), "fit": rows.column("fit").to_numpy(),
                "unit": unpack(rows.column("vector"), "<f8") if n else np.zeros((0, self.width)),
                "code": unpack(rows.column("code"), "<u8") if n else np.zeros((0, self.bits // 64), np.uint64)}

    def pairs(self, queries: dict, vectors: dict, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if "planes" not in queries:
            turned = queries["unit"] @ rotation(self.width, self.bits)
            low, step = turned.min(axis=1), np.ptp(turned, axis=1) / ((1 << LEVELS) - 1)
            steps = np.rint((turned - low[:, None]) / np.maximum(step, 1e-300)[:, None]).astype(np.uint8)
            queries["planes"] = [np.packbits(steps >> b & 1, axis=1, bitorder="little").view("<u8") for b in range(LEVELS)]
            queries["low"], queries["step"], queries["total"] = low, step, low * self.bits + step * steps.sum(axis=1)
        code, found = vectors["code"], []
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        error = CERTAINTY * np.sqrt((1 - vectors["fit"] ** 2) / vectors["fit"] ** 2 / (self.bits - 1))
        for i in range(0, len(least), 1024):
            rows = slice(i, i + 1024)
            weighed = sum((np.bitwise_count(plane[rows, None, w] & code[None, :, w]).astype(np.int32) << b)
                          for b, plane in enumerate(queries["planes"]) for w in range(code.shape[1]))
            inside = queries["low"][rows, None] * ones + queries["step"][rows, None] * weighed
            estimate = (2 * inside - queries["total"][rows, None]) / np.sqrt(self.bits) / vectors["fit"]
            q, v = np.nonzero(estimate + error >= least[rows, None])
            found.append((q + i, v))
        q, v = (np.concatenate([f[x] for f in found]) for x in (0, 1))
        scores = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", queries["unit"][q[i:i + 65536]], vectors["unit"][v[i:i + 65536]]) for i in range(0, len(q), 65536))])
        return q, v, scores


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, ``k`` others of large cosine, largest
    first and ties to the smaller vec_id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every row is indexed.  See ``vector_search.usable`` for the rows that take part; zero vectors
    take none, and vectors shorter than the longest count as filled up with zeros.
    """
    bound_batches(vectors.sparkSession, rows=4096)
    rows = usable(vectors).filter(F.exists("embedding", lambda x: x != 0))
    width = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    scorer = _Codes(width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width, scorer.bits)
        for batch in batches:
            unit = matrix(batch.column("embedding"), width)
            unit /= np.abs(unit).max(axis=1, keepdims=True)  # lengths of tiny or huge vectors stay finite
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            turned = unit @ turn
            codes = np.packbits(turned > 0, axis=1, bitorder="little")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.abs(turned).sum(axis=1) / np.sqrt(scorer.bits)),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array([u.tobytes() for u in unit.astype("<f8")], pa.binary())],
                ["vec_id", "fit", "code", "vector"])

    index = materialize(rows.mapInArrow(encode, "vec_id long, fit double, code binary, vector binary"), "codes")
    share = max(1, index.count() // (2 * PROBES))  # about twice as many as wanted, from all tasks
    return search(index, index.filter(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(PROBES), scorer, every, k, "double")
