"""Searches of a vector table for many queries at once, in blocks.

A block of queries of bounded size goes to every task; each task reads its share of the vectors
once and keeps the ``k`` best of them for each query; the tasks' finds are ranked together.  The
scorers decide which vectors are worth an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.tables import bound_batches, materialize

#: Queries that are broadcast together.
BLOCK = 8192
#: Vectors that give every task a first lower bound of each query's k-th best score.
PROBES = 512


class Scorer(Protocol):
    """``load`` turns packed rows into arrays; ``pairs`` gives query and vector positions, with exact
    scores, of at least all pairs that reach the queries' ``least`` scores."""

    def load(self, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]: ...

    def pairs(self, queries: dict, vectors: dict, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]: ...


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles), one row per vec_id.

    Rows whose id or vector is null, and vectors with null or non-finite components, are left out;
    of several vectors with one id the smallest counts.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(value).alias("embedding"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an array column; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def unpack(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Rows of equally long binary values."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < k]


def _search_batches(batches: Iterator, scorer: Scorer, queries: dict, probes: dict, k: int) -> tuple:
    n = len(queries["id"])
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries["kind"].dtype))

    def take(vectors: dict, least: np.ndarray, found: tuple) -> tuple:
        q, v, scores = scorer.pairs(queries, vectors, least)
        other = queries["id"][q] != vectors["id"][v]
        merged = tuple(np.concatenate(x) for x in zip(found, (q[other], vectors["id"][v[other]], scores[other])))
        keep = best(*merged, k)
        return tuple(x[keep] for x in merged)

    def bound(found: tuple, least: np.ndarray) -> np.ndarray:
        """Where a query has k finds, the lowest of them is the least score that still counts."""
        full = np.flatnonzero(np.bincount(found[0], minlength=n) == k)
        lowest = np.full(n, np.inf)
        np.minimum.at(lowest, found[0], found[2])
        least = least.copy()
        least[full] = np.maximum(least[full], lowest[full])
        return least

    least = np.full(n, -np.inf)
    if len(probes["id"]):
        least = bound(take(probes, least, found), least)
    for batch in batches:
        vectors = scorer.load(batch)
        for i in range(0, len(vectors["id"]), 512):
            part = {name: x[i:i + 512] for name, x in vectors.items()}
            found = take(part, least, found)
            least = bound(found, least)
    return found


def search(index: DataFrame, probes: DataFrame, scorer: Scorer, every: int, k: int, score: str) -> DataFrame:
    """The ``k`` best vectors of ``index`` for its rows whose vec_id is divisible by ``every``.

    ``probes`` is a small part of the index (``PROBES`` rows are read at most).  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (of type ``score``).  A query never finds
    its own id; if there are fewer than ``k`` others, it finds them all.
    """
    spark = index.sparkSession
    bound_batches(spark, rows=4096)
    queries = index.filter(F.col("vec_id") % every == 0)
    blocks = max(1, -(-queries.count() // BLOCK))
    first = scorer.load(probes.limit(PROBES).toArrow())
    rounds = []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast((scorer, scorer.load(rows), first))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer, loaded, first = shared.value
            if len(loaded["id"]):
                q, ids, scores = _search_batches(batches, scorer, loaded, first, k)
                yield pa.RecordBatch.from_arrays([pa.array(loaded["id"][q]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        rounds.append(materialize(index.mapInArrow(scan, f"query_id long, vec_id long, score {score}"), "found"))
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionAll, rounds).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
