"""Deduplication: drop exact copies, or keep one row per key.

Both forms are a single hash aggregation with map-side partial aggregation, so a key that holds
a large share of the rows is reduced inside each task before the shuffle instead of landing
whole in one task (which a ``row_number`` window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row (or per distinct value of ``columns``); NULL equals NULL."""
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def distinct_by_partition(df: DataFrame, partition: str, rows_per_task: int = 250_000) -> DataFrame:
    """The distinct rows of ``df``, laid out for a write partitioned by ``partition``, in one shuffle.

    Tasks take ranges of ``partition`` and, within one value, of a hash of the row.  Equal rows have equal
    hashes and so meet in one task, tasks get about ``rows_per_task`` rows however many a value has, and
    each writes to few partitions.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    dealt = hashed.repartitionByRange(df.count() // rows_per_task + 1, partition, "_hash")
    return dealt.dropDuplicates().select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (ascending), remaining columns breaking ties.

    ``order_by`` entries may be expressions (for example ``-F.col("x")`` for descending numbers).
    The survivor is the minimum of a struct of (order, rest), so the choice is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    winner = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return winner.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)
