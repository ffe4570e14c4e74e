"""Ordered-sequence analyses per entity: best fixed-length stretch and longest streak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_stretch(df: DataFrame, key: str, order: Sequence[str], value: str, n: int = 90,
                 name: str = "best") -> DataFrame:
    """Largest sum of ``value`` over any ``n`` consecutive rows per key (shorter histories: all rows)."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(1 - n, 0)
    return df.select(key, F.sum(value).over(w).alias("_s")).groupBy(key).agg(F.max("_s").cast("long").alias(name))


def longest_streak(df: DataFrame, key: str, order: Sequence[str], condition: Column,
                   name: str = "longest_streak") -> DataFrame:
    """Longest run of consecutive rows meeting ``condition`` per key; NULL breaks a run; 0 if none.

    A running count of failing rows numbers the runs; the run's length is its count of passing rows.
    The grouping by (key, run) reuses the window's partitioning.
    """
    ok = F.coalesce(condition, F.lit(False))
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    runs = df.select(key, ok.alias("_ok"), F.sum(F.when(ok, 0).otherwise(1)).over(w).alias("_run"))
    per_run = runs.groupBy(key, "_run").agg(F.count_if("_ok").alias("_len"))
    return per_run.groupBy(key).agg(F.max("_len").cast("long").alias(name))


def with_next(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, part: Column, name: str) -> DataFrame:
    """``df`` with ``name``: ``value`` of the row that follows in the same ``by`` group; NULL for the last.

    ``part`` never falls along ``order``.  It cuts groups into parts that are sorted in tasks of their
    own, so one very long sequence is no single task; each part's last row takes the next part's first.
    """
    inside = Window.partitionBy(*by, "_part").orderBy(*order)
    rows = df.withColumn("_part", part).withColumns({
        name: F.lead(value).over(inside), "_first": F.first(value).over(inside), "_ends": F.lead(F.lit(True), 1, False).over(inside) == F.lit(False)})
    between = Window.partitionBy(*by).orderBy("_part")
    ends = rows.filter("_ends").withColumn(name, F.lead("_first").over(between))
    return rows.filter("not _ends").unionByName(ends).select(*df.columns, name)
