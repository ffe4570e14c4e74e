"""Joins to dimension and lookup tables with an explicit size check before broadcasting.

A dimension is broadcast only when a count proves it small; beyond the bound the same join runs
as a shuffled join (and adaptive execution may still convert it with measured sizes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows below which a dimension or lookup side is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``; broadcast ``dim`` only when it has at most ``max_rows`` rows."""
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        return fact.join(dim, on, how)
    small = dim.count() <= max_rows
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def join_sort_merge(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """A shuffled sort-merge join, whatever the sides' sizes."""
    return left.join(right.hint("merge"), on, how)


def with_best(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its maximum; every tie is kept.

    The maximum is a one-row aggregate, so broadcasting it is bounded by construction.
    """
    best = df.agg(F.max(measure).alias("_best"))
    return df.join(F.broadcast(best), F.col(measure) == F.col("_best"), "inner").drop("_best")


def join_interval(fact: DataFrame, history: DataFrame, on: dict[str, str], at: str, start: str, end: str,
                  columns: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``fact`` with ``columns`` of the ``history`` row of its key whose interval holds ``at``.

    ``on`` maps key columns of ``fact`` to those of ``history``; intervals from ``start`` to ``end``,
    both included, do not overlap within a key.  Rows without a match get NULLs.  A key's intervals are
    gathered into one array first, so the join is on equal keys and gives one row per row of ``fact``.
    """
    runs = history.groupBy(*[F.col(h).alias(f"_{f}") for f, h in on.items()]).agg(
        F.collect_list(F.struct(F.col(start).alias("_start"), F.col(end).alias("_end"), *columns)).alias("_runs"))
    small = runs.count() <= max_rows
    same_key = [F.col(f) == F.col(f"_{f}") for f in on]
    joined = fact.join(F.broadcast(runs) if small else runs, same_key, "left")
    match = F.get(F.filter("_runs", lambda r: (r["_start"] <= F.col(at)) & (F.col(at) <= r["_end"])), F.lit(0))
    return joined.withColumn("_match", match).select(*fact.columns, *[F.col("_match")[c].alias(c) for c in columns])


def fill_from_latest(rows: DataFrame, key: str, at: str, value: str, filled: str, seen: str,
                     block: str = "minute", rows_per_task: int = 250_000) -> DataFrame:
    """The rows without ``value``, with the value their ``key`` last had at or before ``at``.

    ``filled`` is that (integer) value, the smallest if several share the latest time, and ``seen`` its
    time; both are NULL if there is none, or if the row's key or time is NULL.  Rows are compared only
    within a ``block`` of time; what earlier blocks hand on is one value each.  So a key with very many
    rows is spread over tasks, and tasks get about ``rows_per_task`` rows however many there are.
    """
    others = [c for c in rows.columns if c != value]
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    tasks = rows.count() // rows_per_task + 1
    # The complement turns the order around, so that the largest pair has the smallest value.
    latest = F.when(F.col(value).isNotNull(), F.struct(F.col(at).alias("at"), F.bitwise_not(value).alias("inverse")))
    # Rows that have a value only serve to find it, so their other columns stay behind.
    returned = {c: F.when(F.col(value).isNull(), F.col(c)) for c in others if c not in (key, at)}
    # Dealing comes before any sort or aggregate, as the tasks that read the rows may get any number of them.
    blocks = rows.filter(placed).withColumns(returned | {"_block": F.date_trunc(block, at), "_latest": latest}).repartition(tasks, key, "_block")
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (blocks.groupBy(key, "_block").agg(F.max("_latest").alias("_latest"), F.bool_or(F.col(value).isNull()).alias("_asks"))
                 .repartition(tasks, key).withColumn("_before", F.max("_latest").over(earlier))
                 .filter("_asks").select(key, "_block", "_before"))
    # The frame of an ordered window ends with the rows of the same time.
    within = blocks.withColumn("_within", F.max("_latest").over(Window.partitionBy(key, "_block").orderBy(at)))
    found = within.filter(F.col(value).isNull()).join(handed_on, [key, "_block"]).withColumn("_found", F.coalesce("_within", "_before"))
    matched = found.select(*others, F.bitwise_not("_found.inverse").alias(filled), F.col("_found.at").alias(seen))
    unplaced = rows.filter(F.col(value).isNull() & ~placed)
    return matched.unionAll(unplaced.select(*others, F.lit(None).cast(rows.schema[value].dataType), F.lit(None).cast(rows.schema[at].dataType)))
