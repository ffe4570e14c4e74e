"""Type-2 slowly changing dimensions: runs of unchanged tracked values with inclusive ends.

``scd2_backfill`` cuts each entity's ordered snapshots into maximal runs of equal tracked values
(NULL equals NULL).  The change flag and the running run id are two windows over the same
partitioning, and the final grouping by (key, run id) reuses it, so the job has one shuffle.

``scd2_step`` extends the entities' open runs by one period with one full outer join to the new
snapshot; ``scd2_incremental`` does so for a whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start: str = "start",
    end: str = "end",
    current: str = "current",
    carry: Sequence[str] = (),
) -> DataFrame:
    """History rows ``(keys, carry, tracked, start, end, current)`` from snapshots up to ``as_of``.

    ``carry`` columns are descriptive (constant per key) and taken from the latest snapshot.
    A, B, A gives three runs; a missing period does not break a run.
    """
    keys, tracked = list(keys), list(tracked)
    snaps = snapshots.filter(F.col(period) <= as_of)
    w = Window.partitionBy(*keys).orderBy(period)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    flagged = snaps.withColumn(
        "_changed",
        F.when(F.row_number().over(w) == 1, F.lit(1)).when(changed, F.lit(1)).otherwise(F.lit(0)),
    ).withColumn("_run", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = flagged.groupBy(*keys, "_run").agg(
        F.min(period).alias(start),
        F.max(period).alias(end),
        F.max_by(F.struct(*[F.col(c) for c in list(carry) + tracked]), F.col(period)).alias("_v"),
    )
    return runs.select(
        *keys,
        *[F.col("_v")[c].alias(c) for c in carry],
        *[F.col("_v")[c].alias(c) for c in tracked],
        F.col(start).cast("int").alias(start),
        F.col(end).cast("int").alias(end),
        F.lit(as_of).cast("int").alias(current),
    )


def scd2_incremental(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    new_period: int,
    start: str = "start",
    end: str = "end",
    current: str = "current",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Extend ``history`` to ``new_period`` with the snapshot of that period.

    Each key's open run is its row with the latest end.  Every row gets the new ``current``.
    """
    keys = list(keys)
    values = [*carry, *tracked, start, end]
    latest = Window.partitionBy(*keys).orderBy(F.col(end).desc())
    ranked = history.withColumn("_rn", F.row_number().over(latest))
    closed = ranked.filter(F.col("_rn") > 1).drop("_rn")
    step = scd2_step(ranked.filter(F.col("_rn") == 1), snapshot, keys, period, tracked, new_period, start, end, carry)
    merged = step.drop("open").unionByName(closed.select(*keys, *values))
    return merged.withColumn(current, F.lit(new_period).cast("int"))


def scd2_step(
    open_runs: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    new_period: int,
    start: str = "start",
    end: str = "end",
    carry: Sequence[str] = (),
) -> DataFrame:
    """What becomes of each key's open run in ``new_period``: ``(keys, carry, tracked, start, end, open)``.

    Equal tracked values in the snapshot (NULL-safe) extend the run; different values close it
    (``open`` is false) and open ``[new_period, new_period]``; a key new in the snapshot opens a run;
    the run of a key missing from the snapshot stays open as it is.
    """
    keys, tracked, carry = list(keys), list(tracked), list(carry)
    values = carry + tracked
    open_rows = open_runs.select(*keys, F.struct(*[F.col(c) for c in values + [start, end]]).alias("_o"))
    snap = snapshot.filter(F.col(period) == new_period).select(
        *keys, F.struct(*[F.col(c) for c in values]).alias("_n")
    )
    joined = open_rows.join(snap, keys, "full")
    same = _all_equal([F.col("_o")[c] for c in tracked], [F.col("_n")[c] for c in tracked])

    def row(source: str, first: Column, last: Column, open_: bool = True) -> Column:
        return F.struct(*[F.col(source)[c].alias(c) for c in values], first.cast("int").alias(start), last.cast("int").alias(end),
                        F.lit(open_).alias("open"))

    p = F.lit(new_period).cast("int")
    kept = row("_o", F.col("_o")[start], F.col("_o")[end])
    extended = row("_o", F.col("_o")[start], p)
    opened = row("_n", p, p)
    out_rows = (
        F.when(F.col("_n").isNull(), F.array(kept))
        .when(F.col("_o").isNull(), F.array(opened))
        .when(same, F.array(extended))
        .otherwise(F.array(row("_o", F.col("_o")[start], F.col("_o")[end], open_=False), opened))
    )
    return joined.select(*keys, F.inline(out_rows))
