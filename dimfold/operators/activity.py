"""Activity date lists, bitmasks and active-user counts over an event log.

The date list of an entity is one aggregation whose ``collect_set`` is combined map-side, so an
entity with a huge share of events (a crawler) contributes at most one date per task and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import activity_flags, bits_from_days, datelist_bits


def event_date(ts: str = "event_time") -> Column:
    return F.to_date(F.col(ts))


def datelist_backfill(events: DataFrame, keys: Sequence[str], as_of, ts: str = "event_time",
                      list_name: str = "dates_active") -> DataFrame:
    """Per key, the distinct dates with events up to ``as_of``, ascending; ``date`` is ``as_of``."""
    d = F.lit(as_of).cast("date")
    days = events.select(*keys, event_date(ts).alias("_d")).filter(F.col("_d") <= d)
    return days.groupBy(*keys).agg(F.array_sort(F.collect_set("_d")).alias(list_name)).withColumn("date", d)


def datelist_step(previous: DataFrame, events: DataFrame, keys: Sequence[str], day, ts: str = "event_time",
                  list_name: str = "dates_active") -> DataFrame:
    """Advance yesterday's date lists by one day: append ``day`` for keys active that day."""
    keys = list(keys)
    d = F.lit(day).cast("date")
    today = (events.filter(event_date(ts) == d).select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
             .withColumn("_active", F.lit(True)))
    prev = previous.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(list_name).alias("_prev"))
    on = [F.col(f"_p_{k}").eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = prev.join(today, cond, "full").select(
        *[F.when(F.col("_prev").isNotNull(), F.col(f"_p_{k}")).otherwise(F.col(f"_t_{k}")).alias(k) for k in keys],
        "_prev", "_active",
    )
    empty = F.array().cast("array<date>")
    grown = F.when(
        F.col("_active"), F.concat(F.coalesce(F.col("_prev"), empty), F.array(d))
    ).otherwise(F.col("_prev"))
    return joined.select(*keys, grown.alias(list_name), d.alias("date"))


def with_bitmask(datelists: DataFrame, list_name: str, as_of: Column | str | None = None) -> DataFrame:
    """Add ``datelist_int``: the 33-bit mask of the last 32 days (bit 32 is the as-of day)."""
    day = F.col("date") if as_of is None else F.lit(as_of).cast("date")
    return datelists.withColumn("datelist_int", datelist_bits(F.col(list_name), day))


def with_activity_flags(bitmasks: DataFrame, include_today: bool = False) -> DataFrame:
    """Monthly and weekly flags and day counts read from ``datelist_int``."""
    return bitmasks.withColumns(activity_flags(F.col("datelist_int"), include_today))


def bitmask_from_rows(rows: DataFrame, keys: Sequence[str], active: str = "is_active",
                      days_since: str = "days_since", as_of: str | None = None) -> DataFrame:
    """The 32-day bitmask from one row per key and day offset: OR of ``2^(32 - days_since)`` over
    active rows (0 when none), combined map-side by ``bit_or``."""
    bit = F.when(F.col(active), bits_from_days(F.col(days_since))).otherwise(F.lit(0).cast("long"))
    group = list(keys) + ([as_of] if as_of else [])
    return rows.groupBy(*group).agg(F.bit_or(bit).alias("datelist_int"))


def merge_datelists_to_map(datelists: DataFrame, key: str, category: str, list_name: str,
                           default: str = "unknown", map_name: str = "device_activity") -> DataFrame:
    """One row per key with a map from category (NULL -> ``default``) to its merged, sorted dates."""
    cat = F.coalesce(F.col(category), F.lit(default))
    merged = datelists.groupBy(key, cat.alias("_cat"), "date").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(list_name)))).alias("_dates")
    )
    return merged.groupBy(key, "date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_cat", "_dates")))).alias(map_name)
    ).select(key, map_name, "date")


def active_user_counts(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                       windows: dict[str, int] | None = None) -> DataFrame:
    """Distinct active users per day over trailing windows (default dau 1, wau 7, mau 30 days).

    Each (user, active day) covers the days until the window runs out or the user's next active
    day, whichever is first; these intervals never overlap, so a running sum of +1/-1 deltas
    per day counts distinct users exactly, without expanding users by the window length.
    """
    windows = windows or {"dau": 1, "wau": 7, "mau": 30}
    days = events.filter(F.col(user).isNotNull()).select(user, event_date(ts).alias("d")).distinct()
    nxt = F.lead("d").over(Window.partitionBy(user).orderBy("d"))
    days = days.withColumn("_next", nxt)
    names = list(windows)
    starts = F.struct(F.col("d").alias("_day"), *[F.lit(1).alias(n) for n in names])
    ends = [
        F.struct(
            F.least(F.date_add("d", windows[n]), F.coalesce(F.col("_next"), F.date_add("d", windows[n]))).alias("_day"),
            *[F.lit(-1 if m == n else 0).alias(m) for m in names],
        )
        for n in names
    ]
    deltas = days.select(F.inline(F.array(starts, *ends))).groupBy("_day").agg(
        *[F.sum(n).alias(n) for n in names]
    )
    # Days on which only rows without a user arrived count too.
    bounds = events.agg(F.to_date(F.min(ts)).alias("lo"), F.to_date(F.max(ts)).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # One row per calendar day: the running sum is over a tiny, bounded table.
    joined = spine.join(deltas, spine["date"] == deltas["_day"], "left").drop("_day")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "date", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n) for n in names]
    )
