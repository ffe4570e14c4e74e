"""Reduced facts: one row per entity and month with one array element per day of the month.

The arrays are built in a single aggregation: 31 conditional counts per (entity, month) are
combined map-side and assembled into an array, so no per-day rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 31


def month_length(month_start: Column, as_of: Column) -> Column:
    """Days covered in a month: to its last day, or to ``as_of`` when that is earlier."""
    return F.dayofmonth(F.least(F.last_day(month_start), as_of))


def _daily(per_day: Sequence[Column], n: Column) -> Column:
    return F.slice(F.array(*per_day), F.lit(1), n)


def monthly_counts(events: DataFrame, keys: Sequence[str], as_of, ts: str = "event_time",
                   idle: str = "zero") -> DataFrame:
    """Per keys and month: ``daily`` counts of rows by day of month, and ``first_found_date``.

    ``idle="zero"`` fills idle days with 0, ``idle="null"`` with NULL.  Rows after ``as_of`` are
    ignored; arrays stop at the month's last day or ``as_of``.
    """
    d = F.lit(as_of).cast("date")
    day = F.to_date(F.col(ts))
    rows = events.select(*keys, day.alias("_d")).filter(F.col("_d") <= d)
    rows = rows.withColumns({"month_start": F.trunc("_d", "month"), "_dom": F.dayofmonth("_d")})
    counts = [F.count_if(F.col("_dom") == i).alias(f"_c{i}") for i in range(1, DAYS + 1)]
    agg = rows.groupBy(*keys, "month_start").agg(*counts, F.min("_d").alias("first_found_date"))
    cells = [F.col(f"_c{i}") for i in range(1, DAYS + 1)]
    if idle == "null":
        cells = [F.when(c > 0, c) for c in cells]
    n = month_length(F.col("month_start"), d)
    return agg.select(*keys, "month_start", _daily(cells, n).alias("daily"), "first_found_date",
                      F.least(F.last_day("month_start"), d).alias("date_partition"))


def host_monthly_activity(events: DataFrame, as_of, host: str = "host", user: str = "user_id",
                          ts: str = "event_time") -> DataFrame:
    """Per host and month: daily hits (every row) and daily distinct non-NULL visitors."""
    d = F.lit(as_of).cast("date")
    daily = (
        events.select(host, user, F.to_date(F.col(ts)).alias("_d"))
        .filter(F.col("_d") <= d)
        .groupBy(host, "_d")
        .agg(F.count(F.lit(1)).alias("_hits"), F.count_distinct(user).alias("_users"))
        .withColumns({"month_start": F.trunc("_d", "month"), "_dom": F.dayofmonth("_d")})
    )
    hits = [F.sum(F.when(F.col("_dom") == i, F.col("_hits")).otherwise(0)).alias(f"_h{i}") for i in range(1, DAYS + 1)]
    users = [F.sum(F.when(F.col("_dom") == i, F.col("_users")).otherwise(0)).alias(f"_u{i}") for i in range(1, DAYS + 1)]
    agg = daily.groupBy(host, "month_start").agg(*hits, *users)
    n = month_length(F.col("month_start"), d)
    return agg.select(
        host, "month_start",
        _daily([F.col(f"_h{i}").cast("long") for i in range(1, DAYS + 1)], n).alias("hit_array"),
        _daily([F.col(f"_u{i}").cast("long") for i in range(1, DAYS + 1)], n).alias("unique_visitors"),
    )


def upsert_day(target: DataFrame, day_values: DataFrame, keys: Sequence[str], day, array: str | Sequence[str],
               value: str | Sequence[str], month: str = "month_start", fill=0) -> DataFrame:
    """Write one day's value into each key's monthly array (insert new keys, replace existing ones).

    ``array`` and ``value`` may name several arrays and their values, all updated in one join.

    In the day's month every key of ``target`` or ``day_values`` gets an array of length
    day-of-month: earlier elements kept (padded with ``fill`` when shorter), the day's position
    set to its value (``fill`` if none).  Rows of other months pass unchanged, and re-running a
    day overwrites its position instead of appending.
    """
    keys = list(keys)
    d = F.lit(day).cast("date")
    month_start = F.trunc(d, "month")
    this_month = target.filter(F.col(month) == month_start)
    others = target.filter(~(F.col(month) == month_start))
    arrays, values = ([x] if isinstance(x, str) else list(x) for x in (array, value))
    prev = this_month.select(*keys, *[F.col(a).alias(f"_prev_{a}") for a in arrays])
    today = day_values.select(*keys, *[F.col(v).alias(f"_day_{a}") for a, v in zip(arrays, values)])
    j = prev.join(today, keys, "full")

    def kept(name: str) -> Column:
        elem_type = target.schema[name].dataType.elementType
        f = F.lit(fill).cast(elem_type)
        return F.transform(
            F.sequence(F.lit(1), F.dayofmonth(d)),
            lambda i: F.when(i == F.dayofmonth(d), F.coalesce(F.col(f"_day_{name}").cast(elem_type), f))
            .otherwise(F.coalesce(F.try_element_at(F.col(f"_prev_{name}"), i), f)),
        )

    updated = j.select(*keys, month_start.alias(month), *[kept(a).alias(a) for a in arrays])
    return others.unionByName(updated.select(*others.columns))


def array_series(reduced: DataFrame, group: Sequence[str], month: str, array: str) -> DataFrame:
    """Sum arrays by position per (group, month) and expand to one row per group and date.

    Missing positions count 0; the series covers the longest array of the month.
    """
    sums = [F.sum(F.coalesce(F.try_element_at(F.col(array), F.lit(i)).cast("double"), F.lit(0.0))).alias(f"_s{i}")
            for i in range(1, DAYS + 1)]
    agg = reduced.groupBy(*group, month).agg(*sums, F.max(F.size(array)).alias("_n"))
    summed = F.slice(F.array(*[F.col(f"_s{i}") for i in range(1, DAYS + 1)]), F.lit(1), F.col("_n"))
    return agg.select(*group, month, F.posexplode(summed).alias("_pos", "value")).select(
        *group, F.date_add(F.col(month), F.col("_pos")).alias("date"), "value"
    )


def sum_first_days(reduced: DataFrame, partition: str, ds, month: str, array: str, days: int = 3,
                   names: Sequence[str] = ("num_hits_first_day", "num_hits_second_day", "num_hits_third_day")) -> DataFrame:
    """Totals of the first ``days`` array elements per month in one load partition; missing is 0."""
    part = reduced.filter(F.col(partition) == F.lit(ds).cast("date"))
    return part.groupBy(month).agg(*[
        F.sum(F.coalesce(F.try_element_at(F.col(array), F.lit(i + 1)), F.lit(0))).cast("long").alias(names[i])
        for i in range(days)
    ])
