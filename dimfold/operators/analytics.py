"""Product analytics over an event log: funnels, multi-grain dashboards, trends, attribution, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import REFERRER_RULES, classify_referrer


def funnel_conversion(events: DataFrame, goal: str, min_count: int = 100, user: str = "user_id",
                      ts: str = "event_time", step: str = "url", include_last: bool = False) -> DataFrame:
    """Per step value, the share of visits followed later the same day by the goal step.

    A visit is a distinct (user, time, step).  By default a visit counts only when the user has a
    later visit that day (so each day's last visit is left out).  Instead of pairing every visit
    with every later one, each (user, day) is reduced to its latest visit time and latest goal
    time by an aggregation (skewed users are combined map-side), then joined back.
    """
    visits = events.filter(F.col(user).isNotNull()).select(user, ts, step).distinct()
    visits = visits.withColumn("_day", F.to_date(F.col(ts)))
    per_day = visits.groupBy(user, "_day").agg(
        F.max(ts).alias("_last_ts"),
        F.max(F.when(F.col(step) == F.lit(goal), F.col(ts))).alias("_goal_ts"),
    )
    j = visits.join(per_day, [user, "_day"])
    counted = F.lit(True) if include_last else F.col(ts) < F.col("_last_ts")
    converted = F.coalesce(F.col(ts) < F.col("_goal_ts"), F.lit(False))
    out = j.filter(counted).groupBy(step).agg(
        F.count(F.lit(1)).alias("num_visits"),
        F.count_if(converted).alias("num_converted"),
    )
    out = out.withColumn("conversion_rate", (F.col("num_converted") / F.col("num_visits")).cast("double"))
    return out.filter((F.col("num_visits") > min_count) & (F.col("conversion_rate") > 0))


def multi_grain_counts(df: DataFrame, dims: Sequence[str], grains: Sequence[Sequence[str]],
                       level_names: Sequence[str], unknown: str = "unknown", overall: str = "(overall)",
                       measure_name: str = "number_of_hits") -> DataFrame:
    """Row counts for several grains in one aggregation (grouping sets), each labelled by level.

    Real NULLs become ``unknown`` first; a column outside a row's grain shows ``overall``.
    """
    dims = list(dims)
    filled = df.select(*[F.coalesce(F.col(c), F.lit(unknown)).alias(c) for c in dims])
    agg = filled.groupingSets([list(g) for g in grains], *dims).agg(
        F.count(F.lit(1)).alias(measure_name), F.grouping_id().alias("_gid")
    )
    level = None
    for g, name in zip(grains, level_names):
        gid = sum(1 << (len(dims) - 1 - i) for i, c in enumerate(dims) if c not in g)
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return agg.select(
        level.alias("aggregation_level"),
        *[F.coalesce(F.col(c), F.lit(overall)).alias(c) for c in dims],
        measure_name,
    )


def traffic_trends(events: DataFrame, min_total: int = 500, ts: str = "event_time",
                   rules: Sequence[tuple[str, str]] = REFERRER_RULES) -> DataFrame:
    """Daily hits per referrer class and URL with rolling row-based weekly sums and shares.

    Windows count rows, not days: this row and the six before, and rows 13 to 6 before.
    """
    daily = (
        events.select(classify_referrer(F.col("referrer"), rules).alias("referrer"), "url",
                      F.to_date(F.col(ts)).alias("event_date"))
        .groupBy("referrer", "url", "event_date")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    series = Window.partitionBy("referrer", "url")
    ordered = series.orderBy("event_date")
    month = Window.partitionBy("referrer", "url", F.trunc("event_date", "month"))
    out = daily.select(
        "referrer", "url", "event_date", "count",
        F.sum("count").over(ordered.rowsBetween(-6, 0)).alias("weekly_rolling_count"),
        F.sum("count").over(ordered.rowsBetween(-13, -6)).alias("previous_weekly_rolling_count"),
        (F.col("count") / F.sum("count").over(month)).cast("double").alias("pct_of_month"),
        F.sum("count").over(series).alias("_total"),
    )
    out = out.withColumn("pct_of_total", (F.col("count") / F.col("_total")).cast("double"))
    return out.filter((F.col("_total") > min_total) & F.col("referrer").isNotNull()).drop("_total")


def first_touch(events: DataFrame, user: str = "user_id", ts: str = "event_time",
                rules: Sequence[tuple[str, str]] = REFERRER_RULES) -> DataFrame:
    """Each user's earliest event (ties by host, url, referrer; NULLs last) and its referrer class.

    The earliest row is the minimum of an ordering struct, so it is combined map-side.
    """
    packed = F.struct(
        F.col(ts).alias("t"), F.col("host").isNull().alias("hn"), F.col("host").alias("h"),
        F.col("url").isNull().alias("un"), F.col("url").alias("u"),
        F.col("referrer").isNull().alias("rn"), F.col("referrer").alias("r"),
    )
    first = events.filter(F.col(user).isNotNull()).groupBy(user).agg(F.min(packed).alias("_f"))
    return first.select(
        user,
        F.col("_f.t").alias("first_event_time"), F.col("_f.h").alias("first_host"),
        F.col("_f.u").alias("first_url"), F.col("_f.r").alias("first_referrer"),
        classify_referrer(F.col("_f.r"), rules).alias("referrer_class"),
    )


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with their rank (1..k).

    Spark plans this as a per-task group limit before the shuffle, so only ``k`` candidates per
    group and task cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
