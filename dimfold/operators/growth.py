"""Growth accounting: daily and weekly lifecycle state of every user on every day.

States, with ``gap`` = days since the latest activity before the day:

=========== ======================== ============================
State       daily                    weekly
=========== ======================== ============================
New         no earlier activity      no earlier activity
Retained    active and gap = 1       gap <= 7, active or not
Resurrected active and gap > 1       active and gap > 7
Churned     idle and gap = 1         idle and gap = 8
Stale       idle and gap > 1         idle and gap > 8
=========== ======================== ============================

The backfill needs one shuffle: the per-user date set (combined map-side); each user's days are
then generated with ``sequence`` and classified from the dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _daily_state(active: Column, gap: Column) -> Column:
    return (
        F.when(gap.isNull(), F.lit("New"))
        .when(active & (gap == 1), F.lit("Retained"))
        .when(active, F.lit("Resurrected"))
        .when(gap == 1, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def _weekly_state(active: Column, gap: Column) -> Column:
    return (
        F.when(gap.isNull(), F.lit("New"))
        .when(gap <= 7, F.lit("Retained"))
        .when(active, F.lit("Resurrected"))
        .when(gap == 8, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def user_active_dates(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Per non-NULL user, the ascending distinct UTC dates with events."""
    return (
        events.filter(F.col(user).isNotNull())
        .groupBy(user)
        .agg(F.array_sort(F.collect_set(F.to_date(F.col(ts)))).alias("active_dates"))
    )


def growth_accounting_backfill(active_dates: DataFrame, end_date, user: str = "user_id") -> DataFrame:
    """One row per user and day from the first active day to ``end_date``."""
    end = F.lit(end_date).cast("date")
    days = active_dates.select(
        user, "active_dates",
        F.explode(F.sequence(F.element_at("active_dates", 1), end)).alias("date"),
    )
    so_far = F.filter(F.col("active_dates"), lambda x: x <= F.col("date"))
    days = days.withColumn("dates_active", so_far).drop("active_dates")
    last = F.element_at("dates_active", -1)
    active = last == F.col("date")
    before = F.when(active, F.try_element_at(F.col("dates_active"), F.lit(-2))).otherwise(last)
    gap = F.datediff(F.col("date"), before)
    return days.select(
        user,
        F.element_at("dates_active", 1).alias("first_active_date"),
        last.alias("last_active_date"),
        _daily_state(active, gap).alias("daily_active_state"),
        _weekly_state(active, gap).alias("weekly_active_state"),
        "dates_active",
        "date",
    )


def growth_accounting_step(previous: DataFrame, events: DataFrame, day, user: str = "user_id",
                           ts: str = "event_time") -> DataFrame:
    """Yesterday's states plus today's events give today's states (a full join on the user)."""
    d = F.lit(day).cast("date")
    today = (
        events.filter(F.col(user).isNotNull() & (F.to_date(F.col(ts)) == d))
        .select(user).distinct().withColumn("_active", F.lit(True))
    )
    prev = previous.select(user, "first_active_date", F.col("last_active_date").alias("_last"),
                           F.col("dates_active").alias("_dates"))
    j = prev.join(today, user, "full")
    active = F.coalesce(F.col("_active"), F.lit(False))
    gap = F.datediff(d, F.col("_last"))
    empty = F.array().cast("array<date>")
    return j.select(
        user,
        F.coalesce(F.col("first_active_date"), d).alias("first_active_date"),
        F.when(active, d).otherwise(F.col("_last")).alias("last_active_date"),
        _daily_state(active, gap).alias("daily_active_state"),
        _weekly_state(active, gap).alias("weekly_active_state"),
        F.when(active, F.concat(F.coalesce(F.col("_dates"), empty), F.array(d))).otherwise(F.col("_dates"))
        .alias("dates_active"),
        d.alias("date"),
    )


def retention_curve(active_dates: DataFrame, end_date) -> DataFrame:
    """Per days since first activity: the share of users active that day, and how many reached it.

    Active dates are counted by their distance from the first one; how many users reached a
    distance is a running sum over first dates, so idle days are never generated.
    """
    first = F.element_at("active_dates", 1)
    end = F.lit(end_date).cast("date")
    active = active_dates.select(F.explode(F.transform("active_dates", lambda x: F.datediff(x, first))).alias("day"))
    active = active.groupBy("day").agg(F.count(F.lit(1)).alias("active"))
    spans = active_dates.groupBy(F.datediff(end, first).alias("span")).agg(F.count(F.lit(1)).alias("users"))
    # From here on there is one row per day of the log at most.
    spine = spans.agg(F.max("span").alias("longest")).filter("longest >= 0").select(
        F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("day"))
    reached = F.sum(F.coalesce("users", F.lit(0))).over(Window.orderBy(F.col("day").desc()))
    days = spine.join(spans, spine["day"] == spans["span"], "left").select("day", reached.alias("num_rows"))
    return days.join(active, "day", "left").select(
        F.col("day").alias("days_since_first_active"),
        (F.coalesce("active", F.lit(0)) / F.col("num_rows")).cast("double").alias("pct_active"), "num_rows")


def growth_state_counts(active_dates: DataFrame, end_date) -> DataFrame:
    """Users per date, grain (daily / weekly) and state.

    Each active date opens a few spans of days with one state, up to the next active date.  A span
    adds one user where it starts and takes one away where it ends; running sums of these changes
    give the counts, so idle days are never generated per user.
    """
    end = F.lit(end_date).cast("date")
    visits = active_dates.select(F.inline(F.transform("active_dates", lambda x, i: F.struct(
        x.alias("day"), F.get("active_dates", i - 1).alias("before"),
        F.coalesce(F.get("active_dates", i + 1), F.date_add(end, 1)).alias("until")))))
    gap = F.datediff("day", "before")

    def span(grain: str, state: Column, start: int, stop: int | None) -> Column:
        ends = F.col("until") if stop is None else F.least(F.date_add("day", stop), "until")
        return F.struct(F.lit(grain).alias("grain"), state.alias("state"), F.date_add("day", start).alias("start"), ends.alias("stop"))

    spans = F.array(
        span("daily", _daily_state(F.lit(True), gap), 0, 1),
        span("daily", F.lit("Churned"), 1, 2),
        span("daily", F.lit("Stale"), 2, None),
        span("weekly", _weekly_state(F.lit(True), gap), 0, 1),
        span("weekly", F.lit("Retained"), 1, 8),
        span("weekly", F.lit("Churned"), 8, 9),
        span("weekly", F.lit("Stale"), 9, None),
    )
    spans = visits.select(F.inline(F.filter(spans, lambda s: s["start"] < s["stop"])))
    changes = spans.select("grain", "state", F.inline(F.array(
        F.struct(F.col("start").alias("date"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("date"), F.lit(-1).alias("change")))))
    # From here on there is one row per date, grain and state at most.
    changes = changes.groupBy("grain", "state", "date").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("grain", "state").orderBy("date")
    levels = changes.select("grain", "state", "date", F.sum("change").over(order).alias("num_users"),
                            F.lead("date").over(order).alias("until")).filter("num_users > 0")
    return levels.select(F.explode(F.sequence("date", F.date_sub("until", 1))).alias("date"), "grain", "state", "num_users")


def cohort_retention(active_dates: DataFrame, end_date, user: str = "user_id") -> DataFrame:
    """Weekly signup cohorts: the share of each cohort active in each week since its first week.

    Cohorts and weeks are few, so the cohort-by-week spine is small; user activity is reduced
    to distinct (user, week) pairs before it is counted.
    """
    end = F.lit(end_date).cast("date")
    users = active_dates.select(
        user, F.trunc(F.element_at("active_dates", 1), "week").alias("cohort_week"), "active_dates"
    )
    weeks = users.select(
        user, "cohort_week",
        F.explode(F.array_distinct(F.transform(
            "active_dates", lambda x: (F.datediff(F.trunc(x, "week"), F.col("cohort_week")) / 7).cast("int")
        ))).alias("week_number"),
    )
    active = weeks.groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    spine = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.floor(F.datediff(end, F.col("cohort_week")) / 7).cast("int")))
        .alias("week_number"),
    )
    out = spine.join(active, ["cohort_week", "week_number"], "left")
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    return out.select(
        "cohort_week", F.col("week_number").cast("int").alias("week_number"), "cohort_size",
        active_users.alias("active_users"),
        (active_users / F.col("cohort_size")).cast("double").alias("retention"),
    )


def state_changes(snapshots: DataFrame, key: str, period: str, active: str = "is_active") -> DataFrame:
    """Label each snapshot with its activity transition from the previous one."""
    w = Window.partitionBy(key).orderBy(period)
    prev = F.lag(F.col(active)).over(w)
    first = F.row_number().over(w) == 1
    now = F.col(active)
    state = (
        F.when(first, F.lit("New"))
        .when(prev & now, F.lit("Continued Playing"))
        .when(prev & ~now, F.lit("Retired"))
        .when(~prev & now, F.lit("Returned from Retirement"))
        .otherwise(F.lit("Stayed Retired"))
    )
    return snapshots.select(key, period, active, state.alias("state"))
