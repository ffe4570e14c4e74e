"""Web traffic jobs: cleaned logs, activity date lists and bitmasks, growth accounting, reduced
monthly facts, funnels, dashboards, trends and device reports."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.functions import classify_referrer, text_digest
from dimfold.operators import activity, analytics, growth, reduced, sequences
from dimfold.operators.dedup import distinct_by_partition
from dimfold.operators.experiments import compare_groups
from dimfold.operators.joins import fill_from_latest, join_dimension
from dimfold.plans.common import devices, last_event_date, scalar, web_events
from dimfold.session import output_path
from dimfold.sources import writers
from dimfold.sources.erasure import erase

EVENT_COLUMNS = ("url", "referrer", "user_id", "device_id", "host", "event_time")
FUNNEL_GOAL = "/api/v1/user"


# ---------------------------------------------------------------- cleaned and laid-out logs

def web_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop redelivered copies (all six columns equal, NULL equal to NULL) and overwrite the
    cleaned log, partitioned by event date."""
    events = web_events(spark, root).withColumn("event_date", F.to_date("event_time"))
    written = writers.write_partitions(distinct_by_partition(events, "event_date"), output_path(spark, root, "web_events_clean"),
                                       ["event_date"], ["host", "event_time"], rebalance=False, whole=True)
    return written.select(*EVENT_COLUMNS)


def events_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """The event log partitioned by UTC event date and clustered by host and time in each partition."""
    events = web_events(spark, root).withColumn("event_date", F.to_date("event_time"))
    return writers.write_partitions(events, output_path(spark, root, "web_events_by_date"), ["event_date"],
                                    ["host", "event_time"], whole=True)


def devices_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The device dimension with one row per device id, values unchanged."""
    return devices(spark, root)


def _events_as_of(spark: SparkSession, root: str, as_of) -> tuple[DataFrame, object]:
    """The event log up to ``as_of`` (a date; default: the last event date) and that date."""
    events = web_events(spark, root)
    if as_of is None:
        return events, last_event_date(events)
    return events.filter(F.to_date("event_time") <= F.lit(as_of)), as_of


def logged_out_hit_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every logged-out hit of the cleaned log with the user last seen on the same device."""
    hits = fill_from_latest(web_events_dedup(spark, root), "device_id", "event_time", "user_id", "attributed_user_id", "last_seen_time")
    return hits.select("url", "referrer", "device_id", "host", "event_time", "attributed_user_id", "last_seen_time")


def user_data_erasure(spark: SparkSession, root: str, request: DataFrame | None = None) -> DataFrame:
    """Erase users from the stored event log and the date lists derived from it; return the log.

    ``request`` holds the ``user_id`` of each user to erase; by default those of the log that 10 divides.
    The erased rows per table and date are written to the table ``erasure_account``.
    """
    events = web_events(spark, root)
    if request is None:
        request = events.filter(F.col("user_id") % 10 == 0).select("user_id")
    dated = events.withColumn("event_date", F.to_date("event_time"))
    lists = activity.datelist_backfill(events.filter(F.col("user_id").isNotNull()), ["user_id"], last_event_date(events))
    account = []
    for name, table, partition in (("web_events", dated, "event_date"), ("users_cumulated", lists, "date")):
        path = output_path(spark, root, "erasure", name)
        writers.write_partitions(table, path, [partition], whole=True)
        account += [(name, date, rows) for date, rows in erase(path, table, partition, "user_id", request)]
    writers.overwrite(spark.createDataFrame(account, "table_name string, date date, num_erased long"), output_path(spark, root, "erasure_account"))
    return writers.read_partitioned(spark, output_path(spark, root, "erasure", "web_events"), dated, ["event_date"]).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- date lists and bitmasks

def _snapshot(df: DataFrame, path: str, day) -> DataFrame:
    """Write a daily snapshot into its ``date`` partition (re-running a day replaces only it)."""
    return writers.write_partitions(df, path, ["date"]).filter(F.col("date") == F.lit(day))


def users_cumulated(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per user, every UTC date with a web event, as of the last day in the log."""
    events, d = _events_as_of(spark, root, as_of)
    snap = activity.datelist_backfill(events.filter(F.col("user_id").isNotNull()), ["user_id"], d)
    return _snapshot(snap, output_path(spark, root, "users_cumulated"), d)


def host_datelist(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per host, every UTC date on which it received any traffic."""
    events, d = _events_as_of(spark, root, as_of)
    snap = activity.datelist_backfill(events, ["host"], d, list_name="host_activity_datelist")
    return _snapshot(snap, output_path(spark, root, "host_datelist"), d)


def _browser_events(spark: SparkSession, root: str) -> DataFrame:
    events = web_events(spark, root).filter(F.col("user_id").isNotNull())
    dims = devices(spark, root).select("device_id", "browser_type")
    return join_dimension(events, dims, "device_id")


def user_browser_datelist(spark: SparkSession, root: str) -> DataFrame:
    """Per user and browser type, the UTC dates with events on known devices."""
    joined = _browser_events(spark, root)
    d = last_event_date(web_events(spark, root))
    snap = activity.datelist_backfill(joined, ["user_id", "browser_type"], d, list_name="device_activity_datelist")
    return _snapshot(snap, output_path(spark, root, "user_browser_datelist"), d)


def user_browser_datelist_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: browser type (NULL as 'unknown') -> active dates."""
    return activity.merge_datelists_to_map(
        user_browser_datelist(spark, root), "user_id", "browser_type", "device_activity_datelist"
    )


def user_datelist_bitmask(spark: SparkSession, root: str) -> DataFrame:
    """Each user's last 32 days of activity as a bitmask (bit 32 = the last day of the log)."""
    return activity.with_bitmask(users_cumulated(spark, root), "dates_active").select(
        "user_id", "datelist_int", "date"
    )


def user_activity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and weekly activity flags and day counts read from the bitmask."""
    out = activity.with_activity_flags(user_datelist_bitmask(spark, root))
    return out.select("user_id", "datelist_int", "l32", "l7", "monthly_active", "weekly_active",
                      "weekly_active_previous_week", "date")


def user_browser_bitmask(spark: SparkSession, root: str) -> DataFrame:
    """Per user and browser type, the 32-day activity bitmask."""
    return activity.with_bitmask(user_browser_datelist(spark, root), "device_activity_datelist").select(
        "user_id", "browser_type", "datelist_int", "date"
    )


def daily_active_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly distinct active users for every date in the log."""
    return activity.active_user_counts(web_events(spark, root))


# ---------------------------------------------------------------- growth accounting

def user_growth_accounting(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily and weekly lifecycle state of every user on every day since first activity,
    written one partition per date."""
    events, d = _events_as_of(spark, root, as_of)
    states = growth.growth_accounting_backfill(growth.user_active_dates(events), d)
    table = writers.write_partitions(states, output_path(spark, root, "user_growth_accounting"), ["date"], whole=True)
    return table


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of active user-days per number of days since first activity (the J-curve)."""
    events, d = _events_as_of(spark, root, None)
    return growth.retention_curve(growth.user_active_dates(events), d)


def growth_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users in each daily and weekly lifecycle state per date."""
    events, d = _events_as_of(spark, root, None)
    return growth.growth_state_counts(growth.user_active_dates(events), d)


def cohort_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Retention of weekly signup cohorts in each week since their first."""
    events, d = _events_as_of(spark, root, as_of)
    return growth.cohort_retention(growth.user_active_dates(events), d)


# ---------------------------------------------------------------- reduced monthly facts

def _user_month_arrays(events: DataFrame, d, idle: str) -> DataFrame:
    return reduced.monthly_counts(events.filter(F.col("user_id").isNotNull()), ["user_id"], d, idle=idle)


def _as_metric_array(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id", "month_start", F.lit("site_hits").alias("metric_name"),
        F.col("daily").cast("array<float>").alias("metric_array"),
    )


def user_monthly_hit_array(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per user and month, daily hit counts (idle days 0) up to the last day of the log."""
    events, d = _events_as_of(spark, root, as_of)
    return _as_metric_array(_user_month_arrays(events, d, "zero"))


def _upsert_month(history: DataFrame, day_values: DataFrame, path: str, d, keys, arrays, values) -> DataFrame:
    """Write day ``d`` into the monthly arrays at ``path`` and return all months as of that day.

    The table keeps each month as of its last loaded day (``loaded``).  A day reads the month as of
    the day before and writes it anew, so other months' files stay as they are and a rerun
    replaces only its own version.  ``history`` is computed only if the day before is missing.
    """
    day = F.lit(d).cast("date")
    loaded = F.least(F.last_day("month_start"), F.date_sub(day, 1))
    previous = writers.partition_or_build(history.withColumn("loaded", loaded), path, "loaded", d - datetime.timedelta(days=1))
    month = previous.filter(F.col("month_start") == F.trunc(day, "month")).drop("loaded")
    updated = reduced.upsert_day(month, day_values, keys, d, arrays, values).withColumn("loaded", day)
    table = writers.write_partitions(updated.select(*previous.columns), path, ["loaded"])
    return table.filter(F.col("loaded") == F.least(F.last_day("month_start"), day)).drop("loaded")


def user_hit_array_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the last day's per-user counts into the monthly arrays as of the day before."""
    events = web_events(spark, root)
    d = last_event_date(events)
    history = _as_metric_array(_user_month_arrays(events, d - datetime.timedelta(days=1), "zero"))
    day_counts = (
        events.filter(F.col("user_id").isNotNull() & (F.to_date("event_time") == F.lit(d)))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
        .withColumn("metric_name", F.lit("site_hits"))
    )
    return _upsert_month(history, day_counts, output_path(spark, root, "user_hit_arrays"), d,
                         ["user_id", "metric_name"], ["metric_array"], ["hits"])


def monthly_user_site_hits(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per user and month, daily hits with NULL idle days, first date seen and a load partition."""
    events, d = _events_as_of(spark, root, as_of)
    arrays = _user_month_arrays(events, d, "null").select(
        "user_id", F.col("daily").alias("hit_array"), "month_start", "first_found_date", "date_partition"
    )
    return writers.write_partitions(arrays, output_path(spark, root, "monthly_user_site_hits"), ["date_partition"], whole=True)


def host_activity_reduced(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per host and month, parallel daily arrays of hits and distinct visitors."""
    events, d = _events_as_of(spark, root, as_of)
    return reduced.host_monthly_activity(events, d)


def array_metric_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly per-user hit arrays summed by position, one row per metric and date."""
    arrays = user_monthly_hit_array(spark, root)
    return reduced.array_series(arrays, ["metric_name"], "month_start", "metric_array")


def sum_first_days_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits on each month's first three days across users, from the latest load partition."""
    table = monthly_user_site_hits(spark, root)
    ds = scalar(table, F.max("date_partition"))
    return reduced.sum_first_days(table, "date_partition", ds, "month_start", "hit_array")


# ---------------------------------------------------------------- analytics

def url_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per URL, the share of visits followed later the same day by the user reaching the goal URL."""
    out = analytics.funnel_conversion(web_events(spark, root), FUNNEL_GOAL, min_count=100)
    return out.select("url", "num_visits", "num_converted", "conversion_rate")


def _events_with_devices(spark: SparkSession, root: str) -> DataFrame:
    return join_dimension(web_events(spark, root), devices(spark, root), "device_id")


def device_hits_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hits by OS, device and browser together and by each alone."""
    return analytics.multi_grain_counts(
        _events_with_devices(spark, root),
        ["os_type", "device_type", "browser_type"],
        [["os_type", "device_type", "browser_type"], ["os_type"], ["device_type"], ["browser_type"]],
        ["os_type__device_type__browser", "os_type", "device_type", "browser_type"],
    )


def referrer_traffic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits per referrer class and URL with rolling weekly sums and month and total shares."""
    return analytics.traffic_trends(_events_with_devices(spark, root), min_total=500)


def referrer_class_daily_hits(spark: SparkSession, root: str, min_total: int = 500) -> DataFrame:
    """Daily hits per referrer class over all URLs, of classes with more than ``min_total`` hits."""
    events = join_dimension(web_events(spark, root).filter(F.col("referrer").isNotNull()), devices(spark, root).select("device_id"), "device_id")
    daily = events.groupBy(classify_referrer(F.col("referrer")).alias("referrer"), F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"))
    frequent = daily.groupBy("referrer").agg(F.sum("hits").alias("total")).filter(F.col("total") > min_total)
    return daily.join(frequent, "referrer", "left_semi")


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """For each page, which page its visitors open next on the same day, how often and by how many."""
    visits = web_events(spark, root).filter(F.col("user_id").isNotNull() & F.col("url").isNotNull()).select("user_id", "event_time", "url").distinct()
    steps = sequences.with_next(visits.withColumn("day", F.to_date("event_time")), ["user_id", "day"], ["event_time", "url"], "url",
                                F.date_trunc("hour", "event_time"), "next_url")
    per_user = steps.groupBy("url", "next_url", "user_id").agg(F.count(F.lit(1)).alias("visits"))
    flows = per_user.groupBy("url", "next_url").agg(F.sum("visits").alias("num_visits"), F.count(F.lit(1)).alias("num_users"))
    totals = flows.groupBy("url").agg(F.sum("num_visits").alias("total"))
    return flows.join(totals, "url").select("url", "next_url", "num_visits", "num_users", (F.col("num_visits") / F.col("total")).alias("share"))


def user_first_touch(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest event with its host, URL, referrer and referrer class."""
    return analytics.first_touch(web_events(spark, root))


def host_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each host's ten most requested URLs (ties by URL in code-point order)."""
    counts = (
        web_events(spark, root).filter(F.col("url").isNotNull())
        .groupBy("host", "url").agg(F.count(F.lit(1)).alias("hits"))
    )
    top = analytics.top_per_group(counts, ["host"], [F.col("hits").desc(), F.col("url").asc()], 10)
    return top.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits")


def host_daily_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact hits and approximate distinct visitors (HyperLogLog++, about 1% error) per host and day."""
    return (
        web_events(spark, root)
        .groupBy("host", F.to_date("event_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("user_id", 0.01).alias("approx_visitors"))
    )


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Conversion, active days and hits per user of two groups, with an interval for each difference.

    Users with an even id are the control group, the others the treatment group.
    """
    # A digest stands for a row's texts, so that telling rows apart doesn't hold the texts in memory.
    events = web_events(spark, root).filter(F.col("user_id").isNotNull()).select(
        "user_id", "device_id", "event_time", F.coalesce(F.col("url") == FUNNEL_GOAL, F.lit(False)).alias("converted"),
        text_digest("url", "referrer", "host").alias("texts")).distinct()
    daily = events.groupBy("user_id", F.to_date("event_time").alias("date")).agg(
        F.max("converted").alias("converted"), F.count(F.lit(1)).alias("hits"))
    users = daily.groupBy("user_id").agg(F.max("converted").cast("int").alias("converted"), F.count("date").alias("active_days"),
                                         F.sum("hits").alias("hits"))
    return compare_groups(users, F.col("user_id") % 2 != 0, ["converted", "active_days", "hits"])


# ---------------------------------------------------------------- device reports

def user_device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct hosts per user and device."""
    events = web_events(spark, root).filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    return events.groupBy("user_id", "device_id").agg(
        F.count(F.lit(1)).alias("event_counts"),
        F.array_sort(F.collect_set("host")).alias("host_array"),
    )


def devices_per_user_from(summary: DataFrame) -> DataFrame:
    return summary.groupBy("user_id").agg(
        F.array_sort(F.collect_set("device_id")).alias("devices"),
        F.max("event_counts").alias("max_device_hits"),
        F.sum("event_counts").alias("total_hits"),
    )


def users_per_device_from(summary: DataFrame, dims: DataFrame) -> DataFrame:
    joined = join_dimension(summary, dims.select("device_id", "device_type"), "device_id")
    return joined.groupBy("device_id", "device_type").agg(
        F.array_sort(F.collect_set("user_id")).alias("users"),
        F.sum("event_counts").alias("total_hits"),
    )


def device_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Compute the user-device summary once, write both reports from it, then release it."""
    summary = user_device_summary(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_user = writers.overwrite(devices_per_user_from(summary), output_path(spark, root, "devices_per_user"))
        per_device = writers.overwrite(users_per_device_from(summary, devices(spark, root)),
                                       output_path(spark, root, "users_per_device"))
    finally:
        summary.unpersist()
    return per_user, per_device


def devices_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's devices, largest per-device event count and total."""
    return device_reports(spark, root)[0]


def users_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Users seen on each known device, with its device type."""
    return device_reports(spark, root)[1]


def event_device_records(spark: SparkSession, root: str) -> DataFrame:
    """Events with required user and device joined to their device, browser upper-cased."""
    events = web_events(spark, root).filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    dims = devices(spark, root).select("device_id", "browser_type", "os_type", "device_type")
    joined = join_dimension(events, dims, "device_id")
    return joined.select("user_id", "device_id", "host", "url", "event_time",
                         F.upper("browser_type").alias("browser_type"), "os_type", "device_type")


# ---------------------------------------------------------------- daily steps

def users_cumulated_daily_step(spark: SparkSession, root: str) -> DataFrame:
    """The daily date-list step: the previous day's snapshot partition plus the last day's events
    give the last day's snapshot, written into its own partition of the same table."""
    events = web_events(spark, root)
    d = last_event_date(events)
    previous_day = d - datetime.timedelta(days=1)
    users = events.filter(F.col("user_id").isNotNull())
    path = output_path(spark, root, "users_cumulated")
    previous = writers.partition_or_build(activity.datelist_backfill(users, ["user_id"], previous_day), path, "date", previous_day)
    return _snapshot(activity.datelist_step(previous, users, ["user_id"], d), path, d)


def user_growth_daily_step(spark: SparkSession, root: str) -> DataFrame:
    """The daily growth-accounting step: yesterday's partition plus the last day's events give the
    last day's lifecycle states, written into the day's partition."""
    events = web_events(spark, root)
    d = last_event_date(events)
    previous_day = d - datetime.timedelta(days=1)
    path = output_path(spark, root, "user_growth_accounting")
    states = growth.growth_accounting_backfill(growth.user_active_dates(
        events.filter(F.to_date("event_time") <= F.lit(previous_day))), previous_day)
    previous = writers.partition_or_build(states, path, "date", previous_day)
    return _snapshot(growth.growth_accounting_step(previous, events, d), path, d)


def host_activity_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the last day's hits and distinct visitors into the per-host monthly arrays as of the
    day before."""
    events = web_events(spark, root)
    d = last_event_date(events)
    history = reduced.host_monthly_activity(events, d - datetime.timedelta(days=1))
    day = events.filter(F.to_date("event_time") == F.lit(d)).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("visitors"))
    return _upsert_month(history, day, output_path(spark, root, "host_activity_arrays"), d, ["host"],
                         ["hit_array", "unique_visitors"], ["hits", "visitors"])


def user_browser_datelist_daily_step(spark: SparkSession, root: str) -> DataFrame:
    """The per-browser date lists advanced by one day: the previous day's snapshot partition plus
    the last day's events on known devices (a NULL browser type is its own key)."""
    joined = _browser_events(spark, root)
    d = last_event_date(web_events(spark, root))
    previous_day = d - datetime.timedelta(days=1)
    keys = ["user_id", "browser_type"]
    path = output_path(spark, root, "user_browser_datelist")
    history = activity.datelist_backfill(joined, keys, previous_day, list_name="device_activity_datelist")
    previous = writers.partition_or_build(history, path, "date", previous_day)
    return _snapshot(activity.datelist_step(previous, joined, keys, d, list_name="device_activity_datelist"), path, d)
