"""Jobs run again: streams resume, daily steps continue from yesterday, older partitions stay."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from dimfold.plans import dimensions, requests, web
from dimfold.session import output_path

DAY = datetime.timedelta(days=1)


def _write(df, root, name, files=1):
    df.repartition(files).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def _rows(df):
    return sorted(map(repr, df.collect()))


def _requests(spark, minutes):
    """Made-up requests, one per given minute after midnight."""
    start = datetime.datetime(2023, 1, 1)
    rows = [("/", None, "agent", "h", f"10.0.0.{m % 200}", "{}", f"{start + datetime.timedelta(minutes=m):%Y-%m-%dT%H:%M:%S}.000Z")
            for m in minutes]
    return spark.createDataFrame(rows, "url string, referrer string, user_agent string, host string, ip string, headers string, event_time string")


def test_dedup_keeps_late_requests_of_later_batches(spark, tmp_path):
    # Each file is a batch; from the fourth on, requests are two hours late.
    for minutes in ([0], [200], [210], [95, 95], [100], [200, 220]):
        _write(_requests(spark, minutes), str(tmp_path), "request_log")
    out = requests.request_stream_dedup(spark, str(tmp_path), files_per_batch=1)
    assert sorted(r.event_time[11:16] for r in out.collect()) == ["00:00", "01:35", "01:40", "03:20", "03:30", "03:40"]


@pytest.mark.parametrize("job", [requests.request_stream_ingest, requests.request_stream_dedup])
def test_streams_add_only_new_files(spark, tmp_path, job):
    _write(_requests(spark, [1, 2]), str(tmp_path), "request_log")
    assert job(spark, str(tmp_path)).count() == 2
    assert job(spark, str(tmp_path)).count() == 2
    _write(_requests(spark, [3]), str(tmp_path), "request_log")
    assert job(spark, str(tmp_path)).count() == 3


def test_windows_and_sessions_go_on_with_new_files_only(spark, tmp_path):
    root = str(tmp_path)
    _write(_requests(spark, [1, 1, 2]), root, "request_log")
    for _ in range(2):
        assert [r.num_hits for r in requests.host_tumbling_hits(spark, root).collect()] == [3]
        assert sorted(r.num_events for r in requests.ip_host_sessions(spark, root).collect()) == [1, 1]
    # The files counted so far are not there any more, so whatever they gave comes from the stream's state.
    _requests(spark, [3, 11, 202]).write.mode("overwrite").parquet(os.path.join(root, "request_log.parquet"))
    assert sorted(r.num_hits for r in requests.host_tumbling_hits(spark, root).collect()) == [1, 1, 4]
    assert sorted(r.num_events for r in requests.ip_host_sessions(spark, root).collect()) == [1, 1, 1, 1, 1]


def _events(spark, rows):
    """Made-up web events from (user, day of January) pairs."""
    data = [("/", None, u, 1, "h", datetime.datetime(2023, 1, 1, 12) + d * DAY) for u, d in rows]
    return spark.createDataFrame(data, "url string, referrer string, user_id long, device_id long, host string, event_time timestamp")


@pytest.mark.parametrize("step", [web.users_cumulated_daily_step, web.user_growth_daily_step,
                                  web.user_hit_array_daily_upsert, web.host_activity_daily_upsert])
def test_daily_steps_need_only_the_day_before(spark, tmp_path, step):
    past, today = [(1, 0), (2, 0), (1, 30), (3, 31)], [(1, 32), (4, 32)]
    for name, rows in (("whole", past + today), ("steps", past)):
        _write(_events(spark, rows), str(tmp_path / name), "web_events")
    expected = _rows(step(spark, str(tmp_path / "whole")))
    step(spark, str(tmp_path / "steps")).collect()
    # Only the new day's events remain in the log.
    _events(spark, today).write.mode("overwrite").parquet(str(tmp_path / "steps" / "web_events.parquet"))
    assert _rows(step(spark, str(tmp_path / "steps"))) == expected


def test_daily_upsert_leaves_other_months_alone(spark, tmp_path):
    root = str(tmp_path)
    _write(_events(spark, [(1, 0), (2, 31)]), root, "web_events")
    web.user_hit_array_daily_upsert(spark, root).collect()
    january = os.path.join(output_path(spark, root, "user_hit_arrays"), "loaded=2023-01-31", "*.parquet")
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(january)}
    _write(_events(spark, [(1, 32)]), root, "web_events")
    months = {(r.user_id, r.month_start.month): list(r.metric_array) for r in web.user_hit_array_daily_upsert(spark, root).collect()}
    assert before and before == {p: os.stat(p).st_mtime_ns for p in glob.glob(january)}
    assert months == {(1, 1): [1.0] + [0.0] * 30, (1, 2): [0.0, 1.0], (2, 2): [1.0, 0.0]}


def test_actor_step_continues_from_the_year_before(spark, sf0001):
    last = dimensions.actors_cumulative_backfill(spark, sf0001)
    year = last.agg(F.max("year")).first()[0]
    expected = _rows(last.filter(F.col("year") == year))
    assert _rows(dimensions.actors_cumulative_step(spark, sf0001)) == expected


def test_active_users_cover_days_without_users(spark, tmp_path):
    _write(_events(spark, [(None, 0), (7, 1), (None, 3)]), str(tmp_path), "web_events")
    got = [(r.date.day, r.dau, r.wau) for r in web.daily_active_user_counts(spark, str(tmp_path)).orderBy("date").collect()]
    assert got == [(1, 0, 0), (2, 1, 1), (3, 0, 1), (4, 0, 1)]


FULL_JOBS = [web.web_events_dedup, web.events_partitioned_write, web.users_cumulated, web.user_growth_accounting, web.user_monthly_hit_array,
             web.monthly_user_site_hits, web.sum_first_days_hits]


@pytest.mark.parametrize("job", FULL_JOBS)
def test_full_jobs_forget_earlier_inputs(spark, tmp_path, job):
    days = {"one": [(1, 0), (2, 1)], "more": [(1, 0), (2, 1), (1, 2), (3, 33)], "less": [(2, 1), (1, 2)]}
    for name, rows in days.items():
        _write(_events(spark, rows), str(tmp_path / name), "web_events")
        expected = _rows(job(spark, str(tmp_path / name)))
        _events(spark, rows).write.mode("overwrite").parquet(str(tmp_path / "same" / "web_events.parquet"))
        assert _rows(job(spark, str(tmp_path / "same"))) == expected


def test_cumulative_tables_forget_removed_years(spark, sf0001, tmp_path):
    for table, period, jobs in (("player_seasons", "season", [dimensions.players_cumulative_backfill, dimensions.players_scd_backfill]),
                                ("actor_films", "year", [dimensions.actors_cumulative_backfill, dimensions.actors_scd_backfill])):
        raw = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        first, last = raw.agg(F.min(period), F.max(period)).first()
        for name, rows in (("same", raw), ("same", raw.filter(F.col(period).between(first + 2, last - 2))), ("new", raw.filter(F.col(period).between(first + 2, last - 2)))):
            rows.write.mode("overwrite").parquet(str(tmp_path / name / f"{table}.parquet"))
            found = [_rows(job(spark, str(tmp_path / name))) for job in jobs]
            previous, expected = (found, None) if name == "same" else (previous, found)
        assert previous == expected


@pytest.mark.parametrize("table, period, step, backfill", [
    ("player_seasons", "season", dimensions.players_scd_incremental, dimensions.players_scd_backfill),
    ("actor_films", "year", dimensions.actors_scd_incremental, dimensions.actors_scd_backfill)])
def test_history_steps_need_only_the_last_period(spark, sf001, tmp_path, table, period, step, backfill):
    raw = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    periods = {r[0] for r in raw.select(period).distinct().collect()}
    last = max(p for p in periods if {p - 1, p - 2} <= periods)  # a step needs the period right before
    raw.filter(F.col(period) <= last).write.parquet(str(tmp_path / "whole" / f"{table}.parquet"))
    expected = _rows(backfill(spark, str(tmp_path / "whole")))
    path = str(tmp_path / f"{table}.parquet")
    for rows in (F.col(period) <= last - 2, F.col(period) == last - 1, F.col(period) == last, F.col(period) == last):
        raw.filter(rows).write.mode("overwrite").parquet(path)
        got = _rows(step(spark, str(tmp_path)))
    assert got == expected
