"""Operators on hand-made rows: golden cases, odd rows, and step-equals-backfill laws."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from dimfold.operators import activity, analytics, cumulative, growth, reduced, scd
from dimfold.operators.dedup import first_per_key
from dimfold.operators.graph import string_map, vertices
from dimfold.operators.sequences import best_stretch, longest_streak
from dimfold.plans.common import scalar
from dimfold.sources.tables import read_table

D = datetime.date


def test_scd_runs_collapse_with_inclusive_ends(spark):
    snaps = spark.createDataFrame(
        [("A", 2001, "Good"), ("A", 2002, "Good"), ("A", 2003, "Bad"), ("B", 2003, "Bad")],
        "player_name string, current_season int, scoring_class string")
    out = scd.scd2_backfill(snaps, ["player_name"], "current_season", ["scoring_class"], 2003,
                            "start_date", "end_date", "as_of")
    expected = spark.createDataFrame(
        [("A", "Good", 2001, 2002, 2003), ("A", "Bad", 2003, 2003, 2003), ("B", "Bad", 2003, 2003, 2003)],
        "player_name string, scoring_class string, start_date int, end_date int, as_of int")
    assertDataFrameEqual(out, expected)


def test_scd_a_b_a_and_null_runs(spark):
    snaps = spark.createDataFrame(
        [("A", 1, "x"), ("A", 2, "y"), ("A", 3, "x"), ("N", 1, "x"), ("N", 2, None), ("N", 3, "x"),
         ("G", 1, "x"), ("G", 3, "x")],
        "k string, p int, v string")
    out = scd.scd2_backfill(snaps, ["k"], "p", ["v"], 3)
    counts = {r.k: r.n for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"A": 3, "N": 3, "G": 1}


def test_scd_incremental_equals_backfill(spark, sf001):
    films = read_table(spark, sf001, "actor_films")
    end = scalar(films, F.max("year"))
    snaps = cumulative.actors_backfill(films, end)
    args = (["actorid"], "year", ["quality_class", "is_active"])
    names = ("start_year", "end_year", "current_year")
    before = scd.scd2_backfill(snaps, *args, end - 1, *names, carry=["actor"])
    after = scd.scd2_incremental(before, snaps, *args, end, *names, carry=["actor"])
    assertDataFrameEqual(after, scd.scd2_backfill(snaps, *args, end, *names, carry=["actor"]))


def test_first_row_per_key(spark):
    df = spark.createDataFrame([(1, "X", 101, 10), (2, "X", 102, 5), (1, "Y", 111, 5), (2, "Y", 112, 5)],
                               "game_id long, team_id string, player_id long, pts long")
    expected = spark.createDataFrame([(1, "X", 101, 10), (1, "Y", 111, 5)], df.schema)
    assertDataFrameEqual(first_per_key(df, ["team_id"], ["game_id"]), expected)


def test_first_vertex_in_input_order_wins(spark):
    teams = spark.createDataFrame([(1, "X", "Owls", "C", "R", 1900, 0), (1, "X", "Bad Owls", "C", "R", 1900, 1)],
                                  "team_id long, abbreviation string, nickname string, city string, arena string, "
                                  "yearfounded long, ord long")
    first = first_per_key(teams, ["team_id"], ["ord"])
    v = vertices(first, F.col("team_id"), "team", string_map(
        ("abbreviation", F.col("abbreviation")), ("nickname", F.col("nickname")), ("city", F.col("city")),
        ("arena", F.col("arena")), ("year_founded", F.col("yearfounded"))))
    row = v.first()
    assert row.identifier == 1 and row.type == "team"
    assert row.properties == {"abbreviation": "X", "nickname": "Owls", "city": "C", "arena": "R", "year_founded": "1900"}


def test_players_step_equals_backfill(spark, sf001):
    seasons = read_table(spark, sf001, "player_seasons")
    end = scalar(seasons, F.max("season"))
    for s in (end - 3, end):
        previous = cumulative.players_backfill(seasons.filter(F.col("season") < s), s - 1)
        previous = previous.filter(F.col("current_season") == s - 1)
        step = cumulative.players_step(previous, seasons, s)
        full = cumulative.players_backfill(seasons, end).filter(F.col("current_season") == s)
        assertDataFrameEqual(step, full)


def test_actors_step_equals_backfill(spark, sf001):
    films = read_table(spark, sf001, "actor_films")
    end = scalar(films, F.max("year"))
    snaps = cumulative.actors_backfill(films, end)
    step = cumulative.actors_step(snaps.filter(F.col("year") == end - 1), films, end)
    assertDataFrameEqual(step, snaps.filter(F.col("year") == end))


def _events(spark, rows):
    return spark.createDataFrame(
        [(u, datetime.datetime.fromisoformat(t)) for u, t in rows], "user_id long, event_time timestamp")


EVENTS = [
    (1, "2023-01-01 10:00:00"), (1, "2023-01-01 11:00:00"), (1, "2023-01-02 00:00:00"), (1, "2023-01-10 23:59:59"),
    (2, "2023-01-03 05:00:00"), (2, "2023-01-11 05:00:00"), (None, "2023-01-04 05:00:00"),
    (3, "2023-01-12 00:00:00"), (3, "2023-01-12 00:00:00"), (4, "2023-01-01 00:00:00"), (4, "2023-01-09 00:00:00"),
    (4, "2023-01-12 00:00:00"),
]


def test_datelist_steps_equal_backfill(spark):
    events = _events(spark, EVENTS).filter(F.col("user_id").isNotNull())
    day, last = D(2023, 1, 1), D(2023, 1, 12)
    state = activity.datelist_backfill(events, ["user_id"], day - datetime.timedelta(days=1))
    while day <= last:
        state = activity.datelist_step(state, events, ["user_id"], day)
        state = spark.createDataFrame(state.collect(), state.schema)
        day += datetime.timedelta(days=1)
    assertDataFrameEqual(state, activity.datelist_backfill(events, ["user_id"], last))


def test_growth_steps_equal_backfill(spark):
    events = _events(spark, EVENTS)
    last = D(2023, 1, 12)
    full = growth.growth_accounting_backfill(growth.user_active_dates(events), last)
    state = full.filter(F.col("date") == D(2023, 1, 5))
    day = D(2023, 1, 6)
    while day <= last:
        state = growth.growth_accounting_step(state, events, day)
        state = spark.createDataFrame(state.collect(), state.schema)
        assertDataFrameEqual(state, full.filter(F.col("date") == day))
        day += datetime.timedelta(days=1)


def test_growth_states_by_gap(spark):
    rows = [(1, "2023-01-01"), (1, "2023-01-02"), (1, "2023-01-09"), (1, "2023-01-19")]
    events = _events(spark, [(u, t + " 12:00:00") for u, t in rows])
    out = growth.growth_accounting_backfill(growth.user_active_dates(events), D(2023, 1, 19))
    got = {r.date.day: (r.daily_active_state, r.weekly_active_state) for r in out.collect()}
    assert got[1] == ("New", "New")
    assert got[2] == ("Retained", "Retained")
    assert got[3] == ("Churned", "Retained")
    assert got[4] == ("Stale", "Retained")
    assert got[9] == ("Resurrected", "Retained")
    assert got[10] == ("Churned", "Retained")
    assert got[16] == ("Stale", "Retained")
    assert got[17] == ("Stale", "Churned")
    assert got[18] == ("Stale", "Stale")
    assert got[19] == ("Resurrected", "Resurrected")


def test_active_user_counts_brute_force(spark):
    events = _events(spark, EVENTS)
    out = {r.date: (r.dau, r.wau, r.mau) for r in activity.active_user_counts(events).collect()}
    active = {(u, datetime.datetime.fromisoformat(t).date()) for u, t in EVENTS if u is not None}
    day = D(2023, 1, 1)
    while day <= D(2023, 1, 12):
        def users(n):
            return len({u for u, d in active if 0 <= (day - d).days < n})
        assert out[day] == (users(1), users(7), users(30)), day
        day += datetime.timedelta(days=1)


def test_monthly_arrays_and_upsert(spark):
    rows = [(1, "2023-01-30 10:00:00"), (1, "2023-01-30 11:00:00"), (1, "2023-02-02 00:00:00"),
            (2, "2023-02-01 09:00:00")]
    events = _events(spark, rows)
    arrays = reduced.monthly_counts(events, ["user_id"], D(2023, 2, 2))
    got = {(r.user_id, r.month_start.month): list(r.daily) for r in arrays.collect()}
    assert got[(1, 1)] == [0] * 29 + [2, 0]
    assert got[(1, 2)] == [0, 1]
    assert got[(2, 2)] == [1, 0]
    nulls = {(r.user_id, r.month_start.month): list(r.daily)
             for r in reduced.monthly_counts(events, ["user_id"], D(2023, 2, 2), idle="null").collect()}
    assert nulls[(1, 2)] == [None, 1]
    target = arrays.filter(F.col("month_start") == D(2023, 2, 1)).select("user_id", "month_start", "daily")
    day_values = spark.createDataFrame([(2, 5), (3, 7)], "user_id long, v long")
    once = reduced.upsert_day(target, day_values, ["user_id"], D(2023, 2, 3), "daily", "v")
    twice = reduced.upsert_day(spark.createDataFrame(once.collect(), once.schema), day_values, ["user_id"],
                               D(2023, 2, 3), "daily", "v")
    expected = {1: [0, 1, 0], 2: [1, 0, 5], 3: [0, 0, 7]}
    assert {r.user_id: list(r.daily) for r in once.collect()} == expected
    assert {r.user_id: list(r.daily) for r in twice.collect()} == expected


def test_sum_first_days_from_one_partition(spark):
    df = spark.createDataFrame(
        [(D(2023, 3, 1), [0, 1, 3], D(2023, 3, 1)), (D(2023, 3, 1), [1, 2, 3], D(2023, 3, 1)),
         (D(2023, 4, 1), [], D(2023, 3, 1)), (D(2023, 4, 1), [], D(2023, 4, 2))],
        "month_start date, hit_array array<long>, date_partition date")
    out = reduced.sum_first_days(df, "date_partition", D(2023, 3, 1), "month_start", "hit_array")
    expected = spark.createDataFrame([(D(2023, 3, 1), 1, 3, 6), (D(2023, 4, 1), 0, 0, 0)],
                                     "month_start date, num_hits_first_day long, num_hits_second_day long, "
                                     "num_hits_third_day long")
    assertDataFrameEqual(out, expected)


def test_funnel_edges(spark):
    rows = [
        (1, "2023-01-01 10:00:00", "/a"), (1, "2023-01-01 10:00:00", "/goal"),  # goal at the same instant
        (1, "2023-01-01 11:00:00", "/a"), (1, "2023-01-02 00:00:01", "/goal"),  # goal after midnight
        (2, "2023-01-01 09:00:00", "/a"), (2, "2023-01-01 09:30:00", "/goal"),
        (3, "2023-01-01 09:00:00", "/a"),  # a day with one event
    ]
    df = spark.createDataFrame([(u, datetime.datetime.fromisoformat(t), p) for u, t, p in rows],
                               "user_id long, event_time timestamp, url string")
    out = {r.url: (r.num_visits, r.num_converted)
           for r in analytics.funnel_conversion(df, "/goal", min_count=0).collect()}
    assert out == {"/a": (2, 1)}


def test_best_stretch_and_streaks(spark):
    rows = [("t", i, w) for i, w in enumerate([1, 1, 0, 1, 1, 1, 0, 0])]
    df = spark.createDataFrame(rows, "team string, n int, w long")
    assert best_stretch(df, "team", ["n"], "w", 3).first()[1] == 3
    assert best_stretch(df, "team", ["n"], "w", 100).first()[1] == 5
    pts = spark.createDataFrame([("p", 1, 12.0), ("p", 2, None), ("p", 3, 11.0), ("p", 4, 30.0), ("q", 1, 3.0)],
                                "player string, n int, pts double")
    got = {r.player: r.longest_streak for r in longest_streak(pts, "player", ["n"], F.col("pts") > 10).collect()}
    assert got == {"p": 2, "q": 0}


def test_bitmask_from_rows(spark):
    rows = spark.createDataFrame([(1, True, 0), (2, False, 1), (3, True, 1), (3, True, 1), (3, True, 40)],
                                 "user_id long, is_active boolean, days_since int")
    got = {r.user_id: r.datelist_int for r in activity.bitmask_from_rows(rows, ["user_id"]).collect()}
    assert got == {1: 4294967296, 2: 0, 3: 2**31}


def test_flags_including_today(spark):
    from dimfold.functions import activity_flags

    df = spark.createDataFrame([(2**32,)], "bits long")
    row = df.select(*[c.alias(n) for n, c in activity_flags(F.col("bits"), include_today=True).items()]).first()
    assert row.l32 == 1 and row.l7 == 1


def test_active_user_counts_cover_days_without_users(spark):
    events = spark.sql("""select * from values (null, timestamp'2023-01-01 05:00:00'), (7L, timestamp'2023-01-02 06:00:00'),
                          (null, timestamp'2023-01-04 07:00:00') as t(user_id, event_time)""")
    out = {str(r.date): r.dau for r in activity.active_user_counts(events).collect()}
    assert out == {"2023-01-01": 0, "2023-01-02": 1, "2023-01-03": 0, "2023-01-04": 0}
