"""Physical plans: co-bucketed joins without exchanges, per-task top-k, pushed filters, no
pairwise joins where a window or aggregate does the job."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from dimfold.operators import graph, joins
from dimfold.operators.dedup import distinct_by_partition
from dimfold.plans import matches, web
from dimfold.plans.common import web_events
from dimfold.sources.constraints import Rule, constraint_report
from dimfold.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_bucketed_star_join_has_no_exchange(spark, sf001):
    p = plan(matches.match_star_join(spark, sf001))
    assert p.count("Bucketed: true") == 3
    assert "Exchange" not in p


def test_jobs_keep_settings_of_the_caller(spark, sf001):
    read_table(spark, sf001, "matches")
    key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, "1048576")
    try:
        before = {r.key: r.value for r in spark.sql("SET").collect()}
        matches.match_star_join(spark, sf001).count()
        assert {r.key: r.value for r in spark.sql("SET").collect()} == before
    finally:
        spark.conf.set(key, usual)


def test_clean_log_is_shuffled_once(spark, sf001):
    events = web_events(spark, sf001).withColumn("event_date", F.to_date("event_time"))
    assert plan(distinct_by_partition(events, "event_date")).count("Exchange") == 1
    dealt = distinct_by_partition(events, "event_date", rows_per_task=100)
    assert dealt.count() == events.distinct().count()


def test_tasks_of_the_clean_log_stay_small_however_many_rows_a_date_has(spark):
    rows = spark.range(3000).selectExpr("id", "least(id div 100, 9) AS day")  # day 9 has 2,100 rows
    tasks = distinct_by_partition(rows, "day", rows_per_task=100).groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] <= 200


def test_pairs_are_dealt_over_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 10)
    rows = spark.range(40).selectExpr("id % 5 AS player", "id div 5 AS game", "id % 2 AS team", "1 AS pts")
    edges = graph.cooccurrence_edges(rows, "player", "game", "team", "pts")
    assert re.search(r"hashpartitioning\(game#\d+L?, 9\), REPARTITION_BY_NUM", plan(edges))  # 8 games of 10 pairs
    assert edges.agg(F.sum("num_games")).first()[0] == 80


def test_latest_values_are_found_in_tasks_of_bounded_size(spark):
    log = spark.range(3000).selectExpr("id % 7 AS device", "timestamp_seconds(id * 30) AS at", "IF(id % 3 = 0, NULL, id) AS user", "string(id) AS url")
    found = joins.fill_from_latest(log, "device", "at", "user", "found", "seen", rows_per_task=100)
    steps = plan(found)
    assert len(re.findall(r"hashpartitioning\(device#\d+L?, (?:_block#\d+, )?31\)", steps)) == steps.count("Exchange")
    # The tasks that read the log may get any number of its rows, so they hold none back for a sort or an aggregate.
    assert "Aggregate" not in steps[steps.rindex("Exchange"):] and "Sort" not in steps[steps.rindex("Exchange"):]
    expected = {(str(i), i - 7 if i >= 7 else None) for i in range(0, 3000, 3)}
    assert {(r["url"], r["found"]) for r in found.collect()} == expected


def test_row_rules_of_a_table_share_one_scan(spark, sf001):
    rules = [Rule("games", "not_null", ("game_id",)), Rule("games", "domain", ("game_status_text",), ("Final", "PPD"))]
    assert plan(constraint_report({"games": read_table(spark, sf001, "games")}, rules)).count("FileScan") == 1


def test_top_urls_limit_before_shuffle(spark, sf001):
    p = plan(web.host_top_urls(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "PushedFilters: [IsNotNull(url)]" in p


def test_funnel_has_no_pairwise_join(spark, sf001):
    p = plan(web.url_funnel_conversion(spark, sf001))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_bitmask_folds_dates_without_calendar_join(spark, sf001):
    p = plan(web.user_datelist_bitmask(spark, sf001))
    assert "Join" not in p


def test_date_lists_read_only_needed_columns(spark, sf001):
    from dimfold.operators.activity import datelist_backfill

    events = web_events(spark, sf001).filter(F.col("user_id").isNotNull())
    p = plan(datelist_backfill(events, ["user_id"], "2023-03-31"))
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in p
    assert "IsNotNull(user_id)" in p
    assert "LessThan(event_time,2023-04-01T00:00)" in p


def test_one_date_reads_its_partition_and_joins_its_buckets(spark, sf001):
    whole = {tuple(r) for r in matches.match_date_player_stats(spark, sf001).collect()}
    day = min(r[0] for r in whole)
    one = matches.match_date_player_stats(spark, sf001, day)
    p = plan(one)
    assert p.count("Bucketed: true") == 2 and re.search(r"PartitionFilters: \[[^]]*match_date", p)
    assert p.count("Exchange") == 1  # the last aggregate's
    assert {tuple(r) for r in one.collect()} == {r for r in whole if r[0] == day}
