"""Jobs whose results SQL cannot state briefly, against plain computations over the same tables."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from dimfold.functions import text_digest
from dimfold.operators import experiments, graph, joins
from dimfold.plans import dimensions, quality, web
from dimfold.session import output_path
from dimfold.sources import writers
from dimfold.sources.erasure import erase
from dimfold.sources.profile import profile_columns
from tests.conftest import data_dir

SCALES = ("odd", "sf0.01")


@pytest.mark.parametrize("scale", SCALES)
def test_actor_separation_equals_a_breadth_first_search(spark, scale):
    root = data_dir(scale)
    credits = duckdb.sql(f"SELECT DISTINCT actorid, filmid FROM '{root}/actor_films.parquet' WHERE actorid IS NOT NULL").fetchall()
    films, cast = defaultdict(set), defaultdict(set)
    for actor, film in credits:
        films[actor]
        if film is not None:
            films[actor].add(film)
            cast[film].add(actor)
    linked = {a: {b for f in films[a] for b in cast[f]} - {a} for a in films}
    source = min(films, key=lambda a: (-len(films[a]), a))
    degrees, last = {source: 0}, [source]
    while last:
        last = sorted({b for a in last for b in linked[a]} - set(degrees))
        degrees.update(dict.fromkeys(last, max(degrees.values()) + 1))
    found = {r["actorid"]: r for r in dimensions.actor_separation(spark, root).collect()}
    assert {a: r["degrees"] for a, r in found.items()} == {a: degrees.get(a) for a in films}
    for a, r in found.items():
        if not r["degrees"]:
            assert r["via_actorid"] is None
        else:
            assert r["via_actorid"] in linked[a] and degrees[r["via_actorid"]] == r["degrees"] - 1


def test_separation_along_a_chain_and_beyond_it(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3), ("d", 3), ("e", 9), ("f", None), (None, 1), ("a", 1)]
    got = graph.separation(spark.createDataFrame(rows, "who string, film long"), "who", "film", "a").collect()
    assert sorted(tuple(r) for r in got) == [("a", 0, None), ("b", 1, "a"), ("c", 2, "b"), ("d", 3, "c")]


@pytest.mark.parametrize("scale", SCALES)
def test_column_profile_equals_counts_per_column(spark, scale):
    root = data_dir(scale)
    found = {(r["table_name"], r["column_name"]): r for r in quality.table_column_profile(spark, root).collect()}
    expected = set()
    for table in quality.RAW_TABLES:
        source = f"'{os.path.join(root, table)}.parquet'"
        for column, kind, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall():
            blank = f"count(*) FILTER (trim(\"{column}\", ' ') = '')" if kind == "VARCHAR" else "NULL"
            rows, nulls, blanks, distinct, low, high = duckdb.sql(
                f'SELECT count(*), count(*) - count("{column}"), {blank}, count(DISTINCT "{column}"), min("{column}"), max("{column}") FROM {source}').fetchall()[0]
            top = duckdb.sql(f'SELECT count(*) c FROM {source} WHERE "{column}" IS NOT NULL GROUP BY "{column}" ORDER BY c DESC LIMIT 1').fetchall()
            r = found[table, column]
            assert (r["num_rows"], r["num_nulls"], r["num_blank"], r["num_distinct"]) == (rows, nulls, blanks, distinct), (table, column)
            assert math.isclose(r["top_share"], top[0][0] / rows if top else 0)
            if kind == "VARCHAR":
                assert (r["min_value"], r["max_value"]) == (low, high)
            expected.add((table, column))
    assert set(found) == expected


def test_profile_of_odd_values_and_an_empty_table(spark):
    odd = spark.createDataFrame([(0.0, " "), (-0.0, ""), (math.nan, None), (math.nan, "x" * 100), (None, "x" * 100)], "`a.b` double, text string")
    rows = {(r[0], r[1]): tuple(r)[2:7] for r in profile_columns({"odd": odd, "none": odd.limit(0)}).collect()}
    assert rows == {("odd", "a.b"): (5, 1, None, 2, 0.4), ("odd", "text"): (5, 1, 2, 3, 0.4),
                    ("none", "a.b"): (0, 0, None, 0, None), ("none", "text"): (0, 0, 0, 0, None)}


def test_profile_counts_numbers_and_times_as_numbers(spark, capsys):
    rows = spark.sql("SELECT * FROM VALUES (1L, TIMESTAMP'2023-01-01 00:00:00.000001'), (1L, TIMESTAMP'2023-01-01'), (NULL, NULL) AS t(id, at)")
    profile = profile_columns({"log": rows, "again": rows.select("at")})
    assert sorted(tuple(r)[:2] + (r["num_distinct"],) for r in profile.collect()) == [("again", "at", 2), ("log", "at", 2), ("log", "id", 1)]
    profile.explain()
    assert re.search(r"keys=\[column#\d+, number#\d+L?, text#\d+\]", capsys.readouterr().out)


def test_latest_user_across_blocks_and_at_equal_times(spark):
    rows = [(1, "2023-01-01 10:00:00", 7), (1, "2023-01-01 10:00:00", 5), (1, "2023-01-01 10:00:00", None), (1, "2023-01-03 00:00:00", None),
            (1, "2023-01-01 09:59:59", None), (2, "2023-01-01 11:00:00", None), (None, "2023-01-01 11:00:00", None), (1, None, None), (1, None, 9)]
    log = spark.createDataFrame(rows, "device long, at string, user long").withColumn("at", F.col("at").cast("timestamp"))
    got = joins.fill_from_latest(log, "device", "at", "user", "found", "seen").select("device", F.col("at").cast("string"), "found", F.col("seen").cast("string"))
    seen = "2023-01-01 10:00:00"
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (1, seen, 5, seen), (1, "2023-01-03 00:00:00", 5, seen), (1, "2023-01-01 09:59:59", None, None),
        (2, "2023-01-01 11:00:00", None, None), (None, "2023-01-01 11:00:00", None, None), (1, None, None, None)], key=repr)


def test_groups_too_small_for_an_interval(spark):
    users = spark.createDataFrame([(2, 3), (4, 5), (1, 9)], "id long, hits long")
    both = experiments.compare_groups(users, F.col("id") % 2 != 0, ["hits"]).first()
    assert tuple(both) == ("hits", 2, 1, 4.0, 9.0, 5.0, None, None)
    alone = experiments.compare_groups(users.filter("id != 1"), F.col("id") % 2 != 0, ["hits"]).first()
    assert tuple(alone) == ("hits", 2, 0, 4.0, None, None, None, None)


def test_erasure_leaves_other_partitions_alone_and_can_be_repeated(spark, tmp_path):
    rows = [(1, "a"), (2, "a"), (None, "a"), (1, "b"), (1, "b"), (3, "c"), (1, None), (2, None)]
    table = spark.createDataFrame(rows, "user_id long, part string")
    path = str(tmp_path / "log")
    writers.write_partitions(table, path, ["part"], whole=True)
    untouched = sorted(os.listdir(f"{path}/part=c"))
    request = spark.createDataFrame([(1,), (1,), (None,), (99,)], "user_id long")
    assert sorted(erase(path, table, "part", "user_id", request), key=repr) == [("a", 1), ("b", 2), (None, 1)]
    assert erase(path, table, "part", "user_id", request) == []
    left = writers.read_partitioned(spark, path, table, ["part"]).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([r for r in rows if r[0] != 1], key=repr)
    assert sorted(os.listdir(f"{path}/part=c")) == untouched


def test_erased_users_leave_log_and_date_lists(spark, sf001):
    events = web.web_events(spark, sf001)
    left = web.user_data_erasure(spark, sf001)
    account = {(r[0]): r[1] for r in spark.read.parquet(output_path(spark, sf001, "erasure_account"))
               .groupBy("table_name").agg(F.sum("num_erased")).collect()}
    assert account["web_events"] + left.count() == events.count()
    lists = spark.read.parquet(output_path(spark, sf001, "erasure", "users_cumulated"))
    assert lists.filter("user_id % 10 = 0").isEmpty() and not lists.isEmpty()
    assert account["users_cumulated"] == events.filter("user_id % 10 = 0").select("user_id").distinct().count()


def test_erasing_few_users_does_not_shuffle_the_log(spark, tmp_path, monkeypatch, capsys):
    table = spark.createDataFrame([(1, "a"), (2, "a")], "user_id long, part string")
    path = str(tmp_path / "log")
    writers.write_partitions(table, path, ["part"], whole=True)
    write = writers.write_partitions
    monkeypatch.setattr(writers, "write_partitions", lambda rest, *a, **b: (rest.explain(), write(rest, *a, **b))[1])
    assert erase(path, table, "part", "user_id", spark.createDataFrame([(1,)], "user_id long")) == [("a", 1)]
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_digests_tell_texts_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("", "")], "a string, b string")
    digests = rows.unionAll(rows).select(text_digest("a", "b").alias("digest")).distinct().collect()
    assert len(digests) == 6 and {len(r["digest"]) for r in digests} == {32}
