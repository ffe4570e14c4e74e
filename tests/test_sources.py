"""CSV round trips, partitioned writes, upserts, constraint reports and layouts on hand-made rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from dimfold.sources import writers
from dimfold.sources.constraints import ConstraintViolation, Rule, constraint_report, raise_on_not_null
from dimfold.sources.csv import read_csv, write_csv
from dimfold.sources.tables import MATCHES_SCHEMA


def test_csv_round_trip_keeps_awkward_text(spark):
    ts = datetime.datetime(2023, 3, 27, 14, 3, 22, 123456)
    rows = [
        ("m1", "map,1", 'Name "quoted"', "line one\nline two", True, "p", "g", True, ts, "PT12M3.4S", "Slayer"),
        ("m2", "map2", None, "", False, "p", "g", False, None, "PT1M", "Ñandú über café"),
        ("m3", "map3", "été", "a\r\nb, \"c\"", None, "p", "g", True, ts, "", None),
    ]
    df = spark.createDataFrame(rows, MATCHES_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, MATCHES_SCHEMA)
    expected = df.withColumn("map_description", F.when(F.col("map_description") != "", F.col("map_description")))
    expected = expected.withColumn("match_duration", F.when(F.col("match_duration") != "", F.col("match_duration")))
    assertDataFrameEqual(back, expected)


def test_partition_rerun_replaces_only_its_partition(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    d1, d2 = datetime.date(2023, 1, 1), datetime.date(2023, 1, 2)
    first = spark.createDataFrame([(1, d1), (2, d1), (3, d2)], "v int, date date")
    writers.write_partitions(first, path, ["date"])
    again = spark.createDataFrame([(9, d2)], "v int, date date")
    out = writers.write_partitions(again, path, ["date"])
    assert sorted((r.v, r.date) for r in out.collect()) == [(1, d1), (2, d1), (9, d2)]
    only_d1 = spark.read.parquet(path).filter(F.col("date") == d1)
    assert sorted(r.v for r in only_d1.collect()) == [1, 2]


def test_upsert_inserts_and_replaces(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, keep string, v int")
    updates = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    out = writers.upsert(target, updates, ["k"], ["v"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 10), (2, "b", 21), (3, None, 30)]


def test_constraint_report_and_not_null_failure(spark):
    # made-up rows with a repeated key, a NULL and an out-of-domain value
    t = spark.createDataFrame([(1, "F"), (1, "X"), (None, None), (2, "G")], "id int, pos string")
    rules = [Rule("t", "key", ("id",)), Rule("t", "not_null", ("id",)), Rule("t", "domain", ("pos",), ("F", "C", "G"))]
    report = {r.rule: (r.violating_keys, r.violating_rows) for r in constraint_report({"t": t}, rules).collect()}
    assert report == {"key": (1, 1), "not_null": (None, 1), "domain": (None, 1)}
    with pytest.raises(ConstraintViolation):
        raise_on_not_null(constraint_report({"t": t}, rules))


def test_layout_report_shape(spark, sf001):
    from dimfold.plans.matches import layout_size_comparison

    out = layout_size_comparison(spark, sf001).collect()
    assert {(r.table_name, r.layout) for r in out} == {
        ("web_events", "sorted"), ("web_events", "unsorted"), ("match_details", "sorted"), ("match_details", "unsorted")}
    assert all(r.bytes > 0 and r.files > 0 for r in out)


def test_function_enrichment_matches_plain_python(spark, sf001):
    from dimfold.plans.requests import user_agent_family, user_function_enrichment

    out = user_function_enrichment(spark, sf001)
    for r in out.select("user_agent", "agent_family").distinct().collect():
        assert r.agent_family == (None if r.user_agent is None else user_agent_family(r.user_agent))
    assert out.count() == spark.read.parquet(os.path.join(sf001, "request_log.parquet")).count()
    n = spark.sql("SELECT count(*) FROM VALUES ('Mozilla/5.0 (iPhone)') AS t(ua) WHERE agent_family(ua) = 'mobile'")
    assert n.first()[0] == 1


def test_sql_over_named_frames(spark):
    from dimfold.sources.io import query_tables

    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    out = query_tables(spark, "WITH t AS (SELECT * FROM {a} WHERE k > :lo) SELECT v FROM t", {"lo": 1}, a=a)
    assert [r.v for r in out.collect()] == ["y"]


def test_enforce_schema_required_and_optional(spark):
    from pyspark.sql import types as T

    from dimfold.sources.io import enforce_schema

    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), True)])
    ok = enforce_schema(spark.createDataFrame([("1", None)], "id string, name string"), schema)
    assert ok.collect()[0].id == 1
    bad = enforce_schema(spark.createDataFrame([(None, "a")], "id string, name string"), schema)
    with pytest.raises(Exception, match="required field id"):
        bad.collect()


def test_period_spine(spark):
    from dimfold.sources.io import period_spine

    assert [r.period for r in period_spine(spark, 3, 5).collect()] == [3, 4, 5]
    assert period_spine(spark, 5, 3).count() == 0
    days = period_spine(spark, datetime.date(2023, 1, 30), datetime.date(2023, 2, 2)).collect()
    assert [r.period.day for r in days] == [30, 31, 1, 2]


def test_append_binds_by_name(spark):
    from dimfold.sources.io import append

    path = os.path.join(tempfile.mkdtemp(), "t")
    append(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    append(spark.createDataFrame([("b", 2)], "v string, k int").select("k", "v"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
