"""Streaming jobs: windows close once, late rows respect the watermark, restarts resume from the
checkpoint, replayed batches do not duplicate, and stream results agree with batch definitions."""

from __future__ import annotations

import datetime
import os
import tempfile

import pandas as pd
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.udf import apply_per_distinct, register
from dimfold.plans import requests as jobs
from dimfold.session import configure
from dimfold.sources.tables import stream_glob
from dimfold.streaming import sinks
from dimfold.streaming.sources import file_stream
from dimfold.streaming.windows import drop_repeated, open_sessions, open_windows, sessions, tumbling_counts

# Times in these tests are seconds after this (window-aligned) instant.
EPOCH = datetime.datetime(2023, 3, 27)


def _write_batches(spark, folder, batches):
    for i, seconds in enumerate(batches):
        rows = [("h", EPOCH + datetime.timedelta(seconds=s)) for s in seconds]
        spark.createDataFrame(rows, "host string, ts timestamp").coalesce(1).write.parquet(
            os.path.join(folder, f"batch={i:03d}"))


def _run_windows(spark, src, base, watermark="15 seconds"):
    schema = spark.read.parquet(src).schema
    events = file_stream(spark, os.path.join(src, "batch=*"), schema, max_files_per_trigger=1).select("host", "ts")
    counts = tumbling_counts(events, "ts", ["host"], "5 minutes", watermark)
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    sinks.run_available(sinks.start(counts, checkpoint, fmt="parquet", path=sink))
    found = spark.read.parquet(sink).collect() + open_windows(spark, checkpoint, ["host"]).collect()
    assert len({r.window_start for r in found}) == len(found)
    return {(r.window_start - EPOCH).total_seconds(): r.num_hits for r in found}


def test_tumbling_windows_drop_late_rows_and_close_once(spark):
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[10, 20], [400], [500], [30, 310], [2000]])
    # 30 arrives after the watermark (500 - 15 s) passed its window's end; 310's window is still open
    assert _run_windows(spark, src, base) == {0: 2, 300: 3, 1800: 1}


def test_sessions_gap_is_inclusive(spark):
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[0, 300, 601, 601]])
    schema = spark.read.parquet(src).schema
    events = file_stream(spark, os.path.join(src, "batch=*"), schema).select("host", "ts")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    sinks.run_available(sinks.start(sessions(events, "ts", ["host"], "5 minutes", "3 hours"), checkpoint, fmt="parquet", path=sink))
    got = sorted(((r.session_start - EPOCH).total_seconds(), (r.session_end - EPOCH).total_seconds(), r.num_events)
                 for r in spark.read.parquet(sink).collect() + open_sessions(spark, checkpoint, ["host"]).collect())
    assert got == [(0, 600, 2), (601, 901, 1)]


def test_restart_resumes_without_repeating(spark):
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[10, 20], [400]])
    schema = spark.read.parquet(src).schema
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")

    def run():
        events = file_stream(spark, os.path.join(src, "batch=*"), schema)
        sinks.run_available(sinks.start(events, ckpt, fmt="parquet", path=sink))

    run()
    _write_batches_from(spark, src, 2, [[500], [600]])
    run()
    seconds = sorted((r.ts - EPOCH).total_seconds() for r in spark.read.parquet(sink).collect())
    assert seconds == [10, 20, 400, 500, 600]


def _write_batches_from(spark, folder, start, batches):
    for i, secs in enumerate(batches, start):
        rows = [("h", EPOCH + datetime.timedelta(seconds=s)) for s in secs]
        spark.createDataFrame(rows, "host string, ts timestamp").coalesce(1).write.parquet(
            os.path.join(folder, f"batch={i:03d}"))


def test_replayed_batch_replaces_its_rows(spark):
    path = tempfile.mkdtemp()
    write = sinks.replace_batch(path)
    batch = spark.createDataFrame([(1,), (2,)], "x int")
    write(batch, 7)
    write(batch, 7)
    write(batch, 8)
    assert spark.read.parquet(path).count() == 4


def _file_order(root):
    pdf = pq.read_table(os.path.join(root, "request_log.parquet")).to_pandas()
    ok = pdf.event_time.fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z")
    pdf = pdf[ok].copy()
    pdf["ts"] = pd.to_datetime(pdf.event_time.str[:-1], format="%Y-%m-%dT%H:%M:%S.%f", errors="coerce")
    pdf = pdf[pdf.ts.notna()].reset_index(drop=True)
    prior_max = pdf.ts.cummax().shift(1)
    pdf["late"] = pdf.ts < prior_max - pd.Timedelta(seconds=15)
    pdf["window_start"] = pdf.ts.dt.floor("5min")
    return pdf


def _check_bounds(out, pdf, keys):
    got = out.toPandas()
    grouped = pdf.assign(one=1, ok=(~pdf.late).astype(int)).groupby(["window_start", *keys], dropna=False)
    bounds = grouped.agg(all=("one", "sum"), kept=("ok", "sum")).reset_index()
    merged = bounds.merge(got, on=["window_start", *keys], how="outer", indicator=True)
    assert (merged._merge != "right_only").all()
    present = merged[merged._merge == "both"]
    assert ((present.num_hits >= present.kept) & (present.num_hits <= present["all"])).all()
    assert (merged[merged._merge == "left_only"].kept == 0).all()
    assert (got.window_end - got.window_start == pd.Timedelta(minutes=5)).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_host_windows_within_bounds(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = _file_order(sf001)
    _check_bounds(jobs.host_tumbling_hits(spark, sf001), pdf, ["host"])
    _check_bounds(jobs.host_referrer_tumbling_hits(spark, sf001), pdf, ["host", "referrer"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_quantiles_rank_within_one_percent(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    q = {r.host: r for r in jobs.session_length_quantiles(spark, sf001).collect()}
    per_host = jobs.ip_host_sessions(spark, sf001).toPandas().groupby("host").num_events
    for host, values in per_host:
        v = sorted(values)
        n = len(v)
        assert q[host].num_sessions == n
        for p, got in ((0.5, q[host].p50_events), (0.95, q[host].p95_events)):
            assert got in v
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_visitors_within_error(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from dimfold.plans import web

    approx = web.host_daily_visitors_approx(spark, sf001)
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    exact = events.groupBy("host", F.to_date("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("hits_exact"), F.count_distinct("user_id").alias("visitors"))
    j = approx.join(exact, ["host", "date"], "full").collect()
    for r in j:
        assert r.hits == r.hits_exact
        assert abs(r.approx_visitors - r.visitors) <= max(0.05 * r.visitors, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_plus_valid_is_input(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    valid = jobs.request_stream_ingest(spark, sf001).count()
    bad = jobs.request_time_quarantine(spark, sf001)
    assert valid + bad.count() == spark.read.parquet(os.path.join(sf001, "request_log.parquet")).count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"missing", "unparseable"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_read_back(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    msgs = jobs.processed_events_publish(spark, sf001)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("ip", "event_time", "referrer", "host", "url", "geodata")])
    back = msgs.select(F.from_json("value", schema).alias("m")).select(
        "m.ip", F.to_timestamp("m.event_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("event_time"),
        "m.referrer", "m.host", "m.url", "m.geodata")
    enriched = jobs.request_geo_enrichment(spark, sf001)
    assert back.count() == enriched.count()
    assert back.exceptAll(enriched).count() == 0 and enriched.exceptAll(back).count() == 0


def test_window_state_survives_a_restart(spark):
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[10, 20], [400]])
    assert _run_windows(spark, src, base) == {0: 2, 300: 1}
    _write_batches_from(spark, src, 2, [[500], [30, 310], [2000]])
    assert _run_windows(spark, src, base) == {0: 2, 300: 3, 1800: 1}


def test_copies_are_told_apart_by_which_fields_are_missing(spark):
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = [("x", None, EPOCH), (None, "x", EPOCH), ("x", None, EPOCH), (None, None, EPOCH), ("x", "x", EPOCH)]
    spark.createDataFrame(rows, "a string, b string, ts timestamp").write.parquet(os.path.join(src, "batch=0"))
    events = file_stream(spark, os.path.join(src, "batch=*"), spark.read.parquet(os.path.join(src, "batch=0")).schema)
    sinks.run_available(sinks.start(drop_repeated(events, "ts", "1 hour"), os.path.join(base, "ckpt"), path=os.path.join(base, "sink")))
    assert spark.read.parquet(os.path.join(base, "sink")).count() == 4
    state = spark.read.format("statestore").load(os.path.join(base, "ckpt"))
    assert all(f.dataType.simpleString() == "bigint" for f in state.schema["key"].dataType)  # fingerprints, no texts


def _drop_copies(spark, src, base):
    events = file_stream(spark, os.path.join(src, "batch=*"), T.StructType([T.StructField("host", T.StringType()), T.StructField("ts", T.TimestampType())]))
    query = sinks.start(drop_repeated(events, "ts", "3 hours"), os.path.join(base, "ckpt"), path=os.path.join(base, "sink"))
    sinks.run_available(query)
    return sum(p.stateOperators[0].customMetrics["rocksdbGetCount"] for p in query.recentProgress)


def test_each_row_is_looked_up_once_to_find_copies(spark):
    configure(spark)
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[*range(100), *range(50)]])
    assert _drop_copies(spark, src, base) == 150
    assert spark.read.parquet(os.path.join(base, "sink")).count() == 100


def test_a_stream_that_counted_its_state_goes_on_without(spark):
    configure(spark)
    counted = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    src, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(spark, src, [[10, 20, 20]])
    before = spark.conf.get(counted)
    spark.conf.set(counted, "true")
    try:
        _drop_copies(spark, src, base)
    finally:
        spark.conf.set(counted, before)
    _write_batches_from(spark, src, 1, [[20, 30]])
    _drop_copies(spark, src, base)
    assert sorted((r.ts - EPOCH).total_seconds() for r in spark.read.parquet(os.path.join(base, "sink")).collect()) == [10, 20, 30]


def test_a_function_gives_the_same_on_a_stream(spark, sf0001):
    agent = register(spark, "agent_family", jobs.user_agent_family, T.StringType())
    path = os.path.join(sf0001, "request_log.parquet")
    raw = spark.read.parquet(path).select("user_agent", "url")
    stream = file_stream(spark, stream_glob(sf0001, "request_log"), spark.read.parquet(path).schema).select("user_agent", "url")
    base = tempfile.mkdtemp()
    sinks.run_available(sinks.start(apply_per_distinct(stream, "user_agent", agent, "family"), os.path.join(base, "ckpt"), path=os.path.join(base, "sink")))
    streamed = spark.read.parquet(os.path.join(base, "sink"))
    batch = apply_per_distinct(raw, "user_agent", agent, "family")
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty() and not batch.isEmpty()
