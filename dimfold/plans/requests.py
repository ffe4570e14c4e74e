"""Request-stream jobs: ingest with quarantine, dedup, geolocation, publishing, windows, sessions.

Each job runs a checkpointed Structured Streaming query over the files of the raw request
stream with ``availableNow`` (process what has arrived, then stop); run again, it resumes from
its checkpoint.  The returned DataFrame is the sink's content read back.

Windows and sessions are returned with those still open, which are read from the stream's state and
grow when new files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.session import configure, output_path
from dimfold.sources.tables import REQUEST_LOG_SCHEMA, read_table, stream_glob
from dimfold.streaming import requests as rq
from dimfold.streaming import sinks
from dimfold.streaming.sources import file_stream
from dimfold.streaming.windows import drop_repeated, open_sessions, open_windows, sessions, tumbling_counts

VALID_COLUMNS = rq.RAW_COLUMNS + ("event_timestamp",)


#: Files that one micro-batch takes from a backlog.
FILES_PER_BATCH = 1000


def _raw(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    configure(spark)
    return file_stream(spark, stream_glob(root, "request_log"), REQUEST_LOG_SCHEMA, max_files_per_trigger=files_per_batch)


def _read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def ingest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse the stream; valid records and quarantined ones go to two tables, each micro-batch
    replacing its own output so a replay after failure never duplicates rows."""
    base = output_path(spark, root, "request_ingest")
    valid_path, quarantine_path = os.path.join(base, "valid"), os.path.join(base, "quarantine")
    write_valid, write_bad = sinks.replace_batch(valid_path), sinks.replace_batch(quarantine_path)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_valid(rq.valid_records(batch), batch_id)
            write_bad(rq.quarantined_records(batch), batch_id)
        finally:
            batch.unpersist()

    q = sinks.start(rq.parse_event_time(_raw(spark, root)), os.path.join(base, "_checkpoint"), sink=route)
    sinks.run_available(q)
    return (_read_batches(spark, valid_path, VALID_COLUMNS),
            _read_batches(spark, quarantine_path, rq.RAW_COLUMNS + ("reason",)))


def request_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw requests with their parsed UTC ``event_timestamp``, copies kept."""
    return ingest(spark, root)[0]


def request_time_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw requests whose event time is missing or cannot be parsed, with the reason."""
    return ingest(spark, root)[1]


def request_stream_dedup(spark: SparkSession, root: str, lateness: str = "3 hours",
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Valid requests with redelivered copies dropped.

    Dedup state expires with the watermark.  ``lateness`` must exceed the greatest delay of a
    request, since the stream drops rows that arrive after the watermark has passed them.
    """
    base = output_path(spark, root, "request_dedup")
    valid = rq.valid_records(rq.parse_event_time(_raw(spark, root, files_per_batch)))
    deduped = drop_repeated(valid, "event_timestamp", lateness)
    sink = os.path.join(base, "sink")
    sinks.run_available(sinks.start(deduped, os.path.join(base, "_checkpoint"), fmt="parquet", path=sink))
    return spark.read.parquet(sink).select(*VALID_COLUMNS)


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_locations")


def _processed_stream(spark: SparkSession, root: str) -> DataFrame:
    valid = rq.valid_records(rq.parse_event_time(_raw(spark, root)))
    return rq.geolocate(valid, _locations(spark, root))


def request_geo_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Processed events with location JSON, appended to a sink table batch by batch (replay-safe)."""
    base = output_path(spark, root, "processed_events")
    sink = os.path.join(base, "table")
    q = sinks.start(_processed_stream(spark, root), os.path.join(base, "_checkpoint"), sink=sinks.replace_batch(sink))
    sinks.run_available(q)
    return _read_batches(spark, sink, rq.PROCESSED_COLUMNS)


def processed_events_publish(spark: SparkSession, root: str) -> DataFrame:
    """Processed events published as JSON messages to a folder (one message per line)."""
    base = output_path(spark, root, "processed_events_topic")
    sink = os.path.join(base, "messages")
    msgs = rq.to_message(_processed_stream(spark, root))
    sinks.run_available(sinks.start(msgs, os.path.join(base, "_checkpoint"), fmt="text", path=sink))
    return spark.read.text(sink).select("value")


def _windowed(spark: SparkSession, root: str, keys, name: str) -> DataFrame:
    base = output_path(spark, root, name)
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "_checkpoint")
    valid = rq.valid_records(rq.parse_event_time(_raw(spark, root)))
    sinks.run_available(sinks.start(tumbling_counts(valid, "event_timestamp", keys, "5 minutes", "15 seconds"), checkpoint, path=sink))
    still_open = open_windows(spark, checkpoint, keys)
    return spark.read.schema(still_open.schema).parquet(sink).unionByName(still_open)


def host_tumbling_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per host in five-minute event-time windows, emitted once after a 15-second watermark."""
    out = _windowed(spark, root, ["host"], "host_tumbling_hits")
    return out.select("window_start", "window_end", "host", "num_hits")


def host_referrer_tumbling_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per host and referrer in five-minute windows, a second query with its own checkpoint."""
    out = _windowed(spark, root, ["host", "referrer"], "host_referrer_tumbling_hits")
    return out.select("window_start", "window_end", "host", "referrer", "num_hits")


def ip_host_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per IP and host with a five-minute inactivity gap, exact copies dropped."""
    base = output_path(spark, root, "ip_host_sessions")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "_checkpoint")
    valid = rq.valid_records(rq.parse_event_time(_raw(spark, root)))
    sinks.run_available(sinks.start(sessions(valid, "event_timestamp", ["ip", "host"], "5 minutes", "3 hours"), checkpoint, path=sink))
    still_open = open_sessions(spark, checkpoint, ["ip", "host"])
    return spark.read.schema(still_open.schema).parquet(sink).unionByName(still_open)


def session_stats_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Average events and seconds per session for each host."""
    s = ip_host_sessions(spark, root)
    seconds = F.col("session_end").cast("double") - F.col("session_start").cast("double")
    return s.groupBy("host").agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.avg(F.col("num_events").cast("double")).alias("avg_events_per_session"),
        F.avg(seconds).alias("avg_session_seconds"),
    )


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of events per session per host (rank error 1/10000)."""
    s = ip_host_sessions(spark, root)
    return s.groupBy("host").agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.percentile_approx("num_events", 0.5, 10000).cast("long").alias("p50_events"),
        F.percentile_approx("num_events", 0.95, 10000).cast("long").alias("p95_events"),
    )


def country_hits_daily(spark: SparkSession, root: str) -> DataFrame:
    """Processed events per UTC date, host and country ('' for unknown locations)."""
    p = request_geo_enrichment(spark, root)
    country = F.coalesce(F.get_json_object("geodata", "$.country"), F.lit(""))
    return p.groupBy(F.to_date("event_time").alias("date"), "host", country.alias("country")).agg(
        F.count(F.lit(1)).alias("num_hits"), F.count_distinct("ip").alias("num_ips"))


def user_agent_family(user_agent: str) -> str:
    """Coarse client family of a user-agent string: bot, mobile, desktop or unknown."""
    text = user_agent.strip().lower()
    if text in ("", "-"):
        return "unknown"
    if any(word in text for word in ("bot", "crawler", "spider", "headless")):
        return "bot"
    if any(word in text for word in ("mobile", "android", "iphone", "ipad")):
        return "mobile"
    return "desktop"


def user_function_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Raw requests with ``agent_family`` from a Python function registered for SQL as ``agent_family``
    and evaluated once per distinct user agent."""
    from pyspark.sql import types as T

    from dimfold.operators.udf import apply_per_distinct, register

    udf = register(spark, "agent_family", user_agent_family, T.StringType())
    raw = read_table(spark, root, "request_log").select("host", "ip", "url", "user_agent")
    return apply_per_distinct(raw, "user_agent", udf, "agent_family")
