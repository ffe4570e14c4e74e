"""Event-time aggregation of streams: tumbling windows and inactivity sessions.

The stream emits a window or session once, when the watermark has passed its end.  What is still open
stays in the stream's state: ``open_windows`` and ``open_sessions`` read it from there, so a report is
complete after every run and the next run goes on counting where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_repeated(events: DataFrame, ts: str, lateness: str) -> DataFrame:
    """Drop exact copies that arrive within ``lateness`` of each other.

    The state holds a fingerprint of 128 bits for every row, not the row.
    """
    # A hash skips NULLs, so which columns are NULL counts too.
    columns = [F.col(c) for c in events.columns]
    marks = [*columns, *[c.isNull() for c in columns]]
    prints = {"_print_1": F.xxhash64(*marks), "_print_2": F.xxhash64(F.lit(1), *marks)}
    return events.withColumns(prints).withWatermark(ts, lateness).dropDuplicatesWithinWatermark(list(prints)).drop(*prints)


def tumbling_counts(events: DataFrame, ts: str, keys: Sequence[str], size: str = "5 minutes",
                    watermark: str = "15 seconds", name: str = "num_hits") -> DataFrame:
    """Rows per epoch-aligned ``[start, start + size)`` window and keys, with bounded disorder."""
    counted = events.withWatermark(ts, watermark)
    agg = counted.groupBy(F.window(F.col(ts), size).alias("w"), *keys).agg(F.count(F.lit(1)).alias(name))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name)


def open_windows(spark: SparkSession, checkpoint: str, keys: Sequence[str], name: str = "num_hits") -> DataFrame:
    """The windows that a stopped ``tumbling_counts`` stream has not emitted yet, as counted so far."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        *[F.col("key")[k].alias(k) for k in keys], F.col("value.count").alias(name))


def sessions(events: DataFrame, ts: str, keys: Sequence[str], gap: str = "5 minutes",
             watermark: str = "3 hours", dedup: bool = True) -> DataFrame:
    """Sessions per keys: a row more than ``gap`` after the previous one starts a new session.

    Rows exactly ``gap`` apart share a session; a session ends ``gap`` after its last row.  With
    ``dedup`` exact repeated rows are dropped first (state bounded by the same watermark).
    """
    # Merge sessions inside each task before the shuffle, so a busy key sends few partial sessions.
    events.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    rows = drop_repeated(events, ts, watermark) if dedup else events.withWatermark(ts, watermark)
    agg = rows.groupBy(*keys, F.session_window(F.col(ts), gap).alias("s")).agg(F.count(F.lit(1)).alias("num_events"))
    return agg.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "num_events")


def open_sessions(spark: SparkSession, checkpoint: str, keys: Sequence[str]) -> DataFrame:
    """The sessions that a stopped ``sessions`` stream has not emitted yet, with their events so far."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col("key")[k].alias(k) for k in keys], F.col("value.session_window.start").alias("session_start"),
                        F.col("value.session_window.end").alias("session_end"), F.col("value.count").alias("num_events"))
