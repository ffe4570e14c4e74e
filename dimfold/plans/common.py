"""Helpers shared by the jobs: raw inputs, scalar bounds and the device dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators.dedup import distinct_rows
from dimfold.sources.tables import read_table


def web_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def devices(spark: SparkSession, root: str) -> DataFrame:
    """The device dimension with redelivered copies removed (one row per device id)."""
    return distinct_rows(read_table(spark, root, "devices"), ["device_id"])


def last_event_date(events: DataFrame, ts: str = "event_time"):
    """The UTC date of the latest event: one scalar computed by an aggregation."""
    return events.agg(F.max(F.to_date(F.col(ts))).alias("d")).first()["d"]


def scalar(df: DataFrame, expr) -> object:
    return df.agg(expr.alias("v")).first()["v"]
