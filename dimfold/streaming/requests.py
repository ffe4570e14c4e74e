"""The raw request stream: strict event-time parsing with a quarantine side output, geolocation
enrichment and the processed-event message format.

Every transform here takes a streaming or a batch DataFrame alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.functions import json_object, parse_strict_instant
from dimfold.operators.joins import join_dimension

RAW_COLUMNS = ("url", "referrer", "user_agent", "host", "ip", "headers", "event_time")
PROCESSED_COLUMNS = ("ip", "event_time", "referrer", "host", "url", "geodata")
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_timestamp``: the UTC instant of ``event_time`` if it is well-formed, else NULL."""
    return raw.withColumn("event_timestamp", parse_strict_instant(F.col("event_time")))


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("event_timestamp").isNotNull())


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Records whose event time cannot be parsed, raw text kept, with the reason."""
    missing = F.col("event_time").isNull() | (F.trim(F.col("event_time")) == "")
    reason = F.when(missing, F.lit("missing")).otherwise(F.lit("unparseable"))
    return parsed.filter(F.col("event_timestamp").isNull()).select(*RAW_COLUMNS, reason.alias("reason"))


def geolocate(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Processed events: location JSON looked up by exact IP; unknown IPs get ``{}``.

    The lookup is joined (broadcast when a count proves it small) instead of calling a service
    per row; missing members become ''.
    """
    loc = locations.select(
        F.col("ip").alias("_lip"),
        json_object(
            ("country", F.coalesce(F.col("country"), F.lit(""))),
            ("state", F.coalesce(F.col("state"), F.lit(""))),
            ("city", F.coalesce(F.col("city"), F.lit(""))),
        ).alias("_geo"),
    )
    j = join_dimension(valid, loc.withColumnRenamed("_lip", "ip"), "ip", "left")
    return j.select(
        "ip", F.col("event_timestamp").alias("event_time"), "referrer", "host", "url",
        F.coalesce(F.col("_geo"), F.lit("{}")).alias("geodata"),
    )


def to_message(processed: DataFrame) -> DataFrame:
    """One JSON message per processed event; the downstream window jobs read the same names."""
    return processed.select(json_object(
        ("ip", F.col("ip")),
        ("event_time", F.date_format(F.col("event_time"), MESSAGE_TIME_FORMAT)),
        ("referrer", F.col("referrer")),
        ("host", F.col("host")),
        ("url", F.col("url")),
        ("geodata", F.col("geodata")),
    ).alias("value"))
