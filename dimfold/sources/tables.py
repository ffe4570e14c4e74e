"""Raw tables: one Parquet file or folder per table under a root folder.

Timestamps stored without a zone are read as UTC instants (``timestamp``), so every job sees
the same instants whatever the session zone was when the table was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.session import configure

# Declared record schema of the raw request stream (all text, as received from the message bus).
REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in ("url", "referrer", "user_agent", "host", "ip", "headers", "event_time")
    ]
)

# Declared schema of the web event log, used when event files arrive as CSV.
WEB_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType(), True),
        T.StructField("referrer", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("device_id", T.LongType(), True),
        T.StructField("host", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# Declared schema of the match table, used when match files arrive as CSV.
MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType(), True),
        T.StructField("mapid", T.StringType(), True),
        T.StructField("map_name", T.StringType(), True),
        T.StructField("map_description", T.StringType(), True),
        T.StructField("is_team_game", T.BooleanType(), True),
        T.StructField("playlist_id", T.StringType(), True),
        T.StructField("game_variant_id", T.StringType(), True),
        T.StructField("is_match_over", T.BooleanType(), True),
        T.StructField("completion_date", T.TimestampType(), True),
        T.StructField("match_duration", T.StringType(), True),
        T.StructField("game_mode", T.StringType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def as_utc(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamp columns into UTC instants (the session is pinned to UTC)."""
    casts = {
        f.name: F.col(f.name).cast(T.TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    configure(spark)
    return as_utc(spark.read.parquet(table_path(root, name)))


def stream_glob(root: str, name: str) -> str:
    """A path pattern matching a table's files, usable as a file-stream source.

    A file stream source needs a folder or a pattern; the bracket turns a single file into a
    one-file pattern without changing what it matches.
    """
    path = table_path(root, name)
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
