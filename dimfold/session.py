"""Session settings and the locations jobs write to.

Jobs write their tables under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for reliable checkpoints, so every executor can reach it).  Only a
local session without that setting (a laptop or a unit test) gets a private folder, created once
and registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CONFIGURED_KEY = "spark.dimfold.configured"


def pin_utc(spark: SparkSession) -> None:
    """Dates and times in every job are UTC; timestamps without zone are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Largest side adaptive execution may broadcast, judged on its measured (materialized) size.
MEASURED_BROADCAST_BYTES = 32 * 1024 * 1024


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on.

    * UTC for all dates and times.
    * Adaptive execution with skew-join splitting, so a key holding a large share of the rows is
      split across tasks at runtime.
    * State of streams on the executors' disks, so it may outgrow their memory.  Its rows are not
      counted: the count would look every key up once more whenever it is written or removed.
    * No broadcast from size *estimates*: a join side is broadcast only when a count proves it
      small (see ``operators.joins``) or when adaptive execution has measured it after a shuffle.

    Results depend on UTC, so every call sets it.  The rest is set once per session, and later
    changes by the caller stay.
    """
    pin_utc(spark)
    if spark.conf.get(_CONFIGURED_KEY, None):
        return
    spark.conf.set(_CONFIGURED_KEY, "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(MEASURED_BROADCAST_BYTES))


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job output: ``spark.checkpoint.dir`` when set, else a private one."""
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="dimfold-"))
    # Spark adds a folder of its own to the one it is given; without the setting, jobs write there too.
    return (root or context.getCheckpointDir()).rstrip("/")


def _input_key(root: str) -> str:
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """The lasting location of a job's table or checkpoint for the raw tables under ``root``.

    A rerun finds what the last run left: it replaces the same partitions, or resumes the stream.
    """
    base = shared_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "dimfold", _input_key(root), *parts)


def new_path(spark: SparkSession, *parts: str) -> str:
    """A location no other run uses, for copies that are only measured."""
    return output_path(spark, uuid.uuid4().hex, *parts)


def table_name(root: str, *parts: str) -> str:
    """The catalog name of a job's table for the raw tables under ``root``."""
    return "_".join(("dimfold", _input_key(root)) + parts)
