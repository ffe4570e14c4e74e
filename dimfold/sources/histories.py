"""Type-2 histories stored by version, so that a step reads the open runs and nothing older.

Version N holds the runs that are open as of period N and those that closed in N.  The history as of N
is version N and the closed runs of all versions before.  A closed run is written once and never again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.sources import writers


def save_history(history: DataFrame, path: str, keys: Sequence[str], start: str, current: str, as_of: int) -> None:
    """Replace the table at ``path`` with ``history`` as of ``as_of``; a run closed where the next one starts."""
    closed = F.lead(start).over(Window.partitionBy(*keys).orderBy(start))
    rows = history.drop(current).withColumns({"open": closed.isNull(), "version": F.coalesce(closed, F.lit(as_of)).cast("int")})
    writers.write_partitions(rows, path, ["version"], whole=True)


def open_runs(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """The runs open as of ``version``, from that partition only; None if the table has none."""
    if not writers.has_partition(spark, path, "version", version):
        return None
    runs = spark.read.parquet(f"{path}/version={version}").filter("open").drop("open")
    return None if runs.isEmpty() else runs


def save_step(step: DataFrame, path: str, version: int) -> None:
    """Write what a step made of the open runs (see ``operators.scd.scd2_step``) as ``version``."""
    writers.write_partitions(step.withColumn("version", F.lit(version)), path, ["version"])


def read_history(spark: SparkSession, path: str, current: str, as_of: int) -> DataFrame:
    """The whole history as of ``as_of``, which every row has in ``current``."""
    rows = spark.read.parquet(path).filter((F.col("version") == as_of) | ((F.col("version") < as_of) & ~F.col("open")))
    return rows.drop("open", "version").withColumn(current, F.lit(as_of).cast("int"))
