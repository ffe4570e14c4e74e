"""Writing job output: overwrite, partitioned snapshots, bucketed tables, new versions, layouts.

A job never overwrites the table it is reading: a new version goes to a new location.  A job over
all periods replaces its whole table, so nothing of an earlier input stays.  A step for one period
replaces only that period's partition (dynamic partition overwrite), so re-running it is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     sort_within: Sequence[str] = (), rebalance: bool = True, whole: bool = False) -> DataFrame:
    """Write ``df`` into ``path`` partitioned by ``partition_by``, replacing only the partitions it
    has, or with ``whole`` the whole table.

    Rows are rebalanced on the partition columns first: each task then writes few files, and
    adaptive execution splits a partition value that is much larger than the others across
    several tasks (and merges small ones), with no sampling pass over the data.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return read_partitioned(df.sparkSession, path, df, partition_by)


def read_partitioned(spark: SparkSession, path: str, like: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Read a partitioned table back with the column order of ``like`` and its partition column
    types (partition values are stored as folder names)."""
    # The known schema spares a pass over the file footers to infer it.
    back = spark.read.schema(like.schema).option("basePath", path).parquet(path)
    return back.select(*like.columns)


def has_partition(spark: SparkSession, path: str, column: str, value) -> bool:
    """Whether the table at ``path`` has a partition for ``value``."""
    try:
        spark.read.schema("_any int").parquet(f"{path}/{column}={value}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def partition_or_build(history: DataFrame, path: str, column: str, value) -> DataFrame:
    """The partition ``value`` of the table at ``path``, for a step that continues from it.

    Only when that partition is missing is ``history`` computed and written to the table.
    """
    if not has_partition(history.sparkSession, path, column, value):
        write_partitions(history, path, [column])
    return read_partitioned(history.sparkSession, path, history, [column]).filter(F.col(column) == F.lit(value))


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int = 16,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a catalog table hash-bucketed and sorted on ``key`` and return it.

    Tables bucketed the same way on the join key join without an exchange.  With ``partition_by``
    every partition has its own ``buckets``, so a join reads only the partitions that it filters for.
    """
    # The writer puts a row into the bucket of this hash; dealing rows by it gives one file per bucket.
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    out = df.repartition(*partition_by, bucket) if partition_by else df.repartition(buckets, key)
    w = out.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys and replace ``update_cols`` of existing keys (a full join; no in-place write)."""
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in update_cols]).withColumn("_in_u", F.lit(True))
    j = t.join(u, keys, "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def file_layout(df_written: DataFrame) -> DataFrame:
    """Bytes and file count of the files behind a table read from storage."""
    files = df_written.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
    return files.agg(F.sum("s").cast("long").alias("bytes"), F.count(F.lit(1)).alias("files"))
