"""Erasing the rows of given keys from stored, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.operators.joins import BROADCAST_MAX_ROWS
from dimfold.sources import writers

#: Folder value of a partition whose column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def erase(path: str, like: DataFrame, partition: str, key: str, request: DataFrame) -> list[tuple]:
    """Erase every row whose ``key`` is in ``request`` from the table at ``path``.

    The table has the columns of ``like`` and is partitioned by ``partition``.  Only partitions with such
    rows are written anew.  Returns the erased rows per partition, as (value, rows).  A NULL, unknown or
    repeated key in the request erases nothing more, and repeating a request changes nothing, so a run
    that was interrupted is simply run again.
    """
    spark = like.sparkSession
    keys = request.select(key).dropna().distinct()
    if keys.count() <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)  # spares a shuffle of the stored rows
    stored = writers.read_partitioned(spark, path, like, [partition])
    erased = stored.join(keys, key, "left_semi").groupBy(partition).count().collect()
    if not erased:
        return []
    values = [r[0] for r in erased]
    touched = F.col(partition).isin([v for v in values if v is not None])
    if None in values:
        touched = touched | F.col(partition).isNull()
    rest = stored.filter(touched).join(keys, key, "left_anti")
    kept = {r[0] for r in rest.select(partition).distinct().collect()}
    writers.write_partitions(rest, path, [partition])
    # A partition without remaining rows gets none from that write, so it is replaced by an empty one.
    for value in set(values) - kept:
        folder = f"{path}/{partition}={NULL_PARTITION if value is None else value}"
        like.drop(partition).limit(0).write.mode("overwrite").parquet(folder)
    return [tuple(r) for r in erased]
