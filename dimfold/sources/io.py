"""Small table utilities: SQL over named frames, appends, typed reads and period spines."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def query_tables(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs and derived tables allowed) over DataFrames referenced as ``{name}``.

    No global views are registered, so concurrent jobs cannot see each other's tables.
    """
    return spark.sql(sql, args, **frames)


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to the table at ``path``, binding columns by name."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to ``schema`` by name; a NULL in a required (non-nullable) field fails the job.

    Optional fields stay NULL.  The check runs on the executors as part of the scan.
    """
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.when(value.isNull(), F.raise_error(F.lit(f"required field {field.name} is NULL"))) \
                .otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def period_spine(spark: SparkSession, start, end, step_days: int = 1) -> DataFrame:
    """Every period from ``start`` to ``end`` inclusive (dates or integers); empty when start > end."""
    if start > end:
        kind = T.DateType() if isinstance(start, datetime.date) else T.LongType()
        return spark.createDataFrame([], T.StructType([T.StructField("period", kind, False)]))
    if isinstance(start, datetime.date):
        seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step_days} DAYS"))
    else:
        seq = F.sequence(F.lit(start), F.lit(end), F.lit(step_days))
    return spark.range(1).select(F.explode(seq).alias("period"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union, columns bound by name."""
    return reduce(DataFrame.unionByName, frames)
