"""Applying a caller's Python function to a column of a table or stream, also from SQL.

The function runs as an Arrow-batched pandas UDF.  ``apply_per_distinct`` calls it once per
distinct input value and joins the results back, which is much cheaper when the column has
few distinct values (user agents, hosts, codes) than calling it for every row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.joins import join_dimension


def vectorized(fn: Callable[[object], object], return_type: T.DataType) -> Callable[..., Column]:
    """Wrap a scalar Python function as a pandas UDF that maps a batch at a time."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))

    return apply


def register(spark: SparkSession, name: str, fn: Callable[[object], object], return_type: T.DataType):
    """Register ``fn`` under ``name`` so SQL can call it; returns the column function."""
    udf = vectorized(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def apply_per_distinct(df: DataFrame, column: str, udf: Callable[..., Column], output: str) -> DataFrame:
    """Add ``output`` = ``udf(column)``, evaluating the function once per distinct value.

    A stream has no distinct values to join with, so there it is evaluated for every row.
    """
    if df.isStreaming:
        return df.withColumn(output, udf(F.col(column)))
    keys = df.select(column).distinct()
    mapped = keys.select(F.col(column).alias("_k"), udf(F.col(column)).alias(output))
    joined = join_dimension(df, mapped.withColumnRenamed("_k", column), column, "left")
    return joined.select(*df.columns, output)
