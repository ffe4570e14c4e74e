"""Profiles of tables: what each column holds, before anything is built on it."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longer texts are told apart by their SHA-256 digest, so that they are not shuffled whole.
WHOLE_BYTES = 64


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _ranges(name: str, first: int, df: DataFrame) -> DataFrame:
    """Rows, missing and blank values and the range of every column, in one aggregation."""
    def column(number: int, field: T.StructField) -> Column:
        value = _quoted(field.name)
        blank = F.count_if(F.trim(value) == "") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("long")
        return F.struct(F.lit(number).alias("column"), F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("num_nulls"), blank.alias("num_blank"),
                        F.min(value).cast("string").alias("min_value"), F.max(value).cast("string").alias("max_value"))

    read = df.agg(F.count(F.lit(1)).alias("num_rows"), F.array(*map(column, count(first), df.schema.fields)).alias("columns"))
    return read.select(F.lit(name).alias("table_name"), "num_rows", F.inline("columns"))


def _values(first: int, df: DataFrame) -> DataFrame:
    """One row per row and column, with a number or a text that is equal for equal values only.

    Columns go by their number, from ``first``, and whole numbers and times stay numbers: counting holds
    every distinct value in memory, where names and texts would take several times the room.
    """
    def number(field: T.StructField) -> Column:
        value = _quoted(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.unix_micros(value)
        return value.cast("long") if isinstance(field.dataType, T.IntegralType) else F.lit(None).cast("long")

    def text(field: T.StructField) -> Column:
        value = _quoted(field.name)
        if isinstance(field.dataType, (T.IntegralType, T.TimestampType)):
            return F.lit(None).cast("string")
        if isinstance(field.dataType, T.StringType):
            return F.when(F.octet_length(value) > WHOLE_BYTES, F.concat(F.lit("sha256:"), F.sha2(value, 256))).otherwise(value)
        if isinstance(field.dataType, T.FractionalType) and not isinstance(field.dataType, T.DecimalType):
            value = value + F.lit(0.0)  # -0.0 becomes 0.0
        return value.cast("string")

    cells = [F.struct(F.lit(i).alias("column"), number(f).alias("number"), text(f).alias("text")) for i, f in enumerate(df.schema.fields, first)]
    return df.select(F.inline(F.array(*cells)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, missing, blank and distinct values, top share and range.

    Equal values are counted inside each task first, so a value that most rows share costs no more than
    others.  An empty table has its rows too, with no share and no range.
    """
    firsts = list(accumulate((len(df.columns) for df in tables.values()), initial=0))
    ranges = reduce(DataFrame.unionAll, [_ranges(n, i, df) for i, (n, df) in zip(firsts, tables.items())])
    values = reduce(DataFrame.unionAll, [_values(i, df) for i, df in zip(firsts, tables.values())])
    counts = values.filter("number is not null or text is not null").groupBy("column", "number", "text").agg(F.count(F.lit(1)).alias("rows"))
    distinct = counts.groupBy("column").agg(F.count(F.lit(1)).alias("num_distinct"), F.max("rows").alias("top"))
    top_share = F.when(F.col("num_rows") > 0, F.coalesce("top", F.lit(0)) / F.col("num_rows"))
    return ranges.join(distinct, "column", "left").select(
        "table_name", "column_name", "num_rows", "num_nulls", "num_blank", F.coalesce("num_distinct", F.lit(0)).alias("num_distinct"),
        top_share.cast("double").alias("top_share"), "min_value", "max_value")
