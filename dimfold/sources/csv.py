"""CSV exchange files: written with a header and RFC 4180 quoting, read under a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by writer and reader: header line, double quotes escaped by doubling,
# NULL as an empty unquoted field, ISO timestamps, and quoted values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str = "none") -> None:
    """CSV files under ``path``, with a folder for each value of ``partition_by``, which files then lack."""
    w = df.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a declared schema (no inference pass over the data)."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    )
