"""Stream sources: JSON records from a message bus, or files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` (a folder or pattern) as a stream, in arrival order, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def kafka_json_stream(spark: SparkSession, options: dict[str, str], schema: T.StructType) -> DataFrame:
    """JSON records from a Kafka topic parsed with a declared schema.

    ``options`` are passed to the Kafka source as given (servers, topic, security settings);
    they are never printed or logged.  Needs the Kafka connector on the cluster's classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")
