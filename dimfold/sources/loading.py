"""Loading files that keep arriving: each file once, typed, with unusable rows set aside."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.sources.csv import CSV_OPTIONS
from dimfold.sources.writers import has_partition
from dimfold.streaming import sinks

_UNREAD, _USABLE = "_unread", "_usable"


def load_csv_files(spark: SparkSession, folder: str, schema: T.StructType, required: Sequence[str], base: str,
                   files_per_batch: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Append the rows of new CSV files anywhere under ``folder`` to a table under ``base``.

    Returns the table and the quarantine: rows that lack a ``required`` field or do not fit ``schema``,
    with ``reason`` naming the fields, and ``source_file``.  A checkpoint remembers files by name, so one
    that is offered again, also in another folder, adds nothing.  An interrupted load continues where it
    stopped, and a repeated batch replaces its own rows.  Empty text counts as missing, like in the files.
    """
    declared = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), T.StructField(_UNREAD, T.StringType())])
    files = (
        spark.readStream.schema(declared).options(**CSV_OPTIONS)
        .options(multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=_UNREAD)
        # Names alone tell files apart; none is ever too old to load.
        .options(recursiveFileLookup="true", fileNameOnly="true", maxFileAge="36500d", maxFilesPerTrigger=str(files_per_batch))
        .csv(folder))
    values = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in schema if isinstance(f.dataType, T.StringType)}
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), c) for c in required])
    reason = F.when(F.col(_UNREAD).isNotNull(), "does not fit the declared columns").when(missing != "", F.concat(F.lit("missing "), missing))
    judged = files.withColumns(values).withColumns({"reason": reason, "source_file": F.col("_metadata.file_name")})

    aside = T.StructType([*schema, *(T.StructField(c, T.StringType()) for c in ("line", "reason", "source_file"))])
    checkpoint = os.path.join(base, "_checkpoint")
    if has_partition(spark, os.path.join(base, "loaded"), "batch_id", 0):
        return _load_into_two_tables(judged, schema, aside, base, checkpoint)

    rows = os.path.join(base, "rows")
    write = sinks.replace_batch(rows, partition_by=[_USABLE])

    def route(batch: DataFrame, batch_id: int) -> None:
        # A task keeps a file open for usable rows and one for the others; at this number it would begin to sort.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "3")
        write(batch.withColumnRenamed(_UNREAD, "line").withColumn(_USABLE, F.col("reason").isNull()), batch_id)

    sinks.run_available(sinks.start(judged, checkpoint, sink=route))
    stored = spark.read.schema(T.StructType([*aside, T.StructField(_USABLE, T.BooleanType())])).parquet(rows)
    return stored.filter(F.col(_USABLE)).select(*schema.names), stored.filter(~F.col(_USABLE)).select(*aside.names)


def _load_into_two_tables(judged: DataFrame, schema: T.StructType, aside: T.StructType, base: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Go on with a load whose first batches lie in a folder for usable rows and one for the others."""
    spark = judged.sparkSession
    loaded, quarantine = os.path.join(base, "loaded"), os.path.join(base, "quarantine")
    write_loaded, write_quarantine = sinks.replace_batch(loaded), sinks.replace_batch(quarantine)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_loaded(batch.filter("reason is null").select(*schema.names), batch_id)
            write_quarantine(batch.filter("reason is not null").withColumnRenamed(_UNREAD, "line"), batch_id)
        finally:
            batch.unpersist()

    sinks.run_available(sinks.start(judged, checkpoint, sink=route))
    return (spark.read.schema(schema).parquet(loaded).select(*schema.names), spark.read.schema(aside).parquet(quarantine).select(*aside.names))
