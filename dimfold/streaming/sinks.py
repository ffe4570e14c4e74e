"""Replay-safe stream sinks and running a stream over everything available."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_partition(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def replace_batch(path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer whose output for batch N lives in ``path/batch_id=N``.

    A micro-batch replayed after a failure overwrites its own folder, so delivery to the table
    is exactly once even though ``foreachBatch`` runs at least once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        w.save(batch_partition(path, batch_id))

    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def start(df: DataFrame, checkpoint: str, name: str | None = None, mode: str = "append",
          sink: Callable[[DataFrame, int], None] | None = None, fmt: str | None = None,
          path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a checkpointed stream to a ``foreachBatch`` sink or a file sink."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return w.foreachBatch(sink).start()
    return w.format(fmt or "parquet").start(path)


def kafka_sink(df: DataFrame, options: dict[str, str], checkpoint: str) -> StreamingQuery:
    """Publish a ``value`` column (JSON text) to a Kafka topic named in ``options``.

    ``options`` (servers, topic, security settings) are passed as given and never logged.  Needs
    the Kafka connector on the cluster's classpath.
    """
    return (df.select("value").writeStream.format("kafka").options(**options)
            .option("checkpointLocation", checkpoint).start())
