"""Table layout comparison: the same rows written unsorted and sorted within partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.session import new_path
from dimfold.sources.writers import file_layout


def compare_layouts(tables: dict[str, tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """For each table write it twice, partitioned the same way, and report bytes and files.

    ``unsorted``: rows rebalanced by partition value, whose tasks grow in number with the data; ``sorted``: the same partitions with rows sorted by the
    given columns inside each task.
    """
    rows = []
    for name, (df, partition_by, sort_by) in tables.items():
        spark = df.sparkSession
        base = df.hint("rebalance", *partition_by)
        layouts = {
            "unsorted": base,
            "sorted": base.sortWithinPartitions(*partition_by, *sort_by),
        }
        for layout, out in layouts.items():
            path = new_path(spark, "layout", name, layout)
            out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
            stats = file_layout(spark.read.parquet(path)).select(
                F.lit(name).alias("table_name"), F.lit(layout).alias("layout"),
                F.lit(",".join(sort_by) if layout == "sorted" else "").alias("sorted_by"),
                "bytes", "files",
            )
            rows.append(stats)
    return reduce(DataFrame.unionByName, rows)
