"""Comparing two groups of users: means, their difference and its confidence interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard errors on each side of a difference that cover it in 95% of experiments.
Z_95 = 1.96


def compare_groups(users: DataFrame, treated: Column, metrics: Sequence[str], z: float = Z_95) -> DataFrame:
    """One row per metric: users and mean of the control and the treatment group, and their difference.

    ``users`` has one row per user and ``treated`` tells the groups apart.  An empty group has no mean;
    a group of fewer than two users has no variance, so the interval's bounds are NULL.
    """
    groups = {"control": ~treated, "treatment": treated}

    def measured(metric: str) -> Column:
        value = F.col(metric).cast("double")
        parts = [F.lit(metric).alias("metric")]
        for name, member in groups.items():
            mine = F.when(member, value)
            parts += [F.count(mine).alias(f"{name}_users"), F.avg(mine).alias(f"{name}_mean"), F.var_samp(mine).alias(f"{name}_variance")]
        return F.struct(*parts)

    # All metrics come from one aggregation, which every task combines to a single row.
    read = users.agg(F.array(*map(measured, metrics)).alias("metrics")).select(F.inline("metrics"))
    difference = F.col("treatment_mean") - F.col("control_mean")
    margin = F.lit(z) * F.sqrt(F.try_divide("control_variance", "control_users") + F.try_divide("treatment_variance", "treatment_users"))
    return read.select("metric", "control_users", "treatment_users", "control_mean", "treatment_mean", difference.alias("difference"),
                       (difference - margin).alias("ci_low"), (difference + margin).alias("ci_high"))
