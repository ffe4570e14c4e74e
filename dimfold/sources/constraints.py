"""Declared keys, required columns and value domains, checked as a job that reports violations.

Parquet does not enforce keys or NOT NULL.  Each key becomes one aggregation, and a table's other
rules share one; the report has one row per rule, violated or not.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "rule", "columns", "violating_keys", "violating_rows")


class ConstraintViolation(RuntimeError):
    """Raised when a rule that must hold (a NOT NULL rule) is violated."""


@dataclass(frozen=True)
class Rule:
    table: str
    kind: str  # "key", "not_null" or "domain"
    columns: tuple[str, ...]
    allowed: tuple[str, ...] = field(default=())


def _label(rule: Rule) -> list[Column]:
    return [F.lit(rule.table).alias("table_name"), F.lit(rule.kind).alias("rule"),
            F.lit(",".join(rule.columns)).alias("columns")]


def _check_key(df: DataFrame, rule: Rule) -> DataFrame:
    per_key = df.groupBy(*rule.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).alias("violating_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violating_rows"),
    ).select(*_label(rule), "violating_keys", "violating_rows")


def _broken(rule: Rule) -> Column:
    """Whether a row breaks a NOT NULL or domain rule."""
    if rule.kind == "not_null":
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rule.columns])
    if rule.kind == "domain":
        c = F.col(rule.columns[0])
        return c.isNotNull() & ~c.isin(*rule.allowed)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def _check_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All rules of one table that look at single rows, counted in one pass."""
    counts = df.agg(*[F.count_if(_broken(r)).alias(f"_{i}") for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(*_label(r), F.lit(None).cast("long").alias("violating_keys"), F.col(f"_{i}").alias("violating_rows"))
        for i, r in enumerate(rules)])))


def constraint_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: ``table_name, rule, columns, violating_keys, violating_rows``."""
    parts = [_check_key(tables[r.table], r) for r in rules if r.kind == "key"]
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind != "key":
            by_table.setdefault(r.table, []).append(r)
    parts += [_check_rows(tables[name], of_table) for name, of_table in by_table.items()]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def raise_on_not_null(report: DataFrame) -> None:
    """Fail the run when any NOT NULL rule has violating rows (reads the small report only)."""
    failed = report.filter((F.col("rule") == "not_null") & (F.col("violating_rows") > 0)).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.columns}: {r.violating_rows}" for r in failed)
        raise ConstraintViolation(f"NOT NULL violated: {names}")


@dataclass(frozen=True)
class Reference:
    """Key ``columns`` of ``table`` that must stand in ``parent`` (there named ``parent_columns``)."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ()


def _reference_label(reference: Reference) -> list[Column]:
    return [F.lit(reference.table).alias("table_name"), F.lit(",".join(reference.columns)).alias("columns"), F.lit(reference.parent).alias("parent_table")]


def unmatched_keys(table: DataFrame, parent: DataFrame, reference: Reference) -> DataFrame:
    """Distinct keys of ``table`` that no row of ``parent`` has: ``key`` (as text), ``rows`` that have it,
    and ``complete``, whether no part of it is NULL.

    Keys are counted before the join, so a frequent key is one row in it.
    """
    keys = table.groupBy(*reference.columns).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(*[F.col(p).alias(c) for p, c in zip(reference.parent_columns or reference.columns, reference.columns)])
    return keys.join(known, list(reference.columns), "left_anti").select(
        *_reference_label(reference), F.array(*[F.col(c).cast("string") for c in reference.columns]).alias("key"),
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in reference.columns]).alias("complete"), "rows")


def reference_report(unmatched: DataFrame, references: list[Reference]) -> DataFrame:
    """One row per reference: ``null_rows``, ``orphan_rows`` and ``orphan_keys``, 0 where nothing is wrong."""
    label = ["table_name", "columns", "parent_table"]
    listed = unmatched.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*_reference_label(r)) for r in references])))
    counts = unmatched.groupBy(*label).agg(
        F.sum(F.when(~F.col("complete"), F.col("rows"))).alias("null_rows"), F.sum(F.when(F.col("complete"), F.col("rows"))).alias("orphan_rows"),
        F.count_if("complete").alias("orphan_keys"))
    return listed.join(counts, label, "left").select(*label, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("null_rows", "orphan_rows", "orphan_keys")])
