"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import json
import math
import os

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, as_json: bool = False):
    if value is None:
        return None
    if as_json and isinstance(value, str):
        return norm(json.loads(value))
    if isinstance(value, Row):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return "nan"
        return float(f"{float(value):.9g}")
    if isinstance(value, (int, np.integer)):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(columns, rows, json_columns=()):
    out = []
    for r in rows:
        out.append(tuple(norm(v, c in json_columns) for c, v in zip(columns, r)))
    return sorted(out, key=repr)


def spark_rows(df: DataFrame, json_columns=()):
    return df.columns, rows_of(df.columns, [tuple(r) for r in df.collect()], json_columns)


def duck_rows(root: str, sql: str, json_columns=()):
    con = duckdb_views(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, rows_of(cols, res.fetchall(), json_columns)


def assert_same(df: DataFrame, root: str, sql: str, json_columns=()):
    s_cols, s_rows = spark_rows(df, json_columns)
    d_cols, d_rows = duck_rows(root, sql, json_columns)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        missing = [r for r in d_rows if r not in s_set][:3]
        extra = [r for r in s_rows if r not in d_set][:3]
        raise AssertionError(f"rows differ; in duckdb only: {missing}; in spark only: {extra}")
