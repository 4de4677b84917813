"""Compare a Spark report with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import os
from pathlib import Path

import duckdb

TABLES = ["tracker_events", "event_changes", "event_documents", "enrollments", "patients",
          "attribute_values", "program_stages", "tracked_attributes"]


def data_root(sf: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(v) for v in row))
    return out


def diff(spark_side: list[tuple], sql_side: list[tuple], limit: int = 5) -> str:
    a, b = collections.Counter(spark_side), collections.Counter(sql_side)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"spark rows {len(spark_side)}, sql rows {len(sql_side)}; "
            f"only in spark: {list(only_a)[:limit]}; only in sql: {list(only_b)[:limit]}")
