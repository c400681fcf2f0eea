"""Comparing a Spark result with DuckDB's reading of the same reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ["cluster_info", "company_master", "host_info", "host_hba", "datastore_info", "vm_info", "vm_disk",
          "vm_config", "vm_network", "ci_inventory", "service_records", "sustainability_readings", "service_offerings", "vm_history"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages (empty when equal)."""
    rel = con.sql(sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {rel.columns}")
    ours = sorted(rows_of(df), key=_sort_key)
    theirs = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=_sort_key)
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} vs {len(theirs)}")
    bad = [(a, b) for a, b in zip(ours, theirs) if not (len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)))]
    for a, b in bad[:3]:
        problems.append(f"spark {a}\n   sql {b}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
