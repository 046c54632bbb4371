"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ["order_extract", "stage_patients", "stage_admissions", "stage_diagnoses",
                "stage_labs", "assistant_responses"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        problems.append(f"columns {got_cols} != {want_cols}")
        return problems
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(rel.fetchall())
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    if missing or extra:
        problems.append(f"missing {missing[:limit]} extra {extra[:limit]}")
    return problems
