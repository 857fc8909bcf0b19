"""Helpers that compare a Spark result with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("event_log", "courses", "course_updates", "event_archive")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (under $TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return (type(v).__name__, v)


def normalize(rows) -> list[tuple]:
    """Rows as sortable tuples of comparable values."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame and a reference query, order ignored."""
    rel = con.sql(sql)
    ref_cols = [c for c in rel.columns]
    ref_rows = rel.fetchall()
    got_cols = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    if got_cols != ref_cols:
        return False, f"columns differ: {got_cols} vs {ref_cols}"
    a, b = normalize(got_rows), normalize(ref_rows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
