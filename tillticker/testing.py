"""Helpers to compare a job's result with an expected table: rows are
compared as multisets, floats within a tolerance, times as UTC."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

LOG_TABLES = ("purchase_log", "trade_log", "ticker_updates", "news_items", "beer_orders",
              "text_records", "inbound_messages")


def duckdb_views(con, source_dir: str, tables=LOG_TABLES) -> None:
    """Register each log under ``source_dir`` as a DuckDB view named after it."""
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def rows_of_records(records) -> list[tuple]:
    """Normalize and sort rows so two results compare as multisets."""
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: repr(_key(r)))


def same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with float tolerance; returns (ok, message)."""
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        if len(a) != len(e):
            return False, f"width differs: {a} vs {e}"
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {e}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"{a} != {e}"
            elif x != y:
                return False, f"{a} != {e}"
    return True, "ok"


def spark_rows(df) -> list[tuple]:
    """Collect a (small) result for comparison; times as naive UTC.

    PySpark hands timestamps to Python as naive times of the Python
    process's local zone, whatever the session zone is."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.astimezone(dt.timezone.utc)
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(vals)
    return rows_of_records(out)


def duckdb_rows(con, sql: str) -> list[tuple]:
    """Rows of a DuckDB query, normalized for comparison."""
    return rows_of_records(con.execute(sql).fetchall())
