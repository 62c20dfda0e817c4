"""Compare a Spark result with a reference result, row by row, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RECORD_TABLES = ("crm_contacts", "crm_companies", "crm_deals", "crm_users", "crm_communications",
                 "crm_engagements", "crm_files")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RECORD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when equal)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for ra, rb in zip(a, b):
        if not _close(ra, rb):
            out.append(f"spark {ra} != reference {rb}")
            if len(out) >= limit:
                break
    return out
