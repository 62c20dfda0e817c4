"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``*.sql`` file beside a job module computes that job's expected rows
directly from the landed-record tables, registered as views under their
names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def all_reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files("crmflow.plans.sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
