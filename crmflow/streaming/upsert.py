"""Keyed upserts into a stored table.

A batch of changes and the table's current rows are merged by a caller-given rule
and stored as the table's next version (see ``crmflow.warehouse``). A batch stopped
at any point leaves the table as it was, and replaying a batch gives the same table
when the merge rule is idempotent. One writer per table is assumed. Where the
cluster has a table format with MERGE, the same rules can feed it instead.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from crmflow.warehouse import TableStore


def _named(table_dir: str) -> tuple[str, str]:
    """The warehouse location and the table name that a table's folder stands for."""
    location, _, name = table_dir.rstrip("/").rpartition("/")
    return location, name


def table_store(spark: SparkSession, table_dir: str) -> TableStore:
    """The store that holds the table in ``table_dir``."""
    return TableStore(spark, _named(table_dir)[0])


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rows of a table."""
    location, name = _named(table_dir)
    return spark.read.parquet(TableStore(spark, location).current_path(name))


def upsert(store: TableStore, table_dir: str, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``merge(current rows and changes)`` as the new current rows.

    ``merge`` gets the union of both (same columns) and must return one row per
    key. The version before stays for readers that still use it; earlier ones that
    ``store`` wrote itself are deleted.
    """
    _, name = _named(table_dir)
    if store.exists(name):
        store.remove_superseded(name)
        changes = changes.unionByName(changes.sparkSession.read.parquet(store.current_path(name)))
    store.write(name, merge(changes))
