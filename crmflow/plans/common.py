"""Helpers shared by the jobs: where results are stored, and how inputs are read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crmflow.entities import ENGAGEMENTS
from crmflow.operators.engagements import engagement_core
from crmflow.operators.latest import current_engagements, current_objects
from crmflow.session import scratch_dir
from crmflow.sources.record_tables import landed_records
from crmflow.warehouse import TableStore


@dataclass(frozen=True)
class CurrentTables:
    """Stored ``latest_<entity>`` tables (name -> path), which reports can read in place of landed records."""

    paths: dict[str, str]

    def read(self, spark: SparkSession, entity: str) -> DataFrame:
        return spark.read.parquet(self.paths[f"latest_{entity}"])


def default_store(spark: SparkSession, store: TableStore | None = None) -> TableStore:
    """The given store, or a fresh warehouse below the session's shared checkpoint folder."""
    return store or TableStore(spark, scratch_dir(spark, "warehouse"))


def store_and_read(spark: SparkSession, name: str, df: DataFrame, store: TableStore | None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the stored rows (cuts the lineage)."""
    s = default_store(spark, store)
    s.write(name, df)
    return s.read(name)


def current(spark: SparkSession, tables_dir: str | CurrentTables, entity: str) -> DataFrame:
    """Current version per id of an object entity, from its landed records or as stored."""
    if isinstance(tables_dir, CurrentTables):
        return tables_dir.read(spark, entity)
    return current_objects(landed_records(spark, tables_dir, entity))


def engagement_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed engagement records with key fields typed leniently, as bronze types them."""
    return engagement_core(landed_records(spark, tables_dir, ENGAGEMENTS))


def current_engagement_rows(spark: SparkSession, tables_dir: str | CurrentTables) -> DataFrame:
    """Current version per engagement id, from landed records or as stored."""
    if isinstance(tables_dir, CurrentTables):
        return tables_dir.read(spark, ENGAGEMENTS)
    return current_engagements(engagement_records(spark, tables_dir))
