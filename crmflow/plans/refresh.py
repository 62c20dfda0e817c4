"""Refresh jobs: rebuild stored raw and bronze tables.

Every table is replaced as a new version (see ``crmflow.warehouse``). The new
versions are published together once all of them are built, so if any build
fails, every stored table keeps its old rows. Entity chains are independent, so
they run as concurrent Spark jobs from a thread pool and share the cluster;
bronze always reads the freshly built raw table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from crmflow.entities import ALL_ENTITIES, check_entity
from crmflow.plans.models import build_bronze, build_raw
from crmflow.warehouse import MissingTableError, StoredTable, TableStore

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("n_rows", LongType(), False),
    StructField("n_columns", IntegerType(), False),
])

LAYERS = ("raw", "bronze")


class RefreshError(RuntimeError):
    """One or more tables failed to build; earlier versions stay current."""


def _report(spark: SparkSession, tables: list[StoredTable]) -> DataFrame:
    return spark.createDataFrame([(t.name, t.n_rows, t.n_columns) for t in tables], REPORT_SCHEMA)


def _chain(spark, root, store, entity, layers):
    raw = build_raw(spark, root, entity, store, publish=False) if "raw" in layers else None
    bronze = build_bronze(store, entity, raw, publish=False) if "bronze" in layers else None
    return [t for t in (raw, bronze) if t]


def refresh(spark: SparkSession, root: str, store: TableStore, entities=None,
            layers=LAYERS, parallelism: int = 6) -> DataFrame:
    """Rebuild the chosen layers of the chosen entities; report rows and columns per table.

    Raises ``RefreshError`` naming every failed entity after the others finish;
    no table changes then.
    """
    entities = list(entities or ALL_ENTITIES)
    for e in entities:
        check_entity(e)
    for layer in layers:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
    if "raw" not in layers:
        for e in entities:
            if not store.exists(f"raw_{e}"):
                raise MissingTableError(f"raw table raw_{e} is missing; refresh raw first")
    results: dict[str, list[StoredTable]] = {}
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(entities)))) as pool:
        futures = {e: pool.submit(_chain, spark, root, store, e, layers) for e in entities}
        for e, fut in futures.items():
            try:
                results[e] = fut.result()
            except BaseException as exc:  # report every failed chain, not just the first
                errors[e] = exc
    if errors:
        detail = "; ".join(f"{e}: {type(x).__name__}: {str(x)[:300]}" for e, x in errors.items())
        raise RefreshError(f"refresh failed for {', '.join(errors)}: {detail}")
    tables = [t for layer in layers for e in entities for t in results[e] if t.name.startswith(layer + "_")]
    store.publish(tables)
    return _report(spark, tables)


def refresh_layers(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Rebuild all six raw and six bronze tables."""
    return refresh(spark, root, store)


def refresh_entity_chain(spark: SparkSession, root: str, store: TableStore, entity: str) -> DataFrame:
    """Rebuild one entity's raw table, then its bronze table; other tables are untouched."""
    check_entity(entity)
    return refresh(spark, root, store, entities=[entity])


def refresh_bronze_from_raw(spark: SparkSession, store: TableStore, entities=None) -> DataFrame:
    """Rebuild bronze tables from the stored raw tables, without reading landed files."""
    return refresh(spark, "", store, entities=entities, layers=("bronze",))
