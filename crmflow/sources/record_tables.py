"""Landed-record tables: Parquet copies of the landing area, one row per record.

A record store folder holds ``crm_<entity>.parquet`` tables whose rows are
records exactly as they lie in landed files (``properties`` as JSON text,
times as ISO text) with the ``filename`` of the file, plus ``crm_files``, the
listing of every landed object with its arrival time. Only objects whose name
ends in ``.json`` hold records that loads read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.entities import ALL_ENTITIES, OBJECT_ENTITIES, check_entity
from crmflow.functions.paths import is_record_file


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def all_rows(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Every row of an entity's record table, including objects that no load reads."""
    check_entity(entity, ALL_ENTITIES)
    return spark.read.parquet(table_path(tables_dir, f"crm_{entity}"))


def landed_records(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Records in files ending '.json' of one entity."""
    return all_rows(spark, tables_dir, entity).where(is_record_file("filename"))


def landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the five object entities in one frame, tagged with ``entity``."""
    frames = [landed_records(spark, tables_dir, e).withColumn("entity", F.lit(e)) for e in OBJECT_ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of landed objects: filename, entity, layout, landed_at."""
    return spark.read.parquet(table_path(tables_dir, "crm_files"))
