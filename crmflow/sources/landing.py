"""Scans of one entity in a landing area: ``<root>/crm/<entity>/...``.

``filename`` is always the path below the landing root, e.g.
``crm/deals/20241002/000748.json``, so stored tables do not depend on where
the landing area is mounted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crmflow.entities import (ENGAGEMENT_PARTS, ENGAGEMENTS, OBJECT_ENTITIES, check_entity,
                              entity_folder)
from crmflow.functions.paths import partition_date, partition_time
from crmflow.operators.envelope import envelope_read_schema, to_raw_envelope
from crmflow.session import case_sensitive
from crmflow.sources.json_tree import LandingReadError, scan_json, scan_shallow

_DATE_FOLDER = re.compile(r"^\d{8}$")


def scan_objects(spark: SparkSession, root: str, entity: str, layout: str = "lines",
                 folder: str | None = None, properties_schema: StructType | None = None) -> DataFrame:
    """Raw envelope of one object entity (or of ``folder`` below it).

    Without ``properties_schema`` the properties struct is inferred over every
    record (one extra pass over the files). With it, records are read with the
    declared envelope and that struct, in a single pass and no inference;
    undeclared keys are then dropped, which is the trade a fixed schema makes.
    """
    check_entity(entity, OBJECT_ENTITIES)
    spark = case_sensitive(spark)
    path = folder or entity_folder(root, entity)
    if properties_schema is not None:
        declared = envelope_read_schema(StructType([StructField("properties", properties_schema, True)]))
        scanned = scan_json(spark, path, schema=declared, layout=layout, root=root)
    elif layout == "lines":
        # One listing and one inference pass; the inferred frame is then shaped, not re-read.
        scanned = scan_json(spark, path, root=root)
    else:
        scanned = scan_json(spark, path, layout=layout, root=root)
    return to_raw_envelope(shape_envelope(scanned))


def shape_envelope(scanned: DataFrame) -> DataFrame:
    """Envelope columns with their raw types from an inferred scan (absent columns as NULL)."""
    target = envelope_read_schema(scanned.schema)
    cols = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in scanned.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    return scanned.select(*cols, "filename")


def scan_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Raw engagements: the five top-level parts as JSON text, plus filename."""
    return scan_shallow(case_sensitive(spark), entity_folder(root, ENGAGEMENTS), list(ENGAGEMENT_PARTS), root=root)


def scan_entity(spark: SparkSession, root: str, entity: str, partition_date_folder: str = "",
                properties_schema: StructType | None = None) -> DataFrame:
    """One entity's records, optionally from one date folder only, tagged with their origin.

    With a date, only ``crm/<entity>/<date>/`` is listed and read (at any depth
    below it); a date folder without files is an error. Adds ``partition_date``
    (first 8-digit segment, '' if none), ``partition_time`` (6-digit file stem,
    '' otherwise), ``source_table`` (the entity) and ``source_file`` (the path).
    Give the stored raw table's ``properties_schema`` to get the same columns
    whatever keys the one folder holds.
    """
    check_entity(entity, OBJECT_ENTITIES)
    folder = entity_folder(root, entity)
    if partition_date_folder:
        if not _DATE_FOLDER.match(partition_date_folder):
            raise ValueError(f"partition date must be 8 digits, got {partition_date_folder!r}")
        folder = f"{folder}/{partition_date_folder}"
    try:
        raw = scan_objects(spark, root, entity, folder=folder, properties_schema=properties_schema)
    except LandingReadError:
        raise
    except Exception as exc:
        raise LandingReadError(f"cannot read {folder}: {exc}") from exc
    return raw.select(
        "id", "properties", "createdAt", "updatedAt", "archived",
        partition_date("filename").alias("partition_date"),
        partition_time("filename").alias("partition_time"),
        F.lit(entity).alias("source_table"),
        F.col("filename").alias("source_file"),
    )


def preview_file(spark: SparkSession, root: str, filename: str, n: int = 5,
                 order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` records of one landed file, typed from that file alone.

    Without ``order_by`` any ``n`` records are shown; with it, the first ``n``
    in that order (a top-n, so the choice is repeatable).
    """
    spark = case_sensitive(spark)
    path = f"{root.rstrip('/')}/{filename}"
    df = spark.read.option("mode", "FAILFAST").json(path)
    out = to_raw_envelope(shape_envelope(df.withColumn("filename", F.lit(filename)))).drop("filename")
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
