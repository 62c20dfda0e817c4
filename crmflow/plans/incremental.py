"""Bring stored raw tables up to date from the files uploaded since the last refresh.

Next to ``raw_<entity>`` the store keeps ``loaded_<entity>``: every loaded file
with the hash of its content and the types of its properties. A refresh reads
only files written since the last one. Rows of new files are added, rows of
files with new content replaced, and all others copied from the stored table.
The types of all loaded files together are those that a full refresh would
infer. If they change the type of a stored property, the stored values can't
tell what was landed, and the entity's files are all read once more.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DecimalType, DoubleType, LongType, NullType, StringType, StructField,
                               StructType, VariantType)

from crmflow.entities import ALL_ENTITIES, ENGAGEMENT_PARTS, ENGAGEMENTS, entity_folder
from crmflow.operators.envelope import envelope_read_schema, to_raw_envelope
from crmflow.session import case_sensitive, stored
from crmflow.sources.json_tree import json_texts, merge_json_types, scan_modified, variants
from crmflow.warehouse import StoredTable, TableStore

REPORT = "table_name string, n_new_files long, n_changed_files long, n_rows long"


def newest_uploads(uploads: DataFrame) -> DataFrame:
    """filename and content_hash of each file's newest upload; the greater hash of two at the same time."""
    newest = F.max(F.struct("landed_at", "content_hash"))
    return uploads.groupBy("filename").agg(newest.alias("u")).select("filename", F.col("u.content_hash").alias("content_hash"))


def landed_type(t: DataType) -> DataType:
    """The type that JSON inference gives to values of a VARIANT schema; mixed kinds are text."""
    if isinstance(t, StructType):
        return StructType([StructField(f.name, landed_type(f.dataType)) for f in sorted(t.fields, key=lambda f: f.name)])
    if isinstance(t, ArrayType):
        return ArrayType(landed_type(t.elementType))
    if isinstance(t, DecimalType):
        return DoubleType() if t.scale else LongType() if t.precision < 19 else t
    return StringType() if isinstance(t, VariantType) else t


def without_empty(t: DataType) -> DataType | None:
    """A type as a table stores it: only ever NULL is text, objects without keys don't count."""
    if isinstance(t, StructType):
        fields = [StructField(f.name, kept) for f in t.fields if (kept := without_empty(f.dataType))]
        return StructType(fields) if fields else None
    if isinstance(t, ArrayType):
        kept = without_empty(t.elementType)
        return ArrayType(kept) if kept else None
    return StringType() if isinstance(t, NullType) else t


def properties_type(loaded: DataFrame) -> DataType:
    """The type of ``properties`` over all loaded files; there are few distinct ones to merge."""
    merged: DataType = NullType()
    for r in loaded.where("properties_type IS NOT NULL").select("properties_type").distinct().orderBy("properties_type").collect():
        described = re.sub(r"\bOBJECT<", "STRUCT<", r["properties_type"])
        merged = merge_json_types(merged, landed_type(DataType.fromDDL(described)))
    found = StructType([StructField("properties", without_empty(merged) or StringType())])
    return envelope_read_schema(found)["properties"].dataType


def _read(spark: SparkSession, root: str, entity: str, properties: DataType | None, since: datetime | None) -> DataFrame:
    """Rows of the raw table from files written after ``since``."""
    if entity == ENGAGEMENTS:
        found = scan_modified(spark, entity_folder(root, entity), variants(list(ENGAGEMENT_PARTS)), root, since)
        return found.select(*json_texts(list(ENGAGEMENT_PARTS)), "filename")
    schema = envelope_read_schema(StructType([StructField("properties", properties)]))
    return to_raw_envelope(scan_modified(spark, entity_folder(root, entity), schema, root, since))


def _found_files(spark: SparkSession, root: str, entity: str, since: datetime | None, uploads: DataFrame) -> DataFrame:
    """Files with records written after ``since``: filename, content_hash and properties_type.

    Without an upload on record, the time of writing stands for the hash.
    """
    part = "engagement" if entity == ENGAGEMENTS else "properties"
    scanned = scan_modified(spark, entity_folder(root, entity), variants([part]), root, since)
    types = F.lit(None).cast("string") if entity == ENGAGEMENTS else F.schema_of_variant_agg(part)
    files = scanned.groupBy("filename").agg(types.alias("properties_type"), F.max("modified_at").alias("modified_at"))
    return files.join(uploads, "filename", "left").select(
        "filename", F.coalesce("content_hash", F.concat(F.lit("written "), F.col("modified_at").cast("string"))).alias("content_hash"),
        "properties_type")


def _with_type(raw: DataFrame, new: DataType) -> DataFrame | None:
    """Raw rows with ``new`` as the type of properties, or None if a stored property has another type now."""
    old = raw.schema["properties"].dataType
    if old == new:
        return raw
    if not isinstance(old, StructType) or not isinstance(new, StructType):
        return None
    before = {f.name: f.dataType for f in old.fields}
    if any(f.name in before and before[f.name] != f.dataType for f in new.fields):
        return None
    fields = [(F.col("properties").getField(f.name) if f.name in before else F.lit(None).cast(f.dataType)).alias(f.name)
              for f in new.fields]
    return raw.withColumn("properties", F.when(F.col("properties").isNotNull(), F.struct(*fields)))


def refresh_entity(spark: SparkSession, root: str, store: TableStore, entity: str, uploads: DataFrame,
                   since: datetime | None) -> tuple[list[StoredTable], tuple]:
    """New unpublished versions of an entity's tables (none if nothing changed), and its row of the report."""
    spark, raw_name, loaded_name = case_sensitive(spark), f"raw_{entity}", f"loaded_{entity}"
    first = not store.exists(loaded_name)
    found = stored(_found_files(spark, root, entity, None if first else since, uploads), "found-files")
    loaded = found.limit(0) if first else spark.read.parquet(store.current_path(loaded_name))
    before = loaded.select("filename", F.col("content_hash").alias("_loaded"))
    differing = stored(found.join(before, "filename", "left").where("_loaded IS NULL OR _loaded != content_hash"), "differing-files")
    # A file whose new content has no records isn't among those found.
    emptied = (before.join(uploads, "filename").where("_loaded != content_hash").select("filename")
               .join(found, "filename", "left_anti"))
    replaced = stored(differing.where("_loaded IS NOT NULL").select("filename").unionByName(emptied), "replaced-files")
    n_files, n_changed = differing.count(), differing.where("_loaded IS NOT NULL").count()
    counts = (raw_name, n_files - n_changed, n_changed)
    if not first and not n_files and replaced.isEmpty():
        return [], (*counts, spark.read.parquet(store.current_path(raw_name)).count())
    now_loaded = stored(loaded.join(replaced, "filename", "left_anti").unionByName(differing.drop("_loaded")), "loaded-files")
    properties = None if entity == ENGAGEMENTS else properties_type(now_loaded)
    kept = None
    if not first:
        kept = spark.read.parquet(store.current_path(raw_name)).join(replaced, "filename", "left_anti")
        kept = kept if entity == ENGAGEMENTS else _with_type(kept, properties)
    if kept is None:
        rows = _read(spark, root, entity, properties, None)
    else:
        new = _read(spark, root, entity, properties, since).join(differing.select("filename"), "filename", "left_semi")
        rows = kept.unionByName(new)
    columns = [*ENGAGEMENT_PARTS, "filename"] if entity == ENGAGEMENTS else ["id", "properties", "createdAt", "updatedAt", "archived", "filename"]
    raw = store.write(raw_name, rows.select(*columns), publish=False)
    return [raw, store.write(loaded_name, now_loaded, publish=False)], (*counts, raw.n_rows)


def refresh_incremental(spark: SparkSession, root: str, store: TableStore, uploads: DataFrame,
                        since: datetime | None = None, entities=ALL_ENTITIES) -> DataFrame:
    """Update the stored raw tables from the landing area below ``root``; report files and rows of each.

    ``uploads`` lists uploads (filename, landed_at, content_hash), and ``since`` is
    when the last refresh began: files written later are looked at. Tables end up
    with the rows and types of a full refresh. All are published together, so after
    a failure every table keeps its old rows. The first refresh loads all files.
    """
    newest = stored(newest_uploads(uploads), "newest-uploads")
    done = [refresh_entity(spark, root, store, entity, newest, since) for entity in entities]
    written = [table for tables, _ in done for table in tables]
    if written:
        store.publish(written)
    return spark.createDataFrame([report for _, report in done], REPORT)
