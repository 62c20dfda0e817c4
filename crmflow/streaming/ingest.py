"""Streaming loads of newly landed export files.

Each job reads the landing area as a file stream with a declared schema (no
inference), so a new file is picked up when it lands, whatever folder date it
carries; only ``*.json`` objects are read. Progress lives in the query's
checkpoint folder: stopping and restarting a job resumes after the last
committed batch, and no file is loaded twice or skipped.

* raw loads append through the Parquet file sink, whose commit log makes the
  appends exactly-once;
* current deals and hourly activity counts are keyed upserts of each
  micro-batch into a stored table (``crmflow.streaming.upsert``). Each micro-batch
  rewrites the table, so let one hold many files.

``trigger="available_now"`` processes what has landed and stops (for
scheduled runs); any other value is a processing-time interval.
``max_files_per_trigger`` bounds each micro-batch, so a backlog of files is
loaded in steps of known size instead of one unbounded batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from crmflow.entities import (ENGAGEMENT_PARTS, ENGAGEMENTS, LANDED_ENVELOPE_SCHEMA, OBJECT_ENTITIES,
                              entity_folder)
from crmflow.functions.paths import file_path_below
from crmflow.functions.timestamps import iso_micros, iso_to_utc_ntz, millis_to_utc_ntz
from crmflow.operators.engagements import engagement_core
from crmflow.session import case_sensitive, listing_session
from crmflow.sources.json_tree import json_texts, variants
from crmflow.streaming.upsert import read_table, table_store, upsert
from crmflow.warehouse import TableStore

ENGAGEMENT_SCHEMA = StructType([StructField(p, StringType(), True) for p in ENGAGEMENT_PARTS])


def landed_stream(spark: SparkSession, root: str, entity: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``*.json`` files of one entity as a stream, with ``filename`` below ``root``."""
    reader = (spark.readStream.schema(schema)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json")
              .option("mode", "FAILFAST")
              # Copies and restored backfills keep old modification times; the default skips them after a week.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(entity_folder(root, entity))
    return df.select(*schema.fieldNames(), file_path_below(root).alias("filename"))


def _start(writer, checkpoint: str, trigger: str):
    w = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w


def ingest_engagements(spark: SparkSession, root: str, table_dir: str, checkpoint: str,
                       trigger: str = "available_now", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly landed engagement records to the raw engagements table, exactly once."""
    parts = list(ENGAGEMENT_PARTS)
    s = landed_stream(case_sensitive(spark), root, ENGAGEMENTS, variants(parts), max_files_per_trigger)
    s = s.select(*json_texts(parts), "filename")
    return _start(s.writeStream.format("parquet").outputMode("append"), checkpoint, trigger).start(table_dir)


def object_stream(spark: SparkSession, root: str, entities=OBJECT_ENTITIES,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed records of the object entities, tagged with ``entity``; properties as JSON text."""
    spark = listing_session(spark)
    frames = [landed_stream(spark, root, e, LANDED_ENVELOPE_SCHEMA, max_files_per_trigger)
              .withColumn("entity", F.lit(e)) for e in entities]
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_objects(spark: SparkSession, root: str, table_dir: str, checkpoint: str,
                   trigger: str = "available_now", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly landed object records of all five entities to one raw object table."""
    s = object_stream(spark, root, max_files_per_trigger=max_files_per_trigger).select(
        "entity", "id", "properties",
        iso_to_utc_ntz("createdAt").alias("createdAt"), iso_to_utc_ntz("updatedAt").alias("updatedAt"),
        "archived", "filename")
    return _start(s.writeStream.format("parquet").outputMode("append"), checkpoint, trigger).start(table_dir)


CURRENT_TEXT_COLUMNS = ("id", "properties", "createdAt", "updatedAt", "archived", "filename")


def current_text(records: DataFrame) -> DataFrame:
    """Current version per id, keeping createdAt/updatedAt as landed text for later merges."""
    best = (records.where(F.col("id").isNotNull())
            .withColumn("_u", iso_micros("updatedAt"))
            .groupBy("id")
            .agg(F.max(F.struct("_u", "filename", "properties", "createdAt", "updatedAt", "archived")).alias("w")))
    return best.select("id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_TEXT_COLUMNS[1:]])


def read_current_deals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current-deals table with times as UTC wall-clock."""
    t = read_table(spark, table_dir)
    return t.select("id", "properties", iso_to_utc_ntz("createdAt").alias("createdAt"),
                    iso_to_utc_ntz("updatedAt").alias("updatedAt"), "archived", "filename")


def upsert_deals(store: TableStore, table_dir: str, records: DataFrame) -> None:
    """Merge landed deal records into the current-deals table; older versions never win."""
    upsert(store, table_dir, records.select(*CURRENT_TEXT_COLUMNS), current_text)


def maintain_current_deals(spark: SparkSession, root: str, table_dir: str, checkpoint: str,
                           trigger: str = "available_now",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current-deals table up to date from the stream of landed deal files."""
    s = landed_stream(listing_session(spark), root, "deals", LANDED_ENVELOPE_SCHEMA, max_files_per_trigger)
    store = table_store(spark, table_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_deals(store, table_dir, batch)

    return _start(s.writeStream.foreachBatch(each_batch), checkpoint, trigger).start()


def hour_start(millis_col: str):
    """Start of the UTC hour holding an epoch-milliseconds time, as UTC wall-clock."""
    return millis_to_utc_ntz(F.floor(F.col(millis_col) / 3_600_000) * 3_600_000)


def hourly_owner_activity(spark: SparkSession, root: str, table_dir: str, checkpoint: str,
                          trigger: str = "available_now",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct engagements per owner and UTC hour of activity, updated per micro-batch.

    Late files are never dropped: the de-duplication state (engagement, owner,
    hour) is kept without a watermark, so a record of any age counts in its
    own window exactly once. Updated counts replace the stored ones by key.
    """
    s = engagement_core(landed_stream(listing_session(spark), root, ENGAGEMENTS, ENGAGEMENT_SCHEMA, max_files_per_trigger))
    hits = (s.where(F.col("id").isNotNull() & F.col("ownerId").isNotNull() & F.col("timestamp").isNotNull())
            .select("id", "ownerId", hour_start("timestamp").alias("window_start"))
            .dropDuplicates(["id", "ownerId", "window_start"]))
    counts = hits.groupBy("ownerId", "window_start").agg(F.count(F.lit(1)).alias("n_engagements"))

    store = table_store(spark, table_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(store, table_dir, batch, lambda rows: rows.groupBy("ownerId", "window_start").agg(
            F.max("n_engagements").alias("n_engagements")))

    return _start(counts.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, trigger).start()
