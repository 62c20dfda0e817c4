"""Pick the current version of each object, and the distinct versions of each object.

Records of one id arrive many times: repeated in a file, again in a later
folder, or late with an older version. The winner is chosen by a total
order, so the result never depends on row order or repeated landing:

    updatedAt instant (NULL/invalid lowest) > filename > properties text (NULL lowest)

The choice is an aggregate, ``max(struct(rank..., payload...))``: Spark
combines it map-side before the shuffle, so an id that holds a large share of
the rows is reduced in every task instead of being gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.timestamps import iso_micros, iso_to_utc_ntz, micros_to_utc_ntz


def _with_rank(records: DataFrame) -> DataFrame:
    return records.where(F.col("id").isNotNull()).withColumn("_u", iso_micros("updatedAt"))


def current_objects(records: DataFrame) -> DataFrame:
    """One row per id: the winning record's properties text, UTC times, archived, filename."""
    best = (_with_rank(records)
            .groupBy("id")
            .agg(F.max(F.struct("_u", "filename", "properties", "createdAt", "archived")).alias("w")))
    return best.select(
        "id",
        F.col("w.properties").alias("properties"),
        iso_to_utc_ntz("w.createdAt").alias("createdAt"),
        micros_to_utc_ntz(F.col("w._u")).alias("updatedAt"),
        F.col("w.archived").alias("archived"),
        F.col("w.filename").alias("filename"),
    )


def object_versions(records: DataFrame) -> DataFrame:
    """One row per (id, updatedAt instant) with a valid instant: the winning record of that instant.

    Columns: id, updated_us (microseconds), updatedAt (UTC wall-clock),
    properties (text), archived, createdAt (UTC wall-clock), filename.
    """
    ranked = _with_rank(records).where(F.col("_u").isNotNull())
    best = (ranked.groupBy("id", "_u")
            .agg(F.max(F.struct("filename", "properties", "archived", "createdAt")).alias("w")))
    return best.select(
        "id",
        F.col("_u").alias("updated_us"),
        micros_to_utc_ntz(F.col("_u")).alias("updatedAt"),
        F.col("w.properties").alias("properties"),
        F.col("w.archived").alias("archived"),
        iso_to_utc_ntz("w.createdAt").alias("createdAt"),
        F.col("w.filename").alias("filename"),
    )


def current_engagements(typed: DataFrame) -> DataFrame:
    """One row per engagement id: greatest lastUpdated (NULL lowest), then filename, then text.

    ``typed`` holds the columns of ``operators.engagements.engagement_core``.
    """
    payload = ["type", "ownerId", "timestamp", "associations", "metadata", "attachments"]
    best = (typed.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max(F.struct("lastUpdated", "filename", "engagement", *payload)).alias("w")))
    return best.select(
        "id",
        *[F.col(f"w.{c}").alias(c) for c in ("type", "ownerId", "timestamp", "lastUpdated")],
        F.col("w.associations").alias("associations"),
        F.col("w.metadata").alias("metadata"),
        F.col("w.filename").alias("filename"),
        F.col("w.attachments").alias("attachments"),
    )
