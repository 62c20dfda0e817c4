"""Shape scanned object records into the raw envelope.

Raw keeps ``id, properties, createdAt, updatedAt, archived, filename``:
``properties`` as the struct inferred over all landed records, times as UTC
wall-clock ``timestamp_ntz`` (offsets applied, invalid text NULL), everything
else as landed. Other top-level keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from crmflow.functions.timestamps import iso_to_utc_ntz
from crmflow.operators.flatten import struct_field_columns


def envelope_read_schema(inferred: StructType) -> StructType:
    """Read schema for object records: inferred ``properties``, text times, text id.

    Times are read as text and converted afterwards (JSON timestamp inference
    would also turn text such as ``2024`` into a time).
    """
    props = inferred["properties"].dataType if "properties" in inferred.fieldNames() else None
    if not isinstance(props, StructType) or not props.fields:
        # No record carries any property key. Parquet cannot store a struct without
        # fields, so properties is kept as a (NULL) text column and bronze adds no columns.
        props = StringType()
    return StructType([
        StructField("id", StringType(), True),
        StructField("properties", props, True),
        StructField("createdAt", StringType(), True),
        StructField("updatedAt", StringType(), True),
        StructField("archived", BooleanType(), True),
    ])


def to_raw_envelope(scanned: DataFrame) -> DataFrame:
    """Scanned records (text times) to the raw envelope columns in order."""
    return scanned.select(
        "id", "properties",
        iso_to_utc_ntz("createdAt").alias("createdAt"),
        iso_to_utc_ntz("updatedAt").alias("updatedAt"),
        "archived", "filename",
    )


def to_bronze(raw: DataFrame) -> DataFrame:
    """Raw envelope to bronze: id, one column per property, then the rest of the envelope."""
    envelope = ["id", "createdAt", "updatedAt", "archived", "filename"]
    props = struct_field_columns(raw, "properties", envelope)
    return raw.select(F.col("id"), *props, *[F.col(c) for c in envelope[1:]])
