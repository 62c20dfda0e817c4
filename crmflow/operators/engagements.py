"""Type engagement JSON documents into the declared engagement columns.

``engagement`` and ``metadata`` are parsed once each into VARIANTs, then every
declared field is extracted leniently: a malformed or unexpected value gives
NULL for that field only and never fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.entities import ENGAGEMENT_FIELDS, ENGAGEMENT_PASSTHROUGH, METADATA_FIELDS
from crmflow.functions import lenient


def parsed_parts(raw: DataFrame) -> DataFrame:
    """Parse engagement and metadata text once each into their declared fields."""
    keep = [c for c in raw.columns if c not in ("engagement", "metadata")]
    return raw.select(lenient.declared_struct("engagement", ENGAGEMENT_FIELDS).alias("_e"),
                      lenient.declared_struct("metadata", METADATA_FIELDS).alias("_m"), *keep)


def engagement_columns(prefix: str = "_e") -> list[Column]:
    return [lenient.declared_value(prefix, n, k).alias(n) for n, k in ENGAGEMENT_FIELDS]


def metadata_columns(prefix: str = "_m") -> list[Column]:
    return [lenient.declared_value(prefix, n, k).alias(n) for n, k in METADATA_FIELDS]


def to_bronze_engagements(raw: DataFrame) -> DataFrame:
    """Raw engagements to the 33 declared columns in order."""
    p = parsed_parts(raw)
    return p.select(*engagement_columns(), *[F.col(c) for c in ENGAGEMENT_PASSTHROUGH],
                    *metadata_columns(), F.col("filename"))


CORE_FIELDS = (("id", "bigint"), ("type", "string"), ("ownerId", "bigint"), ("timestamp", "bigint"),
               ("lastUpdated", "bigint"))


def engagement_core(raw: DataFrame) -> DataFrame:
    """Key engagement fields typed as bronze types them, plus the raw parts and filename.

    Columns: id, type, ownerId, timestamp, lastUpdated (typed), engagement,
    associations, attachments, scheduledTasks, metadata (JSON text), filename.
    """
    p = raw.select(lenient.declared_struct("engagement", CORE_FIELDS).alias("_e"), *raw.columns)
    return p.select(*[lenient.declared_value("_e", n, k).alias(n) for n, k in CORE_FIELDS], *raw.columns)
