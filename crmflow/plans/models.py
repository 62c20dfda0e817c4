"""Raw and bronze table models for the six CRM entities.

raw_<entity>     landed records, one row per record, nesting kept, file recorded
bronze_<entity>  raw flattened: one column per property (objects) or the
                 declared 33 engagement columns (engagements)

Bronze is always built from the stored raw table, never by rescanning files,
so bronze changes only when raw does and nested fields are pruned by Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crmflow.entities import ENGAGEMENTS, check_entity
from crmflow.operators.engagements import to_bronze_engagements
from crmflow.operators.envelope import envelope_read_schema, to_bronze, to_raw_envelope
from crmflow.session import case_sensitive, scratch_dir
from crmflow.sources.landing import scan_engagements, scan_objects
from crmflow.warehouse import StoredTable, TableStore


def raw_frame(spark: SparkSession, root: str, entity: str,
              properties_schema: StructType | None = None) -> DataFrame:
    """The raw table of ``entity`` as a DataFrame over the landed files below ``root``.

    ``properties_schema`` fixes the properties struct of an object entity and
    skips schema inference (see ``sources.landing.scan_objects``).
    """
    check_entity(entity)
    if entity == ENGAGEMENTS:
        return scan_engagements(spark, root)
    return scan_objects(spark, root, entity, properties_schema=properties_schema)


def raw_from_records(records: DataFrame) -> DataFrame:
    """The raw table of an object entity from landed records held as text.

    ``records`` comes from a case-sensitive session, with valid ``properties``.
    Their struct is inferred over all records, as in a scan of files.
    """
    spark = records.sparkSession
    lines = scratch_dir(spark, "properties-text")
    records.where("properties IS NOT NULL").select(F.translate("properties", "\r\n", "  ")).write.text(lines)
    found = StructType([StructField("properties", spark.read.json(lines).schema)])
    struct = envelope_read_schema(found)["properties"].dataType
    properties = F.from_json("properties", struct) if isinstance(struct, StructType) else F.lit(None).cast(struct)
    return to_raw_envelope(records.withColumn("properties", properties))


def bronze_frame(raw: DataFrame, entity: str) -> DataFrame:
    """The bronze table of ``entity`` from its raw table."""
    check_entity(entity)
    if entity == ENGAGEMENTS:
        return to_bronze_engagements(raw)
    return to_bronze(raw)


def build_raw(spark: SparkSession, root: str, entity: str, store: TableStore,
              properties_schema: StructType | None = None, publish: bool = True) -> StoredTable:
    """Scan ``entity``'s landed files and store ``raw_<entity>``."""
    return store.write(f"raw_{entity}", raw_frame(spark, root, entity, properties_schema), publish=publish)


def build_bronze(store: TableStore, entity: str, raw_table: StoredTable | None = None,
                 publish: bool = True) -> StoredTable:
    """Store ``bronze_<entity>`` from ``raw_table``, or from the current ``raw_<entity>``.

    Raw is read case-sensitively so that property fields differing only in
    case stay apart until flattening gives them distinct column names.
    """
    path = raw_table.path if raw_table else store.current_path(f"raw_{entity}")
    raw = case_sensitive(store.spark).read.parquet(path)
    return store.write(f"bronze_{entity}", bronze_frame(raw, entity), publish=publish)
