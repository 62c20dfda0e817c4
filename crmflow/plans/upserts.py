"""Merge newly landed deal files into a stored current-deals table.

Files are merged in order of arrival (``landed_at``, then filename), a batch
of arrival days at a time. A log of merged files is appended after each
batch commits, so a rerun skips files already merged and a stopped job
resumes with the first unmerged file. The merge keeps, per id, the record
that ranks highest (later updatedAt instant, then filename, then properties
text), so stale late versions never overwrite newer ones, and the final
table is the same for any merge order or batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions.paths import is_record_file
from crmflow.session import scratch_dir, stored
from crmflow.sources.record_tables import file_listing, landed_records
from crmflow.streaming.ingest import read_current_deals, upsert_deals
from crmflow.streaming.upsert import table_store
from crmflow.warehouse import has_output


def merged_log_dir(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_merged_files"


def pending_deal_files(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Deal record files not merged yet: filename and landed_at (NULL when unlisted)."""
    listed = (file_listing(spark, tables_dir)
              .where((F.col("entity") == "deals") & is_record_file("filename"))
              .select("filename", "landed_at"))
    seen = landed_records(spark, tables_dir, "deals").select("filename").distinct()
    files = seen.join(listed, "filename", "left")
    log = merged_log_dir(table_dir)
    if has_output(spark, log):
        files = files.join(spark.read.parquet(log), "filename", "left_anti")
    return files


def merge_deals_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                       days_per_batch: int = 122) -> DataFrame:
    """Merge every unmerged deal file into the current-deals table; returns the stored table."""
    table_dir = table_dir or scratch_dir(spark, "current-deals")
    pending = stored(pending_deal_files(spark, tables_dir, table_dir).withColumn("_day", F.to_date("landed_at")),
                     "pending-files")
    days = sorted((r["_day"] for r in pending.select("_day").distinct().collect()),
                  key=lambda d: (d is None, d))
    batches = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    records, store = landed_records(spark, tables_dir, "deals"), table_store(spark, table_dir)
    for batch_days in batches:
        known = [d for d in batch_days if d is not None]
        cond = F.col("_day").isin(*known) if known else F.lit(False)
        if None in batch_days:
            cond = cond | F.col("_day").isNull()
        batch_files = pending.where(cond).select("filename")
        upsert_deals(store, table_dir, records.join(batch_files, "filename", "left_semi"))
        batch_files.write.mode("append").parquet(merged_log_dir(table_dir))
    return read_current_deals(spark, table_dir)
