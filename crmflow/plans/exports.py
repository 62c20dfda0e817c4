"""Date-partitioned exports of bronze tables.

Rows are written into one folder per export folder date
(``export_date=<yyyyMMdd>``, undated rows into ``export_date=undated``), so
readers bounded by date list and scan only their folders. The text
``partition_date`` column is also stored in the files, so reading back never
turns it into a number or NULL. Dynamic partition overwrite replaces only the
folders of the dates being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions.paths import partition_date

UNDATED_FOLDER = "undated"


def write_by_export_date(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` (with a ``filename`` column) into one folder per export date."""
    pd_col = partition_date("filename")
    staged = df.withColumn("partition_date", pd_col).withColumn(
        "export_date", F.when(pd_col == "", F.lit(UNDATED_FOLDER)).otherwise(pd_col))
    (staged.hint("rebalance", "export_date").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("export_date").parquet(out_dir))


def read_by_export_date(spark: SparkSession, out_dir: str, dates: list[str] | None = None) -> DataFrame:
    """Rows of an export, optionally of some dates only; ``partition_date`` stays text."""
    df = spark.read.option("basePath", out_dir).parquet(out_dir)
    df = df.withColumn("export_date", F.col("export_date").cast("string"))
    if dates is not None:
        folders = [d if d else UNDATED_FOLDER for d in dates]
        df = df.where(F.col("export_date").isin(*folders))
    return df.drop("export_date")


def export_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per written folder: partition_date and n_rows."""
    return read_by_export_date(spark, out_dir).groupBy("partition_date").agg(F.count(F.lit(1)).alias("n_rows"))
