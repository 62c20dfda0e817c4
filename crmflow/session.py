"""Where jobs keep intermediate and stored data.

Work folders live below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local temporary path. Only
when a local session names none is a private folder made and set as the
checkpoint folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a fresh local folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="crmflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/crmflow-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint. The stored rows carry no partitioning,
    so a later join shuffles both sides afresh and Spark can split hot keys.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session on the same context whose column and field names resolve case-sensitively.

    CRM property keys that differ only in case (``Ab`` and ``ab``) are
    distinct fields; JSON inference and struct access need case-sensitive
    resolution to keep them apart. Of a key that an object repeats exactly, the last
    value counts, so that such a record does not stop a load. A derived session has its own SQL
    settings, so the caller's session is never changed.
    """
    if spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true":
        return spark
    derived = short_listings(spark.newSession())
    derived.conf.set("spark.sql.caseSensitive", "true")
    derived.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return derived


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def short_listings(spark: SparkSession) -> SparkSession:
    """``spark``, which from now on lists files in a few tasks a core.

    Spark's default is a task for every folder, or for every file of a stream's batch. Each
    of them takes longer to start than to list, and sends its own report to the driver.
    """
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    return spark


def listing_session(spark: SparkSession) -> SparkSession:
    """A session on the same context with the settings of ``spark`` and short listings."""
    derived = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            derived.conf.set(key, value)
    return short_listings(derived)
