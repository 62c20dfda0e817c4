"""Version histories built from every landed version of an object.

A version is one (id, updatedAt instant); when several records carry the same
instant the record with the greater filename, then greater properties text,
is that version (see ``crmflow.operators.latest.object_versions``). Walking
an id's versions in time order is a window partitioned by id: one object's
versions are ordered inside one task while all ids run in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions import lenient, properties as P
from crmflow.operators.latest import object_versions
from crmflow.operators.survival import survival
from crmflow.plans.common import current, store_and_read
from crmflow.sources.record_tables import landed_records
from crmflow.warehouse import TableStore


def versions(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Distinct versions of every object of ``entity``, with parsed properties in ``_p``."""
    v = object_versions(landed_records(spark, tables_dir, entity))
    return v.withColumn("_p", lenient.parse("properties"))


def _by_time(*partition):
    return Window.partitionBy(*partition).orderBy("updated_us")


def history_rows(v: DataFrame) -> DataFrame:
    """Versions with version numbers and validity intervals."""
    w = _by_time("id")
    nxt = F.lead("updatedAt").over(w)
    return v.select(
        "id",
        F.row_number().over(w).alias("version_no"),
        F.col("updatedAt").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "archived", "properties",
    )


def contact_history_scd2(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Full version history of every contact, one row per version, stored as ``contact_history``."""
    return store_and_read(spark, "contact_history", history_rows(versions(spark, tables_dir, "contacts")), store)


def changes(v: DataFrame, value_col: str, differs) -> DataFrame:
    """Versions where ``value_col`` changes from the previous version that has a value.

    Versions without a value are skipped first; ``differs(prev, cur)`` decides a change.
    Returns id, seq, prev, cur, changed_at and updated_us for the first value and every change.
    """
    kept = v.where(F.col(value_col).isNotNull())
    w = _by_time("id")
    with_prev = kept.select("id", "updated_us", F.col("updatedAt").alias("changed_at"),
                            F.lag(value_col).over(w).alias("prev"), F.col(value_col).alias("cur"))
    rows = with_prev.where(F.col("prev").isNull() | differs(F.col("prev"), F.col("cur")))
    return rows.withColumn("seq", F.row_number().over(_by_time("id")))


def deal_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of deal stage (exact text) over each deal's versions."""
    v = versions(spark, tables_dir, "deals").withColumn("_stage", P.text("_p", "deal_stage"))
    c = changes(v, "_stage", lambda a, b: a != b)
    return c.select("id", F.col("seq").cast("int").alias("seq"), F.col("prev").alias("from_stage"),
                    F.col("cur").alias("to_stage"), "changed_at",
                    F.col("cur").isin(*P.CLOSED_STAGES).alias("is_closed"))


def deal_amount_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a deal's amount, with old and new values and the relative change."""
    v = versions(spark, tables_dir, "deals").withColumn("_amount", P.amount("_p"))
    c = changes(v, "_amount", lambda a, b: a != b).where(F.col("prev").isNotNull())
    c = c.withColumn("seq", F.row_number().over(_by_time("id")))
    return c.select("id", F.col("seq").cast("int").alias("seq"), F.col("prev").alias("old_amount"),
                    F.col("cur").alias("new_amount"), "changed_at",
                    F.when(F.col("prev") != 0, (F.col("cur") - F.col("prev")) / F.col("prev"))
                    .alias("pct_change"))


def contact_lifecycle_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How contacts move between lifecycle values from one version to the next."""
    v = versions(spark, tables_dir, "contacts")
    life = F.lower(P.trimmed("_p", "lifecycle"))
    v = v.withColumn("_life", F.when(life != "", life))
    kept = v.where(F.col("_life").isNotNull())
    pairs = kept.select("id", F.lag("_life").over(_by_time("id")).alias("from_lifecycle"),
                        F.col("_life").alias("to_lifecycle"))
    pairs = pairs.where(F.col("from_lifecycle").isNotNull() & (F.col("from_lifecycle") != F.col("to_lifecycle")))
    return pairs.groupBy("from_lifecycle", "to_lifecycle").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("id").alias("n_contacts"))


def daily_open_deal_snapshot(spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01",
                             last_day: str = "2024-12-31") -> DataFrame:
    """For every day, the deals open at day end (UTC) and the amount they carry.

    Each version is the deal's state from the day it was written until the day
    before its successor was written. Instead of expanding versions into days,
    open intervals become +/- deltas on their first day and the day after their
    last, summed per day and accumulated over the calendar. Amounts accumulate
    as decimals so that closed intervals cancel exactly.
    """
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    v = versions(spark, tables_dir, "deals")
    w = _by_time("id")
    day_from = F.to_date("updatedAt")
    day_next = F.to_date(F.lead("updatedAt").over(w))
    amount = P.amount("_p").cast("decimal(38,6)")
    is_open = ~F.coalesce(F.col("archived"), F.lit(False)) & P.is_open_stage(P.stage("_p"))
    spans = (v.select(day_from.alias("d0"), day_next.alias("d1"), is_open.alias("open"), amount.alias("amt"))
             .where("open")
             .select(F.greatest("d0", F.lit(start)).alias("d0"),
                     F.coalesce("d1", F.lit(end + dt.timedelta(days=1))).alias("d1"), "amt")
             .where((F.col("d0") < F.col("d1")) & (F.col("d0") <= F.lit(end))))
    deltas = spans.select(
        F.explode(F.array(
            F.struct(F.col("d0").alias("day"), F.lit(1).alias("dn"),
                     F.when(F.col("amt").isNotNull(), 1).otherwise(0).alias("da"),
                     F.coalesce("amt", F.lit(0).cast("decimal(38,6)")).alias("dv")),
            F.struct(F.col("d1").alias("day"), F.lit(-1).alias("dn"),
                     F.when(F.col("amt").isNotNull(), -1).otherwise(0).alias("da"),
                     (-F.coalesce("amt", F.lit(0).cast("decimal(38,6)"))).alias("dv")),
        )).alias("e")).select("e.*")
    per_day = deltas.groupBy("day").agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"), F.sum("dv").alias("dv"))
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    # Deltas before the first day (none after clipping) and on days inside the range.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = calendar.join(per_day, "day", "left")
    return joined.select(
        "day",
        F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("bigint").alias("n_open"),
        F.sum(F.coalesce("da", F.lit(0))).over(running).cast("bigint").alias("n_with_amount"),
        F.sum(F.coalesce("dv", F.lit(0))).over(running).cast("double").alias("open_amount"),
    )


def deal_stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deal stage: deals that entered it, deals that left it, and days spent before leaving.

    A stint starts at a stage change in ``deal_stage_history`` and ends at the
    deal's next change; stints still open have no duration. Sales teams read
    it to see where deals stall.
    """
    h = deal_stage_history(spark, tables_dir)
    w = Window.partitionBy("id").orderBy("seq")
    stints = h.select("to_stage", "changed_at", F.lead("changed_at").over(w).alias("_left_at"))
    days = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("_left_at")) / F.lit(86_400_000_000.0)
    return stints.groupBy(F.col("to_stage").alias("deal_stage")).agg(
        F.count(F.lit(1)).alias("n_entered"),
        F.count("_left_at").alias("n_left"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def deal_survival_by_stage(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """How likely a deal is still in a stage after so many days, from the stage changes before ``as_of``.

    Plain averages of finished stays look too short, as long stays are the ones not
    finished yet. Here a deal that hasn't left its stage counts for as long as it was
    observed: until ``as_of``, or until its last version if that archived it.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    h = deal_stage_history(spark, tables_dir).where(F.col("changed_at") < end)
    next_change = F.lead("changed_at").over(Window.partitionBy("id").orderBy("seq"))
    stays = h.withColumn("_left_at", next_change).where(~F.col("is_closed"))
    archived = current(spark, tables_dir, "deals").where("archived").select("id", F.col("updatedAt").alias("_archived_at"))
    until = F.coalesce("_left_at", F.least(end, F.col("_archived_at")))
    stays = stays.join(archived, "id", "left").select(
        F.col("to_stage").alias("stage"), F.extract(F.lit("DAY"), until - F.col("changed_at")).cast("int").alias("days"),
        F.col("_left_at").isNotNull().alias("ended"))
    return survival(stays, "stage")
