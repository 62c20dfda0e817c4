"""One time line per contact: engagements, messages and the stages of its deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions import lenient, properties as P
from crmflow.functions.timestamps import iso_to_utc_ntz
from crmflow.plans.activity import links
from crmflow.plans.common import current, store_and_read
from crmflow.plans.history import deal_stage_history
from crmflow.session import stored
from crmflow.warehouse import TableStore


def contact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated event of a current contact: contact_id, event_at, kind, source_id, detail."""
    p = lenient.parse("properties")
    engagements = links(spark, tables_dir).where("object_type = 'contact'").select(
        F.col("object_id").cast("string").alias("contact_id"), "activity_at", F.lit("engagement"),
        F.col("engagement_id").cast("string"), "engagement_type")
    messages = current(spark, tables_dir, "communications").select(
        P.trimmed(p, "contact_id"), iso_to_utc_ntz(P.text(p, "logged_at")), F.lit("communication"), "id",
        P.text(p, "channel"))
    deals = current(spark, tables_dir, "deals").select("id", P.trimmed(p, "contact_id").alias("contact_id"))
    stages = (deal_stage_history(spark, tables_dir).join(deals.where("contact_id IS NOT NULL"), "id")
              .select("contact_id", "changed_at", F.lit("deal_stage"), "id", "to_stage"))
    events = (engagements.union(messages).union(stages)
              .toDF("contact_id", "event_at", "kind", "source_id", "detail").where("event_at IS NOT NULL"))
    contacts = current(spark, tables_dir, "contacts").select(F.col("id").alias("contact_id"))
    return events.join(contacts, "contact_id", "left_semi")


def contact_timeline(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The events of each contact in order, numbered from 1, stored as ``contact_timeline``.

    Events are numbered per contact and day, on top of the count of the days
    before, so a very active contact is spread over its days.
    """
    events = stored(contact_events(spark, tables_dir).withColumn("day", F.to_date("event_at")), "events")
    before = Window.partitionBy("contact_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("contact_id", "day").agg(F.count(F.lit(1)).alias("n"))
            .select("contact_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    of_day = F.row_number().over(Window.partitionBy("contact_id", "day").orderBy("event_at", "kind", "source_id"))
    rows = events.withColumn("of_day", of_day).join(days, ["contact_id", "day"]).select(
        "contact_id", (F.col("earlier") + F.col("of_day")).cast("int").alias("seq"), "event_at", "kind", "source_id", "detail")
    return store_and_read(spark, "contact_timeline", rows, store)
