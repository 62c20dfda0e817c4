"""Sales-activity jobs over current engagements and the objects they touch.

``engagement_links`` resolves each current engagement's associations into a
bridge table (engagement, object type, object id); most activity reports
join that bridge with current contacts or deals. Joins are on keys of
unbounded size, so they are shuffle joins that adaptive execution may turn
into broadcasts at run time when one side proves small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions import lenient, properties as P
from crmflow.functions.timestamps import iso_micros, micros_to_utc_ntz, millis_to_utc_ntz, ntz_diff_seconds
from crmflow.operators.sessions import sessionize
from crmflow.plans.common import current, current_engagement_rows, store_and_read
from crmflow.sources.record_tables import landed_records
from crmflow.warehouse import TableStore

LINK_ARRAYS = (("contact", "contactIds"), ("company", "companyIds"), ("deal", "dealIds"))
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def links_from(engagements: DataFrame) -> DataFrame:
    """Bridge rows for current engagements: one per distinct integer id in each association array."""
    a = engagements.select("id", "type", "ownerId", "timestamp", lenient.parse("associations").alias("_a"))
    frames = [a.select(F.col("id").alias("engagement_id"), F.lit(obj).alias("object_type"),
                       F.explode(lenient.integer_elements(lenient.field(F.col("_a"), key))).alias("object_id"),
                       F.col("type").alias("engagement_type"), "ownerId",
                       millis_to_utc_ntz("timestamp").alias("activity_at"))
              for obj, key in LINK_ARRAYS]
    return reduce(lambda x, y: x.unionByName(y), frames)


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links_from(current_engagement_rows(spark, tables_dir))


def engagement_links(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bridge table linking each current engagement to its contacts, companies and deals."""
    return store_and_read(spark, "engagement_links", links(spark, tables_dir), store)


def _contact_links(spark, tables_dir):
    return (links(spark, tables_dir).where(F.col("object_type") == "contact")
            .withColumn("contact_id", F.col("object_id").cast("string")))


def contact_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current contact: linked engagements by type, first and last activity."""
    contacts = current(spark, tables_dir, "contacts").select(F.col("id").alias("contact_id"))
    l = _contact_links(spark, tables_dir)  # one row per engagement and contact
    counts = l.groupBy("contact_id").agg(
        *[F.count_if(F.col("engagement_type") == t).alias(f"n_{t.lower()}")
          for t in ("EMAIL", "CALL", "MEETING", "NOTE", "TASK")],
        F.count("engagement_id").alias("n_total"),
        F.min("activity_at").alias("first_activity_at"),
        F.max("activity_at").alias("last_activity_at"),
    )
    cols = ["n_email", "n_call", "n_meeting", "n_note", "n_task", "n_total"]
    return (contacts.join(counts, "contact_id", "left")
            .select("contact_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
                    "first_activity_at", "last_activity_at"))


def owner_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current engagements per owner, UTC day and type."""
    e = current_engagement_rows(spark, tables_dir).where(F.col("ownerId").isNotNull() & F.col("timestamp").isNotNull())
    return (e.groupBy("ownerId", F.to_date(millis_to_utc_ntz("timestamp")).alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("n_engagements")))


def contact_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's most recent engagement: when, what type, which owner."""
    contacts = current(spark, tables_dir, "contacts").select(F.col("id").alias("contact_id"))
    l = _contact_links(spark, tables_dir).where(F.col("activity_at").isNotNull())
    best = l.groupBy("contact_id").agg(
        F.max(F.struct("activity_at", "engagement_id", "engagement_type", "ownerId")).alias("w"))
    return (best.join(contacts, "contact_id", "left_semi")
            .select("contact_id", F.col("w.engagement_id").alias("last_engagement_id"),
                    F.col("w.engagement_type").alias("last_type"), F.col("w.ownerId").alias("last_owner_id"),
                    F.col("w.activity_at").alias("last_activity_at")))


def activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each contact's engagements grouped into sessions split by gaps longer than ``gap_minutes``."""
    l = (links(spark, tables_dir).where((F.col("object_type") == "contact") & F.col("activity_at").isNotNull())
         .select(F.col("object_id").alias("contact_id"), "engagement_id", "activity_at"))
    numbered = sessionize(l, "contact_id", "activity_at", "engagement_id", gap_minutes * 60)
    return numbered.groupBy("contact_id", "session_no").agg(
        F.min("activity_at").alias("session_start"), F.max("activity_at").alias("session_end"),
        F.count_distinct("engagement_id").alias("n_engagements"))


def overdue_tasks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open tasks whose due time passed before ``as_of`` (UTC wall-clock)."""
    e = current_engagement_rows(spark, tables_dir).where(F.col("type") == "TASK")
    m = lenient.parse("metadata")
    status = lenient.as_string(lenient.field(m, "status"))
    due = millis_to_utc_ntz("timestamp")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return (e.select(F.col("id").alias("engagement_id"), "ownerId", due.alias("due_at"),
                     status.alias("_status"), lenient.as_string(lenient.field(m, "subject")).alias("subject"))
            .where(F.col("_status").isNull() | (F.col("_status") != "COMPLETED"))
            .where(F.col("due_at").isNotNull() & (F.col("due_at") < as_of_ts))
            .select("engagement_id", "ownerId", "due_at",
                    (ntz_diff_seconds(as_of_ts, F.col("due_at")) / 86400.0).alias("days_overdue"), "subject"))


def attachment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files attached to current engagements: one row per engagement and attachment id."""
    e = current_engagement_rows(spark, tables_dir)
    arr = F.try_variant_get(lenient.parse("attachments"), "$", "array<variant>")
    objects = F.filter(F.coalesce(arr, F.array().cast("array<variant>")),
                       lambda x: lenient.kind(x).startswith("OBJECT")
                       & lenient.is_integer_kind(lenient.kind(lenient.field(x, "id"))))
    ids = F.array_distinct(F.transform(objects, lambda x: F.try_variant_get(x, "$.id", "bigint")))
    return e.select(F.col("id").alias("engagement_id"), F.explode(ids).alias("attachment_id"),
                    F.col("type").alias("engagement_type"))


def meeting_outcomes_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting outcomes per owner, read from the metadata key the declared schema drops."""
    e = current_engagement_rows(spark, tables_dir).where((F.col("type") == "MEETING") & F.col("ownerId").isNotNull())
    outcome = F.upper(F.trim(lenient.as_string(lenient.field(lenient.parse("metadata"), "meetingOutcome"))))
    outcome = F.when(outcome.isNull() | (outcome == ""), "UNKNOWN").otherwise(outcome)
    return e.groupBy("ownerId", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_meetings"))


def bounced_email_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose emails bounced: how often, when last, and their current email."""
    e = current_engagement_rows(spark, tables_dir).where(F.col("type") == "EMAIL")
    status = F.upper(F.trim(lenient.as_string(lenient.field(lenient.parse("metadata"), "status"))))
    bounced = e.where(status == "BOUNCED").select(F.col("id").alias("engagement_id"))
    l = _contact_links(spark, tables_dir).join(bounced, "engagement_id", "left_semi")
    per_contact = l.groupBy("contact_id").agg(F.count_distinct("engagement_id").alias("n_bounced"),
                                              F.max("activity_at").alias("last_bounced_at"))
    contacts = current(spark, tables_dir, "contacts").select(
        F.col("id").alias("contact_id"),
        F.lower(P.trimmed(lenient.parse("properties"), "email")).alias("email"))
    return per_contact.join(contacts, "contact_id", "left").select(
        "contact_id", "n_bounced", "last_bounced_at", "email")


def orphan_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement links to contacts, companies or deals that were never exported."""
    known = reduce(lambda x, y: x.unionByName(y), [
        landed_records(spark, tables_dir, entity).where(F.col("id").isNotNull())
        .select(F.lit(obj).alias("object_type"), F.col("id").alias("_key"))
        for obj, entity in (("contact", "contacts"), ("company", "companies"), ("deal", "deals"))
    ]).distinct()
    l = links(spark, tables_dir).withColumn("_key", F.col("object_id").cast("string"))
    return (l.join(known, ["object_type", "_key"], "left_anti")
            .select("engagement_id", "object_type", "object_id"))


def unknown_owner_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner references in current objects and engagements that match no known user."""
    users = landed_records(spark, tables_dir, "users").where(F.col("id").isNotNull()) \
        .select(F.col("id").alias("owner_id")).distinct()
    refs = [current(spark, tables_dir, e).select(
        F.lit(e).alias("entity"), P.trimmed(lenient.parse("properties"), "owner_id").alias("owner_id"))
        for e in ("contacts", "companies", "deals", "communications")]
    refs.append(current_engagement_rows(spark, tables_dir).select(
        F.lit("engagements").alias("entity"), F.col("ownerId").cast("string").alias("owner_id")))
    all_refs = reduce(lambda x, y: x.unionByName(y), refs).where(
        F.col("owner_id").isNotNull() & (F.col("owner_id") != ""))
    # Counted per owner first, so a heavily referenced owner is one row before the anti-join.
    counts = all_refs.groupBy("entity", "owner_id").agg(F.count(F.lit(1)).alias("n_refs"))
    return counts.join(users, "owner_id", "left_anti").select("entity", "owner_id", "n_refs")


# ------------------------------------------------------------------ communications

def _current_messages(spark, tables_dir):
    c = current(spark, tables_dir, "communications").where(~F.coalesce(F.col("archived"), F.lit(False)))
    p = lenient.parse("properties")
    return c.select(
        "id",
        P.text(p, "thread_id").alias("thread_id"),
        iso_micros(P.text(p, "logged_at")).alias("_t"),
        F.upper(P.trimmed(p, "direction")).alias("direction"),
        P.text(p, "owner_id").alias("owner_id"),
        P.text(p, "channel").alias("channel"),
        P.text(p, "contact_id").alias("contact_id"),
    ).where(F.col("thread_id").isNotNull())


def communication_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each inbound message, the first later outbound reply in its thread and the delay."""
    m = _current_messages(spark, tables_dir).where(F.col("_t").isNotNull())
    # Latest first, so that the frame only grows from row to row.
    later = Window.partitionBy("thread_id").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    reply = F.min(F.when(F.col("direction") == "OUTBOUND", F.struct("_t", "id", "owner_id"))).over(later)
    r = m.withColumn("_r", reply).where(F.col("direction") == "INBOUND")
    return r.select(
        "id", "thread_id",
        micros_to_utc_ntz(F.col("_t")).alias("inbound_at"),
        F.col("_r.id").alias("reply_id"),
        micros_to_utc_ntz(F.col("_r._t")).alias("replied_at"),
        F.col("_r.owner_id").alias("reply_owner_id"),
        ((F.col("_r._t") - F.col("_t")) / 60_000_000.0).alias("response_minutes"),
    )


def communication_thread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation thread: messages each way, channels, contacts and time span."""
    m = _current_messages(spark, tables_dir)
    return m.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("direction") == "INBOUND").alias("n_inbound"),
        F.count_if(F.col("direction") == "OUTBOUND").alias("n_outbound"),
        F.count_distinct("channel").alias("n_channels"),
        micros_to_utc_ntz(F.min("_t")).alias("first_at"),
        micros_to_utc_ntz(F.max("_t")).alias("last_at"),
        F.count_distinct("contact_id").alias("n_contacts"),
    )


def owner_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner dimension: current users with profile fields and workload counts."""
    u = current(spark, tables_dir, "users")
    p = lenient.parse("properties")
    first, last = P.non_empty_trimmed(p, "first_name"), P.non_empty_trimmed(p, "last_name")
    active = F.lower(P.trimmed(p, "is_active"))
    users = u.select(
        F.col("id").alias("owner_id"),
        F.lower(P.trimmed(p, "email")).alias("email"),
        F.when(first.isNotNull() | last.isNotNull(), F.concat_ws(" ", first, last)).alias("full_name"),
        P.text(p, "team").alias("team"), P.text(p, "role").alias("role"),
        F.when(active == "true", True).when(active == "false", False).alias("is_active"))
    eng = (current_engagement_rows(spark, tables_dir).where(F.col("ownerId").isNotNull())
           .groupBy(F.col("ownerId").cast("string").alias("owner_id")).agg(F.count(F.lit(1)).alias("n_engagements")))
    d = current(spark, tables_dir, "deals").where(~F.coalesce(F.col("archived"), F.lit(False)))
    dp = lenient.parse("properties")
    deals = (d.select(P.trimmed(dp, "owner_id").alias("owner_id"), P.stage(dp).alias("_stage"))
             .where(P.is_open_stage("_stage"))
             .groupBy("owner_id").agg(F.count(F.lit(1)).alias("n_open_deals")))
    return (users.join(eng, "owner_id", "left").join(deals, "owner_id", "left")
            .select("owner_id", "email", "full_name", "team", "role", "is_active",
                    F.coalesce("n_engagements", F.lit(0)).cast("bigint").alias("n_engagements"),
                    F.coalesce("n_open_deals", F.lit(0)).cast("bigint").alias("n_open_deals")))


def company_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current company: linked engagements by type, distinct owners, first and last activity.

    One company may hold a large share of all engagement links; every count is
    an aggregate combined map-side, so its links are reduced in each task
    before the shuffle and only one row per company is joined.
    """
    companies = current(spark, tables_dir, "companies").select(F.col("id").alias("company_id"))
    l = (links(spark, tables_dir).where(F.col("object_type") == "company")
         .withColumn("company_id", F.col("object_id").cast("string")))
    per_company = l.groupBy("company_id").agg(
        *[F.count_if(F.col("engagement_type") == t).alias(f"n_{t.lower()}")
          for t in ("EMAIL", "CALL", "MEETING", "NOTE", "TASK")],
        F.count("engagement_id").alias("n_total"),
        F.count_distinct("ownerId").alias("n_owners"),
        F.min("activity_at").alias("first_activity_at"),
        F.max("activity_at").alias("last_activity_at"),
    )
    cols = ["n_email", "n_call", "n_meeting", "n_note", "n_task", "n_total", "n_owners"]
    return (companies.join(per_company, "company_id", "left")
            .select("company_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
                    "first_activity_at", "last_activity_at"))
