"""Pipeline and revenue reports over current deals, companies and contacts.

Amounts follow one rule everywhere (``functions.properties.amount``): a JSON
number, or text that is a plain decimal number after trimming; anything else
(such as '' or 'TBD') means the deal has no amount. Aggregations pre-combine
map-side, so a company holding a large share of deals is summed in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions import lenient, properties as P
from crmflow.functions.timestamps import ntz_diff_seconds
from crmflow.operators.asof import asof_join
from crmflow.plans.activity import DEFAULT_AS_OF, links
from crmflow.plans.common import current, store_and_read
from crmflow.plans.history import deal_stage_history, versions
from crmflow.session import stored
from crmflow.warehouse import TableStore


def _active(df: DataFrame) -> DataFrame:
    return df.where(~F.coalesce(F.col("archived"), F.lit(False)))


def current_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-archived current deals with stage, amount, close date, owner, company and contact parsed."""
    d = _active(current(spark, tables_dir, "deals"))
    p = lenient.parse("properties")
    return d.select(
        "id", "createdAt",
        P.stage(p).alias("stage"),
        P.amount(p).alias("amount"),
        P.text(p, "close_date").alias("close_date"),
        P.trimmed(p, "owner_id").alias("owner_id"),
        P.trimmed(p, "company_id").alias("company_id"),
        P.trimmed(p, "contact_id").alias("contact_id"),
        P.text(p, "deal_stage").alias("deal_stage_text"),
        P.text(p, "owner_id").alias("owner_id_text"),
    )


def deal_funnel_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current deals and the money they carry, per stage."""
    d = current_deals(spark, tables_dir)
    return d.groupBy(F.col("stage").alias("deal_stage")).agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.count("amount").alias("n_with_amount"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        (F.sum("amount") / F.count("amount")).alias("avg_amount"),
    )


def won_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won deals and won amount per calendar month of closing."""
    d = current_deals(spark, tables_dir).where(F.col("stage") == P.WON_STAGE)
    d = d.where(P.valid_day_text("close_date").isNotNull())
    return d.groupBy(F.substring("close_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_won"), F.count("amount").alias("n_with_amount"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("won_amount"))


def revenue_forecast_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open amounts per expected closing month, weighted by how often deals from their stage were won.

    A stage's win rate is the won share of the closed deals that were ever in it;
    deals without a stage, or in one that no closed deal passed, take the share of
    all closed deals.
    """
    d = stored(current_deals(spark, tables_dir).select("id", "stage", "amount", "close_date"), "deals")
    closed = d.where(F.col("stage").isin(*P.CLOSED_STAGES)).select("id", (F.col("stage") == P.WON_STAGE).cast("int").alias("won"))
    passed = deal_stage_history(spark, tables_dir).select("id", F.trim("to_stage").alias("stage")).distinct()
    rates = closed.join(passed, "id").groupBy("stage").agg(F.avg("won").alias("rate"))
    overall = closed.agg(F.avg("won")).scalar()
    forecast = (d.where(P.is_open_stage("stage") & F.col("amount").isNotNull() & P.valid_day_text("close_date").isNotNull())
                .join(rates, "stage", "left").withColumn("rate", F.coalesce("rate", overall)))
    return forecast.groupBy(F.substring("close_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_deals"), F.sum("amount").alias("open_amount"),
        F.sum(F.col("amount") * F.col("rate")).alias("expected_amount"))


def company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current company: contacts, deals, open pipeline and won amount."""
    companies = _active(current(spark, tables_dir, "companies")).select(F.col("id").alias("company_id"))
    contacts = (_active(current(spark, tables_dir, "contacts"))
                .select(P.trimmed(lenient.parse("properties"), "company_id").alias("company_id"))
                .groupBy("company_id").agg(F.count(F.lit(1)).alias("n_contacts")))
    d = current_deals(spark, tables_dir)
    is_open = P.is_open_stage("stage")
    deals = d.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.count_if(is_open).alias("n_open_deals"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_amount"),
        F.sum(F.when(F.col("stage") == P.WON_STAGE, F.col("amount"))).alias("won_amount"))
    out = companies.join(contacts, "company_id", "left").join(deals, "company_id", "left")
    return out.select(
        "company_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_contacts", "n_deals", "n_open_deals")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("open_amount", "won_amount")])


def deal_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each closed current deal, the days from creation until it was first seen closed."""
    d = current_deals(spark, tables_dir).where(F.col("stage").isin(*P.CLOSED_STAGES))
    closed = (deal_stage_history(spark, tables_dir).where("is_closed")
              .groupBy("id").agg(F.min("changed_at").alias("closed_at")))
    return d.join(closed, "id", "left").select(
        F.col("id").alias("deal_id"),
        F.when(F.col("stage") == P.WON_STAGE, "won").otherwise("lost").alias("outcome"),
        F.col("createdAt").alias("created_at"), "closed_at",
        (ntz_diff_seconds("closed_at", "createdAt") / 86400.0).alias("cycle_days"))


def owner_leaderboard_top10(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` owners by won amount in each calendar quarter of closing."""
    d = current_deals(spark, tables_dir).where(F.col("stage") == P.WON_STAGE)
    day = P.valid_day_text("close_date")
    d = d.where(day.isNotNull() & F.col("amount").isNotNull()
                & F.col("owner_id").isNotNull() & (F.col("owner_id") != ""))
    quarter = F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    per_owner = d.groupBy(quarter.alias("quarter"), "owner_id").agg(
        F.sum("amount").alias("won_amount"), F.count(F.lit(1)).alias("n_won"))
    w = Window.partitionBy("quarter").orderBy(F.desc("won_amount"), F.asc("owner_id"))
    ranked = per_owner.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("quarter", "rank", "owner_id", "won_amount", "n_won")


def deal_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first engagement with a deal or its contact at or before the deal was created."""
    d = current_deals(spark, tables_dir).where(F.col("createdAt").isNotNull()) \
        .select(F.col("id").alias("deal_id"), "createdAt", "contact_id")
    # The first of all engagements with an object is the only one that can come first for a deal.
    first = (links(spark, tables_dir).where(F.col("activity_at").isNotNull())
             .groupBy("object_type", F.col("object_id").cast("string").alias("_key"))
             .agg(F.min(F.struct("activity_at", "engagement_id", "engagement_type")).alias("_first")))
    via = [first.where(F.col("object_type") == kind).join(d, F.col("_key") == F.col(key))
           .select("deal_id", "createdAt", "_first.*", F.lit(i).alias("_via"))
           for i, (kind, key) in enumerate([("deal", "deal_id"), ("contact", "contact_id")])]
    touches = via[0].unionByName(via[1]).where(F.col("activity_at") <= F.col("createdAt"))
    best = touches.groupBy("deal_id").agg(
        F.min(F.struct("activity_at", "engagement_id", "_via", "engagement_type")).alias("w"))
    return best.select("deal_id", F.col("w.engagement_id").alias("first_engagement_id"),
                       F.col("w.engagement_type").alias("first_type"),
                       F.col("w.activity_at").alias("first_activity_at"),
                       F.when(F.col("w._via") == 0, "deal").otherwise("contact").alias("via"))


def deal_state_at_engagement(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stage and amount each deal had at the time of each engagement with it, stored under that name.

    The version of a deal with the latest update at or before the engagement
    counts, whenever it was exported. Without one, its columns are NULL.
    """
    engagements = (links(spark, tables_dir).where((F.col("object_type") == "deal") & F.col("activity_at").isNotNull())
                   .select("engagement_id", F.col("object_id").cast("string").alias("deal_id"), "engagement_type", "activity_at"))
    states = versions(spark, tables_dir, "deals").select(
        F.col("id").alias("deal_id"), F.col("updatedAt").alias("version_at"), P.stage(F.col("_p")).alias("deal_stage"),
        P.amount(F.col("_p")).alias("amount"), "archived")
    joined = asof_join(engagements, states, "deal_id", "activity_at", "version_at")
    return store_and_read(spark, "deal_state_at_engagement", joined, store)


def stale_open_deals(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     idle_days: int = 30) -> DataFrame:
    """Open deals with no engagement in the ``idle_days`` before ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    d = current_deals(spark, tables_dir).where(P.is_open_stage("stage"))
    last = (links(spark, tables_dir)
            .where((F.col("object_type") == "deal") & F.col("activity_at").isNotNull()
                   & (F.col("activity_at") < as_of_ts))
            .groupBy(F.col("object_id").cast("string").alias("id"))
            .agg(F.max("activity_at").alias("last_activity_at")))
    cutoff = F.timestamp_add("DAY", F.lit(-idle_days), as_of_ts)
    return (d.join(last, "id", "left")
            .where(F.col("last_activity_at").isNull() | (F.col("last_activity_at") < cutoff))
            .select(F.col("id").alias("deal_id"), F.col("deal_stage_text").alias("deal_stage"),
                    F.col("owner_id_text").alias("owner_id"), "last_activity_at",
                    (ntz_diff_seconds(as_of_ts, F.col("last_activity_at")) / 86400.0).alias("days_idle")))


def new_objects_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly created contacts, companies and deals per calendar month (UTC)."""
    frames = []
    for entity in ("contacts", "companies", "deals"):
        c = current(spark, tables_dir, entity).where(F.col("createdAt").isNotNull())
        frames.append(c.select(F.lit(entity).alias("entity"),
                               F.date_format("createdAt", "yyyy-MM").alias("month"), "archived"))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.groupBy("entity", "month").agg(
        F.count(F.lit(1)).alias("n_created"),
        F.count_if(F.coalesce(F.col("archived"), F.lit(False))).alias("n_archived_now"))
