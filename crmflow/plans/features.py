"""Deal features for scoring, from current deals and engagement links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions import lenient, properties as P
from crmflow.functions.timestamps import ntz_diff_seconds
from crmflow.plans.common import current


def deal_features(spark: SparkSession, tables_dir: str, engagement_links: DataFrame) -> DataFrame:
    """Per non-archived current deal: stage plus features that do not reveal the outcome.

    Stage, close date and forecast category are never used as features.
    """
    d = current(spark, tables_dir, "deals").where(~F.coalesce(F.col("archived"), F.lit(False)))
    p = lenient.parse("properties")
    deals = d.select(
        "id", "createdAt",
        P.stage(p).alias("stage"),
        P.amount(p).alias("_amount"),
        F.coalesce(F.lower(P.trimmed(p, "deal_type")), F.lit("")).alias("deal_type"),
        F.coalesce(F.lower(P.trimmed(p, "priority")), F.lit("")).alias("priority"),
        P.non_empty_trimmed(p, "contact_id").alias("_contact"),
        P.non_empty_trimmed(p, "company_id").alias("_company"))
    per_deal = (engagement_links.where(F.col("object_type") == "deal")
                .groupBy(F.col("object_id").cast("string").alias("id"))
                .agg(F.count_distinct("engagement_id").cast("double").alias("n_engagements")))
    per_contact = (engagement_links.where(F.col("object_type") == "contact")
                   .groupBy(F.col("object_id").cast("string").alias("_contact"))
                   .agg(F.count_distinct("engagement_id").cast("double").alias("n_contact_engagements")))
    per_company = deals.where(F.col("_company").isNotNull()).groupBy("_company") \
        .agg(F.count(F.lit(1)).cast("double").alias("company_deals"))
    ref = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    out = (deals.join(per_deal, "id", "left").join(per_contact, "_contact", "left")
           .join(per_company, "_company", "left"))
    return out.select(
        "id", "stage", "deal_type", "priority",
        F.log1p(F.greatest(F.coalesce("_amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("_amount").isNotNull().cast("double").alias("has_amount"),
        F.coalesce("n_engagements", F.lit(0.0)).alias("n_engagements"),
        F.coalesce("n_contact_engagements", F.lit(0.0)).alias("n_contact_engagements"),
        F.coalesce(ntz_diff_seconds(ref, F.col("createdAt")) / 86400.0, F.lit(0.0)).alias("age_days"),
        F.col("_contact").isNotNull().cast("double").alias("has_contact"),
        F.col("_company").isNotNull().cast("double").alias("has_company"),
        F.coalesce("company_deals", F.lit(0.0)).alias("company_deals"))
