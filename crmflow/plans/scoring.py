"""Win and conversion scoring with Spark ML logistic regression.

Features are built with DataFrame expressions and assembled into vectors;
fitting runs as distributed iterations over the training rows, and scoring
is a per-row transform, so neither ever gathers the data on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions import lenient, properties as P
from crmflow.plans.activity import links
from crmflow.plans.common import current
from crmflow.plans.features import deal_features
from crmflow.session import checkpoint_root, stored

TRAIN_LAST_DIGITS = "0123456"


def _category(c: str):
    """Category text for one-hot encoding; missing or empty values form the category 'unknown'."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("unknown")).otherwise(F.col(c))


def _fit_and_score(train: DataFrame, score: DataFrame, categorical: list[str], numeric: list[str],
                   label: str) -> DataFrame:
    """Fit on ``train`` and add the probability ``_p`` to ``score``.

    Scores are plain column expressions over the fitted weights, so the result
    carries no model. Categories never seen in training weigh nothing. With nothing
    to learn from, every row gets 0.5.
    """
    if train.isEmpty():
        return score.withColumn("_p", F.lit(0.5))
    for c in categorical:
        train = train.withColumn(c, _category(c))
        score = score.withColumn(c, _category(c))
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}__oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + encoder.getOutputCols(), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.05, maxIter=25)
    indexed, encoded, _, scaled, fitted = Pipeline(stages=[indexer, encoder, assembler, scaler, regression]).fit(train).stages
    weights = [float(w / d) if d else 0.0 for w, d in zip(fitted.coefficients, scaled.std)]
    total = F.lit(float(fitted.intercept))
    for c, w in zip(numeric, weights):
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * w
    at = len(numeric)
    for c, labels, size in zip(categorical, indexed.labelsArray, encoded.categorySizes):
        known = [x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(weights[at + i]))]
        total = total + (F.coalesce(F.element_at(F.create_map(*known), F.col(c)), F.lit(0.0)) if known else 0.0)
        at += size
    return score.withColumn("_p", 1 / (1 + F.exp(-total)))


def deal_win_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of winning for every current deal, learned from closed training deals."""
    feats = deal_features(spark, tables_dir, links(spark, tables_dir))
    label = (F.when(F.col("stage") == "closed_won", 1).when(F.col("stage") == "closed_lost", 0)).cast("int")
    # Materialised once: every pipeline stage and the scoring pass read the same features.
    checkpoint_root(spark)
    feats = feats.withColumn("label", label).checkpoint(eager=True)
    train = (feats.where(F.col("label").isNotNull()
                         & F.substring(F.col("id"), -1, 1).isin(*TRAIN_LAST_DIGITS))
             .withColumn("_y", F.col("label").cast("double")))
    numeric = ["log_amount", "has_amount", "n_engagements", "n_contact_engagements", "age_days",
               "has_contact", "has_company", "company_deals"]
    scored = _fit_and_score(train, feats, ["deal_type", "priority"], numeric, "_y")
    return stored(scored.select(F.col("id").alias("deal_id"), "label", F.col("_p").alias("p_win")), "deal-scores")


def lead_conversion_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each current contact becoming a customer.

    A contact counts as converted when its lifecycle is 'customer' or a deal
    naming it was won. The model learns from profile fields and engagement
    counts, never from the lifecycle itself, and scores every contact. Job titles
    are free text without a bounded set of values and stay out.
    """
    c = current(spark, tables_dir, "contacts").where(~F.coalesce(F.col("archived"), F.lit(False)))
    p = lenient.parse("properties")
    contacts = c.select(
        F.col("id").alias("contact_id"),
        F.lower(P.trimmed(p, "lifecycle")).alias("lifecycle"),
        F.coalesce(F.lower(P.trimmed(p, "country")), F.lit("")).alias("country"),
        F.coalesce(F.lower(P.trimmed(p, "segment")), F.lit("")).alias("segment"),
        P.non_empty_trimmed(p, "company_id").isNotNull().cast("double").alias("has_company"),
        P.non_empty_trimmed(p, "phone").isNotNull().cast("double").alias("has_phone"))
    l = links(spark, tables_dir).where(F.col("object_type") == "contact")
    acts = l.groupBy(F.col("object_id").cast("string").alias("contact_id")).agg(
        F.count_distinct("engagement_id").cast("double").alias("n_engagements"),
        F.count_distinct(F.when(F.col("engagement_type") == "MEETING", F.col("engagement_id"))).cast("double")
        .alias("n_meetings"),
        F.count_distinct(F.when(F.col("engagement_type") == "EMAIL", F.col("engagement_id"))).cast("double")
        .alias("n_emails"))
    won = (current(spark, tables_dir, "deals")
           .select(P.trimmed(lenient.parse("properties"), "contact_id").alias("contact_id"),
                   P.stage(lenient.parse("properties")).alias("_s"))
           .where(F.col("_s") == P.WON_STAGE).select("contact_id").distinct().withColumn("_won", F.lit(1)))
    feats = (contacts.join(acts, "contact_id", "left").join(won, "contact_id", "left")
             .fillna(0.0, ["n_engagements", "n_meetings", "n_emails"])
             .withColumn("converted", (F.coalesce(F.col("lifecycle") == "customer", F.lit(False))
                                     | F.col("_won").isNotNull()).cast("int")))
    checkpoint_root(spark)
    feats = feats.checkpoint(eager=True)
    train = (feats.where(F.substring("contact_id", -1, 1).isin(*TRAIN_LAST_DIGITS))
             .withColumn("_y", F.col("converted").cast("double")))
    numeric = ["n_engagements", "n_meetings", "n_emails", "has_company", "has_phone"]
    scored = _fit_and_score(train, feats, ["country", "segment"], numeric, "_y")
    return stored(scored.select("contact_id", "lifecycle", "converted", F.col("_p").alias("p_convert")), "lead-scores")
