"""Search messages and emails by words: a stored index, ranked by BM25.

The index has one row for each distinct term of a message. It is sorted by term
over all files, so a search reads only the row groups with its terms, and a very
common term spreads over many files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmflow.functions import lenient, properties as P
from crmflow.plans.common import CurrentTables, current, current_engagement_rows, default_store
from crmflow.session import stored
from crmflow.warehouse import TableStore

PHRASES = ("contract renewal", "security review approval", "Déjà vu")
TERM = r"([\p{L}\p{Nd}]+)"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # of BM25, usually called k1 and b


def terms(text: Column) -> Column:
    """All terms of a text in order: longest runs of letters and digits, in lower case. Accents matter."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(1))


def messages(spark: SparkSession, tables_dir: str | CurrentTables) -> DataFrame:
    """source, message_id and text of current, not archived communications and of current emails; NULL text is empty."""
    p, m = lenient.parse("properties"), lenient.parse("metadata")
    said = lambda value: F.coalesce(value, F.lit(""))
    chats = current(spark, tables_dir, "communications").where(~F.coalesce("archived", F.lit(False))).select(
        F.lit("communication").alias("source"), F.col("id").alias("message_id"), said(P.text(p, "body")).alias("text"))
    emails = current_engagement_rows(spark, tables_dir).where(F.col("type") == "EMAIL").select(
        F.lit("email").alias("source"), F.col("id").cast("string").alias("message_id"),
        F.concat(said(P.text(m, "subject")), F.lit(" "), said(P.text(m, "text"))).alias("text"))
    return chats.unionByName(emails)


@dataclass(frozen=True)
class MessageIndex:
    """The stored tables ``message_terms`` (term, source, message_id, uses, length) and ``message_totals``."""

    store: TableStore

    def search(self, phrases=PHRASES, k: int = 10) -> DataFrame:
        """The ``k`` best messages for each phrase: phrase, rank, source, message_id and score.

        A message counts if it has any term of the phrase; equal scores go by source
        and id. A phrase without a known term has no rows. Repeated phrases count once.
        """
        spark = self.store.spark
        asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
            "phrase", F.explode(F.array_distinct(terms(F.col("phrase")))).alias("term"))
        wanted = sorted({r["term"] for r in asked.collect()})  # as few as the phrases have
        totals = self.store.read("message_totals").first()
        found = self.store.read("message_terms").where(F.col("term").isin(wanted))
        known = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        rarity = F.log(1 + (totals["messages"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
        mean = (totals["terms"] or 0) / max(1, totals["messages"]) or 1.0
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
        weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + norm)
        scored = (found.join(F.broadcast(asked.join(known, "term")), "term")  # one row for each term asked for
                  .groupBy("phrase", "source", "message_id").agg(F.round(F.sum(weight), 6).alias("score")))
        best = Window.partitionBy("phrase").orderBy(F.desc("score"), "source", "message_id")
        return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("phrase", "rank", "source", "message_id", "score"))


def build_index(texts: DataFrame, store: TableStore) -> MessageIndex:
    """Index messages (source, message_id, text); both tables are replaced together."""
    split = stored(texts.select("source", "message_id", terms(F.col("text")).alias("terms")), "message-terms")
    counted = (split.select("source", "message_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
               .groupBy("term", "source", "message_id", "length").agg(F.count(F.lit(1)).alias("uses")))
    ordered = counted.repartitionByRange("term", "message_id").sortWithinPartitions("term", "message_id")
    totals = split.agg(F.count(F.lit(1)).alias("messages"), F.sum(F.size("terms")).alias("terms"))
    store.publish([store.write("message_terms", ordered, publish=False), store.write("message_totals", totals, publish=False)])
    return MessageIndex(store)


def message_search(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The ten messages and emails that best match each of three phrases, from a newly stored index."""
    return build_index(messages(spark, tables_dir), default_store(spark, store)).search()
