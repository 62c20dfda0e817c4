"""Each operator applied to the document tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.llm.decontamination import find_leaks
from crmflow.llm.language_model import score_texts
from crmflow.llm.licences import find_licences
from crmflow.llm.line_dedup import remove_repeated_chunks
from crmflow.llm.mixing import mix_sources
from crmflow.llm.near_dedup import near_duplicates
from crmflow.llm.neighbours import nearest_vectors
from crmflow.llm.secrets import find_secrets, samples_from_patterns, train_character_models
from crmflow.llm.substring_dedup import remove_repeated_spans
from crmflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from crmflow.llm.whitening import whiten

TRAINING_ROWS = 20_000  # labelled documents that the toxicity model learns from, about


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed part, from 0, for each doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the multi-line passages that stand earlier in another place."""
    return remove_repeated_chunks(table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts and a digest of the pattern matches, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_character_models(samples_from_patterns(docs)))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where((fold(5) != 0) & F.col("toxic").isNotNull())
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About TRAINING_ROWS ids at any size of the tables, so they fit a broadcast.
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(
        chosen.select("doc_id", (F.col("toxic") == 1).alias("toxic"))), "doc_id"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir, docs))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, on four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that an earlier one has too, and a digest of the rest."""
    cut = remove_repeated_spans(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(table(spark, tables_dir, "documents"))


def text_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a class-based model of six sevenths of them."""
    scores = score_texts(table(spark, tables_dir, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sizes, targets, pieces = mix_sources(table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    targets = targets.withColumnRenamed("source", "_source")
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading whitened components."""
    return whiten(table(spark, tables_dir, "embeddings"))
