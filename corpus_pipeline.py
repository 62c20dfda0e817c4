"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir), works on every document the stage
before kept, and is stored before the next one reads it. ``tables_dir`` holds
the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.llm.decontamination import drop_leaked
from crmflow.llm.line_dedup import remove_repeated_chunks
from crmflow.llm.mixing import mix_sources, mixed_blocks
from crmflow.llm.near_dedup import near_duplicates
from crmflow.llm.queries import table, toxicity_model
from crmflow.llm.toxicity import score_toxicity
from crmflow.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir, docs))
    return docs.join(scored.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of several lines that stand earlier elsewhere."""
    cut = remove_repeated_chunks(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_chunks_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                          .otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: blocks of 512 words with shard, slot, source, doc_ids and text."""
    _, _, pieces = mix_sources(docs, block_words=512)
    return mixed_blocks(docs, pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
