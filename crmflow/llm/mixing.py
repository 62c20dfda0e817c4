"""Mixing text sources to target weights.

Each source's documents, in a shuffled but fixed order, form one long run of
words that is cut into blocks of equal length. The mix is a table of slots, a
slot taking one block: slots are dealt to output shards by multinomial draws
over the sources, and within a source a pseudorandom permutation of the block
numbers says which block a slot takes. Only sizes and block numbers are
shuffled until the texts are asked for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.session import stored

WORD = r"[^\x20\x09-\x0D]+"
PERMUTATION_STEPS = 16
RUN_SLOTS = 8192  # slots that one row deals out


def share_out(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight, no part above ``most`` times its size.

    What a full part cannot take goes to the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_parts = share * sum(sizes), set(range(len(sizes)))
    while open_parts:
        total = sum(weights[i] for i in open_parts)
        full = {i for i in open_parts if left * weights[i] / total >= most * sizes[i]}
        for i in full or open_parts:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_parts -= full
    return targets


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of each document; a NULL text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source, source_size and target, in words.

    Sources in code point order, NULL last, take the weights in turn. Only the
    totals per source pass through the driver.
    """
    totals = [(r.source, r.size) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    targets = share_out([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    return sizes.sparkSession.createDataFrame(
        [(s, n, t) for (s, n), t in zip(totals, targets)], "source string, source_size long, target double")


def place_in_source(sizes: DataFrame, bucket_rows: int) -> DataFrame:
    """Add ``at``: the words of the source before this document, in hashed document order.

    Running sums are taken within buckets of neighbouring hashes and then over
    the bucket totals, so no source is ever sorted in one task.
    """
    buckets = max(1, sizes.count() // bucket_rows)
    order = F.xxhash64("doc_id")
    placed = sizes.where("size > 0").withColumn(
        "bucket", F.floor((order / F.lit(2.0 ** 64) + F.lit(0.5)) * F.lit(buckets)).cast("long"))
    before = Window.partitionBy("source", "bucket").orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    base = totals.select("source", "bucket", F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    local = placed.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return (local.join(base.withColumnRenamed("source", "_s").withColumnRenamed("bucket", "_b"),
                       F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
            .select("doc_id", "source", "size", (F.col("at") + F.col("base")).alias("at")))


def cut_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """The pieces of each block: source, block, doc_id, start (first word in the document) and words."""
    block = F.explode(F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)))
    low = F.greatest(F.col("at"), F.col("block") * block_words)
    high = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words)
    return (placed.withColumn("block", block)
            .select("source", "block", "doc_id", (low - F.col("at")).alias("start"), (high - low).alias("words")))


def permuted(index: Column, size: Column, seed: int, key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1 for each key, by repeated keyed swaps (swap-or-not)."""
    def step(x: Column, k: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(seed), key, k), size) - x, size)
        swap = F.pmod(F.xxhash64(F.lit(seed), key, k, F.greatest(x, other)), F.lit(2)) == 1
        return F.when(swap, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_STEPS)), index, step)


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, most_shards: int, seed: int,
               run_slots: int = RUN_SLOTS) -> DataFrame:
    """The mix: one row per slot with shard, slot, source and block.

    Every shard's source counts are a multinomial draw over what is still to be
    placed, so shards vary but totals meet the targets. A source's slots run
    through its permuted blocks; when they are used up, the next pass begins. Large
    counts are first cut into runs of ``run_slots``, which spread over the tasks.
    """
    sources = [r for r in targets.collect() if r.source_size > 0]
    blocks = [-(-r.source_size // block_words) for r in sources]
    left = np.array([round(r.target * n / r.source_size) for r, n in zip(sources, blocks)], np.int64)
    shards = int(min(most_shards, max(1, left.sum() // shard_slots)))
    draw, rows, used = np.random.default_rng(seed), [], np.zeros(len(left), np.int64)
    for shard in range(shards):
        want, counts = int(left.sum() // (shards - shard)), np.zeros(len(left), np.int64)
        while want > counts.sum():
            rest = left - counts
            counts = np.minimum(left, counts + draw.multinomial(want - counts.sum(), rest / rest.sum()))
        base = 0
        for i in np.flatnonzero(counts):
            rows.append((shard, base, sources[i].source, int(i), int(blocks[i]), int(used[i]), int(counts[i])))
            base += int(counts[i])
        left, used = left - counts, used + counts
    spark = targets.sparkSession
    dealt = spark.createDataFrame(
        rows, "shard int, base long, source string, source_no int, blocks long, used long, n long")
    runs = dealt.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(run_slots).cast("long"))))
    slots = (runs.repartition(spark.sparkContext.defaultParallelism)
             .withColumn("k", F.explode(F.sequence("run", F.least(F.col("run") + run_slots, "n") - 1))))
    passes = F.floor((F.col("used") + F.col("k")) / F.col("blocks"))
    return slots.select("shard", (F.col("base") + F.col("k")).alias("slot"), "source",
                        permuted(F.pmod(F.col("used") + F.col("k"), "blocks"), F.col("blocks"), seed, F.col("source_no"))
                        .alias("block"), passes.alias("repeat"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 128, shard_slots: int = 8192, most_shards: int = 1024, seed: int = 7,
                bucket_rows: int = 5_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix documents (doc_id, source, text) so that each source gives its share of words.

    Returns (sizes, targets, pieces): words per document; size and target per
    source; and the mix as pieces with shard, slot, source, doc_id, start and
    words, a slot's pieces filling one block. No document is taken more than
    ``most`` times. The draw is fixed by ``seed`` and the documents, whatever
    their partitioning. NULL and empty texts give no pieces; an empty table
    gives an empty mix.
    """
    sizes = stored(document_sizes(docs), "document-sizes")
    targets = source_targets(sizes, weights, share, most)
    blocks = cut_blocks(place_in_source(sizes, bucket_rows), block_words).withColumnRenamed("source", "_s").withColumnRenamed("block", "_b")
    slots = draw_slots(targets, block_words, shard_slots, most_shards, seed)
    # Slots come from a few rows, so Spark would take them for small and broadcast them.
    pieces = (slots.hint("merge").join(blocks, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
              .select("shard", "slot", "source", "doc_id", "start", "words"))
    return sizes, targets, pieces


def mixed_blocks(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix with its text: one row per slot with shard, slot, source, doc_ids and text.

    A text is split into words once for all its pieces; words are joined by one space.
    """
    per_doc = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "source", "start", "words")).alias("pieces"))
    cut = (docs.select("doc_id", "text").join(per_doc, "doc_id")
           .withColumn("all", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
           .select("doc_id", F.explode(F.transform("pieces", lambda p: F.struct(
               p["shard"].alias("shard"), p["slot"].alias("slot"), p["source"].alias("source"), p["start"].alias("start"),
               F.concat_ws(" ", F.slice("all", p["start"].cast("int") + 1, p["words"].cast("int"))).alias("text")))).alias("p"))
           .select("doc_id", "p.*"))
    part = F.struct("doc_id", "start", "text")
    return (cut.groupBy("shard", "slot").agg(F.first("source").alias("source"), F.sort_array(F.collect_list(part)).alias("parts"))
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"),
                    F.array_join("parts.text", " ").alias("text")))
