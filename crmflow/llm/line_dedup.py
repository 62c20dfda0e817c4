"""Removing chunks of several lines that repeat across documents.

A hash rolls over the fingerprints of every two neighbouring lines. Where it hits
a fixed pattern, a chunk ends, in every text that has those lines and wherever
they stand. A chunk also begins or ends where a repeated run of lines does, which
the same hashes tell when counted over all documents, so that short passages go
whole too. A chunk of two or more lines stays at its first place (smallest
doc_id, then position) and goes everywhere else, if its SHA-256 digest equals
that of its source. Neighbouring chunks share the line between them: no single
line is left over inside a repeated run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.llm.words import LINE_BREAKS, run_hashes, split_runs, text_slices, window_hashes
from crmflow.session import stored

PAIR_SCHEMA = "doc_id long, start long, length long, stop long, hash long, cut boolean"
CHUNK_PATTERN = np.uint64(7)  # one pair of lines in eight ends a chunk


def find_line_pairs(batches):
    """A task that lists every two neighbouring lines, with their byte range and fingerprint.

    ``length`` covers the lines themselves, ``stop`` also the line feeds after them.
    ``cut`` tells whether a chunk ends with the pair's first line.
    """
    for part in text_slices(batches):
        lines = split_runs(part.column("text"), LINE_BREAKS)
        pairs, head = window_hashes(run_hashes(lines), lines.text, 2)
        if not len(head):
            continue
        last, text = head + 1, lines.text[head]
        base = lines.offsets[text]
        is_final = last + 1 == lines.first[text + 1]
        following = lines.starts[np.minimum(last + 1, len(lines.starts) - 1)]
        stop = np.where(is_final, lines.offsets[text + 1], following) - base
        ids = part.column("doc_id").take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [ids.cast(pa.int64()), pa.array(lines.starts[head] - base), pa.array(lines.ends[last] - lines.starts[head]),
             pa.array(stop), pa.array(pairs.view(np.int64)), pa.array(pairs & CHUNK_PATTERN == 0)],
            ["doc_id", "start", "length", "stop", "hash", "cut"])


def _piece(start: Column, length: Column) -> Column:
    return F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), length.cast("int"))


def find_repeated_chunks(texts: DataFrame) -> DataFrame:
    """Chunks that stand earlier elsewhere: doc_id, start, length, stop and their source's source_id and source_start."""
    pairs = stored(texts.mapInArrow(find_line_pairs, PAIR_SCHEMA), "line-pairs")
    firsts = (pairs.groupBy("hash", "length").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("hash", "length", F.col("first.doc_id").alias("source_id"), F.col("first.start").alias("source_start")))
    # A line that repeats itself must not cut into the first pair it forms.
    later = (pairs.join(stored(firsts, "repeated-pairs"), ["hash", "length"])
             .where("doc_id != source_id or start >= source_start + length")
             .withColumn("shift", F.col("start") - F.col("source_start")))
    along = Window.partitionBy("doc_id", "source_id", "shift").orderBy("start")
    begins = F.col("cut") | F.coalesce(F.col("start") >= F.lag(F.col("start") + F.col("length")).over(along), F.lit(True))
    return (later.withColumn("begins", begins.cast("long")).withColumn("chunk", F.sum("begins").over(along))
            .groupBy("doc_id", "source_id", "shift", "chunk")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"), F.max("stop").alias("stop"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "stop", "source_id",
                    (F.col("start") - F.col("shift")).alias("source_start")))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Documents with their text less the chunks of lines that stand earlier elsewhere.

    Every column of ``docs`` (doc_id unique, text) is returned, and
    ``n_chunks_removed``, the number of stretches cut out, in place of any column of
    that name. A single line that repeats
    without its neighbours stays. NULL texts stay NULL; a text of nothing but
    repeated chunks becomes empty; the row stays.
    """
    texts = docs.select("doc_id", "text")
    chunks = stored(find_repeated_chunks(texts), "repeated-chunks")
    source = ["source_id", "source_start", "length"]
    sources = stored(texts.join(chunks.select(*source).distinct().withColumnRenamed("source_id", "doc_id").hint("merge"), "doc_id")
                     .select(F.col("doc_id").alias("source_id"), "source_start", "length",
                             F.unhex(F.sha2(_piece(F.col("source_start"), F.col("length")), 256)).alias("digest")), "source-digests")
    cuts = (chunks.join(sources, source).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length", "stop", "digest"))).alias("_cuts")))
    joined = docs.join(cuts.hint("merge"), "doc_id", "left")
    same = F.filter("_cuts", lambda c: F.unhex(F.sha2(_piece(c["start"], c["length"]), 256)) == c["digest"])
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"), F.lit(0).alias("n"))
    # Chunks may share lines: those count as one.
    walked = F.aggregate("_same", begin, lambda a, c: F.struct(
        F.greatest(a["at"], c["stop"]).alias("at"),
        F.concat(a["kept"], _piece(a["at"], F.greatest(c["start"] - a["at"], F.lit(0)))).alias("kept"),
        (a["n"] + (c["start"] >= a["at"]).cast("int")).alias("n")))
    rest = F.concat(F.col("_walked.kept"), F.substring(F.col("text").cast("binary"), (F.col("_walked.at") + 1).cast("int"), 2147483647))
    return (joined.withColumn("_same", F.when(F.col("_cuts").isNotNull(), same))
            .withColumn("_walked", F.when(F.size("_same") > 0, walked))
            .select(*[F.when(F.col("_walked").isNotNull(), rest.cast("string")).otherwise(F.col("text")).alias("text")
                      if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_chunks_removed"],
                    F.coalesce("_walked.n", F.lit(0)).alias("n_chunks_removed")))
