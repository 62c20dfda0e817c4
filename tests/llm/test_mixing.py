"""Targets and draws of the source mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmflow.llm.mixing import draw_slots, mix_sources, mixed_blocks, share_out
from tests.llm.texts import SCHEMA, made_up_documents, split


def test_share_out_refills_what_full_parts_leave():
    assert share_out([10, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert share_out([0, 0], [3, 1], 1.5, 2) == [0, 0]
    assert share_out([], [], 1.5, 2) == []


def test_mix_meets_targets_and_takes_no_document_too_often(spark):
    rows = made_up_documents(300)
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, targets, pieces = mix_sources(docs, block_words=32, bucket_rows=40)
    size = {r.doc_id: r.size for r in sizes.collect()}
    assert size == {r[0]: len(split(r[1])) for r in rows}
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    assert all(n <= 2 * size[i] for i, n in taken.items())
    of = {r[0]: r[3] for r in rows}
    for t in targets.collect():
        got = sum(n for i, n in taken.items() if of[i] == t.source)
        assert abs(got - t.target) <= 2 * 32 + 0.02 * t.target
    again = mix_sources(docs.repartition(7), block_words=32, bucket_rows=40)[2]
    assert sorted(again.collect(), key=str) == sorted(pieces.collect(), key=str)

    blocks = mixed_blocks(docs, pieces).collect()
    words = {r[0]: split(r[1]) for r in rows}
    assert sum(len(b.text.split(" ")) for b in blocks) == sum(taken.values())
    one = next(b for b in blocks if len(b.doc_ids) == 1)
    assert one.text in " ".join(words[one.doc_ids[0]])


def test_empty_table_gives_an_empty_mix(spark):
    sizes, targets, pieces = mix_sources(spark.createDataFrame([], SCHEMA))
    assert sizes.count() == targets.count() == pieces.count() == 0


def test_slots_are_the_same_in_runs_of_any_length(spark):
    targets = spark.createDataFrame([("a", 900, 1800.0), ("b", 4000, 700.0), (None, 35, 35.0)],
                                    "source string, source_size long, target double")
    drawn = [sorted(draw_slots(targets, 10, 60, 4, 3, run).collect(), key=str) for run in (1, 7, 8192)]
    assert drawn[0] == drawn[1] == drawn[2] and len(drawn[0]) == 180 + 70 + 4
    assert len({(r.shard, r.slot) for r in drawn[0]}) == len(drawn[0])
