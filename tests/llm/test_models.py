"""Vector search against brute force; the language model's counts and held-out gain; the whole pipeline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crmflow.llm import language_model
from crmflow.llm.language_model import exchange_clusters, score_texts
from crmflow.llm.neighbours import nearest_vectors
from tests.llm.texts import SCHEMA, made_up_documents, split


def test_nearest_vectors_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = [v.tolist() for v in draw.normal(size=(300, 12))]
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [0.0] * 12, [math.nan] + [1.0] * 11, [None] + [1.0] * 11
    vectors[11], vectors[12], vectors[13] = [], [math.inf] * 12, [1.0, 2.0]
    vectors[40] = vectors[41] = vectors[42] = vectors[20]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    good = {i: np.array(v) for i, v in enumerate(vectors) if i not in range(7, 14)}
    got = nearest_vectors(df, F.col("vec_id") % 10 == 0, k=5).collect()
    for q in [i for i in good if i % 10 == 0]:
        want = sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == [i for _, i in want] and [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([d for d, _ in want], abs=1e-12)
    assert len(got) == 5 * sum(i % 10 == 0 for i in good)
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_clusters_separate_two_alternating_groups():
    pairs = np.zeros((8, 8), int)
    pairs[:4, 4:], pairs[4:, :4] = 50, 50
    of = exchange_clusters(pairs, classes=2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_scores_follow_counts_and_gain_from_context(spark):
    draw, rows = random.Random(6), made_up_documents(80)
    kinds = [[f"n{k}" for k in range(20)], [f"v{k}" for k in range(20)]]
    text = lambda: " ".join(draw.choice(kinds[j % 2]) for j in range(60))
    rows += [(100_000 + i, text(), None, None, None, 0, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r[0]: split((r[1] or "").translate(lower)) + [None] for r in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total, kinds_seen = sum(counts.values()), len(counts)
    got = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds_seen + 1)) for w in t))
    held_out = [r for r in got if r.doc_id >= 100_000 and r.doc_id % 5 == 0]
    assert all(r.score > r.base_score + 5 for r in held_out)
    untrained = score_texts(docs, F.lit(False)).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.score <= 0 for r in untrained)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rarer_words_get_classes_from_their_neighbours(spark, monkeypatch):
    """Two kinds of words alternate; all end alike, and most have no item of their own."""
    monkeypatch.setattr(language_model, "SHARED_WORDS", 100)
    draw = random.Random(4)
    kinds = [[f"{k}{i}xx" for i in range(600)] for k in "nv"]
    chances = [1 / (i + 5) for i in range(600)]
    text = lambda: " ".join(draw.choices(kinds[j % 2], chances)[0] for j in range(60))
    docs = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string").repartition(4)
    rare = [(5000, " ".join(kinds[j % 2][400 + j] for j in range(60))), (5001, " ".join(kinds[j // 30][400 + j] for j in range(60)))]
    scores = {r.doc_id: r.score - r.base_score for r in score_texts(
        docs.union(spark.createDataFrame(rare, docs.schema)), F.col("doc_id") < 5000).collect()}
    assert scores[5000] > 10 and scores[5000] > scores[5001] + 20


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns and 0.7 * n <= after.count() <= n, name
    assert corpus_pipeline.run(spark, tables).select("shard", "slot", "source", "doc_ids", "text").count() > 0
