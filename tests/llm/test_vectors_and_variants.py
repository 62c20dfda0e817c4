"""Whitening against a dense solution, spelling variants and fingerprints against brute force. All rows are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmflow.llm.fingerprints import compare_versions, paragraph_digests, with_difference
from crmflow.llm.spelling import letter_runs, spelling_variants
from crmflow.llm.whitening import squared_length, whiten
from tests.llm.texts import SCHEMA, made_up_documents


def test_whitening_equals_dense_solution(spark):
    draw = np.random.default_rng(4)
    vectors = [v.tolist() for v in draw.normal(size=(200, 9)) * [5, 4, 3, 2, 1, 1, 1, 1, 1]]
    vectors[50] = vectors[51] = vectors[52]
    odd = [None, [], [math.nan] + [1.0] * 8, [None] + [1.0] * 8, [math.inf] * 9, [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3)).toPandas()
    x = np.floor(np.array(vectors) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert set(got.vec_id) == set(range(200)) and (got.n == n).all() and got.identity_error.max() < 1e-10
    for c in range(4):
        own = got[got.component == c + 1].sort_values("vec_id")
        want = (x - sums / n) @ components[:, -1 - c] / np.sqrt(values[-1 - c])
        assert min(abs(own.whitened - want).max(), abs(own.whitened + want).max()) < 1e-9
        assert own.explained.values == pytest.approx(values[-1 - c] / values.sum())
        assert (own.deviation.values == ((n * x - sums) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 4.0]], 1),
                                                 ([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]], 2)])
def test_whitening_leaves_out_components_without_variance(spark, vectors, components):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = whiten(df).collect()
    assert len(got) == components * len(vectors) and all(r.identity_error < 1e-9 for r in got)


def test_deviation_that_fits_no_long_is_null():
    assert squared_length(np.array([[3, 4], [2 ** 40, 0], [2 ** 31, 5]])).to_pylist() == [25, None, 2 ** 62 + 25]


def edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
            | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def test_spelling_variants_equal_brute_force(spark):
    draw, letters = random.Random(9), "abcdé"
    words = ["".join(draw.choices(letters, k=draw.randint(4, 7))) for _ in range(700)] + ["aaaaa", "aaaaaa", "bbbbbbbbbb"]
    rows = [(w, 1) for w in words for _ in range(draw.choice([1, 3, 4, 9, 30]))] + [(None, 1), ("", 1)]
    draw.shuffle(rows)
    counts = {w: n for w, n in Counter(r[0] for r in rows).items() if w and len(w) >= 5 and n >= 3}
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(o, key=lambda v: (-counts[v], v)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling_variants(spark.createDataFrame(rows, "word string, signature int").repartition(4)).collect()
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(got) == len(counts) and sum(map(bool, near.values())) > 100 and len(form) > 20
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Schöne ÄPFEL-x2\nÿ"), (2, None), (3, "12 日")], "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted(["schöne", "Äpfel", "x", "ÿ"])


def paragraphs(text: str | None) -> set[str]:
    return {p for p in re.split(r"[.!?]\s+|\n+", text or "") if p}


def test_fingerprints_tell_what_differs(spark):
    docs = made_up_documents()
    texts = [r[1] for r in docs]
    rows = [(*r, texts[i - 1], f"{r[1]}\nnew" if r[1] else None) for i, r in enumerate(docs)]
    versions = spark.createDataFrame(rows, SCHEMA + ", other string, later string")
    got = compare_versions(versions, "text", ["other", "later"]).collect()
    assert len(got) == len(rows)
    for r in got:
        for other in ("other", "later"):
            a, b = paragraphs(r.text), paragraphs(r[other])
            assert r[f"{other}_likeness"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
            assert (r.text_fingerprint == r[f"{other}_fingerprint"]) == ((r.text or "") == (r[other] or ""))


def test_all_differing_paragraphs_are_recovered(spark):
    """Also when one text is far longer than the other, so that the first sketch is too small."""
    long, short = [f"line {i}" for i in range(900)], [f"line {i}" for i in range(895, 905)]
    df = spark.createDataFrame([("\n".join(long), "\n".join(short)), ("\n".join(short), "\n".join(long)), ("", None)], "a string, b string")
    df = df.select(*[paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    for r in with_difference(df, "a", "b", "found").collect():
        assert sorted((d.digest, d.side) for d in r.found) == sorted(
            [(d, 1) for d in set(r.a) - set(r.b)] + [(d, -1) for d in set(r.b) - set(r.a)])
