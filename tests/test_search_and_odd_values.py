"""Message search against a plain scan, and values that must not stop or mislead a job. All rows are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crmflow.functions.timestamps import millis_to_utc_ntz
from crmflow.plans import models, scoring
from crmflow.plans.search import build_index
from crmflow.warehouse import TableStore


def test_search_equals_a_full_scan(spark, workdir):
    draw, words = random.Random(5), "red blue déjà deja 42 Grün offer a b".split()
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 12))) + draw.choice(["!", "-x", ""]) for _ in range(150)] + [""]
    rows = [(draw.choice(["email", "communication"]), str(i), t) for i, t in enumerate(texts)]
    index = build_index(spark.createDataFrame(rows, "source string, message_id string, text string"), TableStore(spark, workdir))
    split = lambda t: re.findall(r"[^\W_]+", t.lower())
    bags = {r[:2]: Counter(split(r[2])) for r in rows}
    mean = sum(map(Counter.total, bags.values())) / len(bags)
    phrases, want = ["DÉJÀ 42", "red red", "unheard", "grün offer"], []
    for phrase in phrases:
        scores = {}
        for term in set(split(phrase)):
            n = sum(term in b for b in bags.values())
            for m, b in bags.items():
                if b[term]:
                    part = math.log(1 + (len(bags) - n + .5) / (n + .5)) * 2.2 * b[term] / (b[term] + .3 + .9 * b.total() / mean)
                    scores[m] = scores.get(m, 0) + part
        best = sorted((-round(s, 6), *m) for m, s in scores.items())[:7]
        want += [(phrase, i + 1, source, m, pytest.approx(-s, abs=2e-6)) for i, (s, source, m) in enumerate(best)]
    got = sorted(map(tuple, index.search([*phrases, "red red"], k=7).collect()), key=lambda r: (phrases.index(r[0]), r[1]))
    assert got == want and len(got) == 21


def test_absurd_times_are_null(spark):
    rows = [(9223372036854775000,), (-9223372036854775000,), (None,), (0,)]
    got = [r.t for r in spark.createDataFrame(rows, "ms long").select(millis_to_utc_ntz("ms").alias("t")).collect()]
    assert got[:3] == [None] * 3 and str(got[3]) == "1970-01-01 00:00:00"


def test_json_text_keeps_its_quotes_in_bronze(spark):
    parts = "engagement string, associations string, attachments string, scheduledTasks string, metadata string, filename string"
    rows = [('{"id": 1}', None, None, None, '{"guestEmails": "a@b.example", "title": "x"}', "f"), ('{"id": 2}', None, None, None, '{"guestEmails": [1]}', "f")]
    got = {r.id: r for r in models.bronze_frame(spark.createDataFrame(rows, parts), "engagements").collect()}
    assert (got[1].guestEmails, got[1].title, got[2].guestEmails) == ('"a@b.example"', "x", "[1]")


def test_nothing_to_learn_from_gives_even_chances(spark):
    rows = spark.createDataFrame([("1", "a", 2.0, None)], "id string, kind string, size double, y double")
    assert [r._p for r in scoring._fit_and_score(rows.limit(0), rows, ["kind"], ["size"], "y").collect()] == [0.5]
