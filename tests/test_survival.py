"""Survival estimates against the textbook product on small data."""

from __future__ import annotations

import pytest

from crmflow.operators.survival import survival


def test_survival_equals_the_textbook_product(spark):
    stays = [("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 3, True), ("a", 5, False), ("a", 8, True),
             ("b", 2, False), ("c", 0, True), ("c", None, False), (None, 4, True), (None, 9, False)]
    want = {}
    for group, days in {(g, d) for g, d, ended in stays if ended}:
        share = 1.0
        for length in sorted({d for g, d, ended in stays if g == group and ended and d <= days}):
            own = [(d, ended) for g, d, ended in stays if g == group and d is not None and d >= length]
            left = sum(ended for d, ended in own if d == length)
            share *= 1 - left / len(own)
        want[group, days] = (len(own), left, pytest.approx(share))
    rows = spark.createDataFrame(stays, "g string, days int, ended boolean")
    assert {(r.g, r.days): (r.n_at_risk, r.n_left, r.share_staying) for r in survival(rows, "g").collect()} == want
    assert survival(rows.limit(0), "g").count() == 0
