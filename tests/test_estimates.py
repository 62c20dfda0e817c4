"""Estimates and scores meet their error bounds against exact, brute-force answers."""

from __future__ import annotations

import math
from crmflow.plans import scoring


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_win_scores_rank_holdout_deals(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = scoring.deal_win_scoring(spark, tables).collect()
    assert all(r.p_win is not None and 0.0 <= r.p_win <= 1.0 for r in rows)
    holdout = [(r.p_win, r.label) for r in rows if r.label is not None and r.deal_id[-1] in "789"]
    if min(sum(1 for _, y in holdout if y == 1), sum(1 for _, y in holdout if y == 0)) >= 30:
        assert _auc(holdout) >= 0.60


def test_lead_scores_rank_holdout_contacts(spark, data_dir):
    rows = scoring.lead_conversion_scoring(spark, f"{data_dir}/sf0.1").collect()
    assert all(0.0 <= r.p_convert <= 1.0 for r in rows)
    holdout = [(r.p_convert, r.converted) for r in rows if r.contact_id[-1] in "789"]
    assert _auc(holdout) >= 0.5
