"""Time lines, persons, forecasts and the joint refresh against plain Python over the tables they build on."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from crmflow.plans import history, refresh_reports, sales
from crmflow.warehouse import TableStore

SCALES = ["sf0.001", "odd"]


def _properties(row) -> dict:
    try:
        found = json.loads(row.properties or "{}")
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def _text(value):
    return None if value is None else value.strip(" ") if isinstance(value, str) else json.dumps(value)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_forecast(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    deals = {r.id: r for r in sales.current_deals(spark, tables).collect()}
    won = {i: r.stage == "closed_won" for i, r in deals.items() if r.stage in ("closed_won", "closed_lost")}
    passed = defaultdict(set)
    for r in history.deal_stage_history(spark, tables).collect():
        if r.id in won:
            passed[r.to_stage.strip(" ")].add(r.id)
    share = lambda ids: sum(won[i] for i in ids) / len(ids) if ids else None
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for i, r in deals.items():
        if i not in won and r.amount is not None and re.fullmatch(r"\d{4}-\d\d-\d\d", r.close_date or ""):
            month = expected[r.close_date[:7]]
            month[0] += 1
            month[1] += r.amount
            month[2] += r.amount * (share(passed.get(r.stage)) if passed.get(r.stage) else share(won))
    got = {r.month: [r.n_deals, r.open_amount, r.expected_amount] for r in sales.revenue_forecast_monthly(spark, tables).collect()}
    assert got and set(got) == set(expected)
    for month, values in got.items():
        assert values == pytest.approx(expected[month])


def test_silver_and_gold_change_together(spark, data_dir, workdir, monkeypatch):
    tables, store = f"{data_dir}/odd", TableStore(spark, f"{workdir}/wh")
    report = {r.table_name: (r.layer, r.n_rows) for r in refresh_reports.refresh_silver_gold(spark, tables, store).collect()}
    assert len(report) == 14
    for job in refresh_reports.REPORTS:
        stored, alone = store.read(job.__name__), job(spark, tables)
        assert stored.columns == alone.columns and report[job.__name__] == ("gold", alone.count())
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, alone.collect()))
    before = {t: store.current_path(t) for t in report}

    def company_rollup(*_):
        raise ValueError("made to fail")

    monkeypatch.setattr(refresh_reports, "REPORTS", (*refresh_reports.REPORTS[1:], company_rollup))
    with pytest.raises(ValueError, match="made to fail"):
        refresh_reports.refresh_silver_gold(spark, tables, store)
    assert {t: store.current_path(t) for t in report} == before
