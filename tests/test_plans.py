"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from crmflow.plans.common import current


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_latest_version_combines_before_the_shuffle_and_pushes_filters(spark, data_dir):
    plan = _plan(current(spark, f"{data_dir}/sf0.001", "deals"))
    # Formatted plans number child operators before their parents.
    blocks = {int(m.group(1)): m.group(2) for m in re.finditer(r"^\((\d+)\) (.*?)(?=^\(\d+\) |\Z)", plan,
                                                                 re.M | re.S)}
    partial = [n for n, b in blocks.items() if "Aggregate" in b.split("\n")[0] and "partial_max" in b]
    exchange = [n for n, b in blocks.items() if b.startswith("Exchange")]
    assert partial and exchange and min(partial) < min(exchange)
    assert "StringEndsWith(filename,.json)" in plan and "IsNotNull(id)" in plan
    assert "EvalPython" not in plan
