"""As-of join against brute force, with ties, odd rows and one busy key. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from crmflow.operators.asof import asof_join

START = datetime(2024, 1, 1)


def test_equals_brute_force(spark):
    draw = random.Random(2)
    at = lambda: START + timedelta(hours=draw.randint(0, 400))
    versions = {(draw.choice("abcd"), at()): i for i in range(90)}
    events = [(i, draw.choice("aaaaaabcdx") if i % 17 else None, at() if i % 13 else None) for i in range(400)]
    rows = [(k, t, n, None if n % 5 == 0 else f"v{n}") for (k, t), n in versions.items()] + [("a", None, -1, "x"), (None, START, -2, "x")]
    got = asof_join(spark.createDataFrame(events, "n int, key string, seen_at timestamp_ntz").repartition(5),
                    spark.createDataFrame(rows, "key string, version_at timestamp_ntz, version int, text string"),
                    "key", "seen_at", "version_at")
    want = []
    for n, key, seen in events:
        fit = [(t, v) for (k, t), v in versions.items() if k == key and seen and t <= seen]
        t, v = max(fit) if fit else (None, None)
        want.append((n, key, seen, t, v, None if v is None or v % 5 == 0 else f"v{v}"))
    assert got.columns == ["n", "key", "seen_at", "version_at", "version", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
