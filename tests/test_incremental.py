"""Incremental refreshes against full ones. All records are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from crmflow.plans import incremental
from crmflow.plans.models import raw_frame
from crmflow.warehouse import TableStore

SINCE = datetime(2024, 10, 1, tzinfo=timezone.utc)
OLD, NEW = SINCE.timestamp() - 5000, SINCE.timestamp() + 5000


def land(root: str, name: str, records: list[dict], at: float) -> tuple:
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "".join(json.dumps(r) + "\n" for r in records)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (at, at))
    return name, datetime.fromtimestamp(at, timezone.utc), str(hash(text))


def deal(i, **properties):
    return {"id": str(i), "properties": properties, "createdAt": "2024-01-01T00:00:00Z", "updatedAt": "2024-01-02T00:00:00Z", "archived": False}


def rows(df):
    return sorted(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in df.collect())


def refresh(spark, root, store, uploads, since=SINCE, entity="deals"):
    listed = spark.createDataFrame(uploads, "filename string, landed_at timestamp, content_hash string")
    return [tuple(r)[1:] for r in incremental.refresh_incremental(spark, root, store, listed, since, [entity]).collect()]


CHANGES = {
    "new key": [deal(5, stage="won", forecast="high", nested={"a": 1, "b": [1.5]})],
    "wider type": [deal(5, stage=7, amount="TBD")],
    "no properties": [{"id": "5", "properties": None}, {"id": "6", "properties": {}}],
    "no records": [],
}


@pytest.mark.parametrize("change", CHANGES)
def test_equals_a_full_refresh(spark, workdir, change):
    root, store = f"{workdir}/landing", TableStore(spark, f"{workdir}/store")
    uploads = [land(root, "crm/deals/20240901/000001.json", [deal(1, stage="open", amount=5), deal(2, amount=None, big=2 ** 70)], OLD),
               land(root, "crm/deals/20240901/000002.json", [deal(3, stage="open", only_here="x", amount=1.5)], OLD),
               land(root, "crm/deals/20240901/000003.json", [deal(4, stage="open")], OLD)]
    assert refresh(spark, root, store, uploads, None) == [(3, 0, 4)]
    before = store.current_path("raw_deals")
    uploads.append(land(root, "crm/deals/20240901/000002.json", CHANGES[change], NEW))       # replaced
    uploads.append(land(root, "crm/deals/20240901/000003.json", [deal(4, stage="open")], NEW))   # the same again
    uploads.append(land(root, "crm/deals/backfill-1.json", [deal(9, stage="lost")], NEW))
    assert refresh(spark, root, store, uploads)[0][:2] == (1, 1 if CHANGES[change] else 0)
    full, got = raw_frame(spark, root, "deals"), store.read("raw_deals")
    assert got.schema["properties"].dataType == full.schema["properties"].dataType
    assert rows(got) == rows(full)
    after = store.current_path("raw_deals")
    assert refresh(spark, root, store, uploads)[0][:2] == (0, 0) and store.current_path("raw_deals") == after != before


def test_a_failed_refresh_keeps_the_old_rows(spark, workdir):
    root, store = f"{workdir}/landing", TableStore(spark, f"{workdir}/store")
    uploads = [land(root, "crm/deals/1.json", [deal(1, stage="open")], OLD)]
    refresh(spark, root, store, uploads, None)
    uploads.append(land(root, "crm/deals/2.json", [deal(2, stage="open")], NEW))
    with open(f"{root}/crm/deals/3.json", "w") as fh:
        fh.write('{"id": "3", "prop')  # cut off for the test
    with pytest.raises(Exception):
        refresh(spark, root, store, uploads)
    assert [r.id for r in store.read("raw_deals").collect()] == ["1"]


def test_tables_change_together_even_if_publishing_stops(spark, workdir, monkeypatch):
    store = TableStore(spark, workdir)
    tables = lambda n: [store.write(name, spark.range(n), publish=False) for name in ("a", "b")]
    store.publish(tables(1))
    second = tables(2)
    assert [store.read(n).count() for n in "ab"] == [1, 1]
    marked, calls = store._mark, []
    monkeypatch.setattr(store, "_mark", lambda folders: marked(folders[:1]) if calls or calls.append(1) else marked(folders))
    store.publish(second)  # stops after the first of two markers
    monkeypatch.undo()
    assert [store.read(n).count() for n in "ab"] == [2, 2]
    store.publish(tables(3)[:1])
    assert [store.read(n).count() for n in "ab"] == [3, 2]
