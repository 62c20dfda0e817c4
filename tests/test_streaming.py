"""Streaming loads: files arriving in waves, restarts, exactly-once results."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from crmflow.session import LISTING_TASKS
from crmflow.streaming import ingest
from crmflow.streaming.upsert import read_table, table_store, upsert


def _write(root, rel, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows) + "\n")


def _deal(i, updated, stage):
    # made-up deal record
    return {"id": i, "properties": {"deal_stage": stage}, "createdAt": "2024-01-01T00:00:00Z",
            "updatedAt": updated, "archived": False}


def _run(q):
    q.awaitTermination()


def test_current_deals_stream_ignores_stale_late_versions_across_restarts(spark, workdir):
    land, table, cp = f"{workdir}/land", f"{workdir}/current", f"{workdir}/cp"
    _write(land, "crm/deals/20240105/000001.json", [_deal("1", "2024-01-05T00:00:00Z", "qualified"),
                                                    _deal("2", "2024-01-05T00:00:00Z", "appointment")])
    _run(ingest.maintain_current_deals(spark, land, table, cp))
    # a late file carrying an older version of deal 1, and a newer version of deal 2
    _write(land, "crm/deals/20240101/000001.json", [_deal("1", "2024-01-01T00:00:00Z", "appointment")])
    _write(land, "crm/deals/20240106/000001.json", [_deal("2", "2024-01-06T00:00:00Z", "closed_won")])
    _run(ingest.maintain_current_deals(spark, land, table, cp))
    _run(ingest.maintain_current_deals(spark, land, table, cp))
    got = {r.id: json.loads(r.properties)["deal_stage"] for r in ingest.read_current_deals(spark, table).collect()}
    assert got == {"1": "qualified", "2": "closed_won"}


def test_files_with_old_modification_times_load_too(spark, workdir):
    land, table, cp = f"{workdir}/land", f"{workdir}/raw", f"{workdir}/cp"
    # made-up engagement records; the second file is a copy that kept a time 400 days back
    _write(land, "crm/engagements/20240105/000001.json", [{"engagement": {"id": 1}}])
    _run(ingest.ingest_engagements(spark, land, table, cp))
    _write(land, "crm/engagements/20240101/000001.json", [{"engagement": {"id": 2}}])
    old = time.time() - 400 * 86400
    os.utime(f"{land}/crm/engagements/20240101/000001.json", (old, old))
    _run(ingest.ingest_engagements(spark, land, table, cp))
    assert spark.read.parquet(table).count() == 2


def test_engagement_ingest_loads_each_file_once(spark, workdir):
    land, table, cp = f"{workdir}/land", f"{workdir}/raw", f"{workdir}/cp"
    # made-up engagement records
    _write(land, "crm/engagements/20240101/000001.json", [{"engagement": {"id": 1}}, {"engagement": {"id": 1}}])
    _run(ingest.ingest_engagements(spark, land, table, cp))
    _write(land, "crm/engagements/20231231/000001.json", [{"engagement": {"id": 2}, "metadata": "7"}])  # text, not a number
    with open(os.path.join(land, "crm/engagements/20231231/000002.json.part"), "w") as fh:
        fh.write('{"engagement": {"id": 3')
    _run(ingest.ingest_engagements(spark, land, table, cp))
    _run(ingest.ingest_engagements(spark, land, table, cp))
    rows = sorted((r.engagement, r.filename) for r in spark.read.parquet(table).collect())
    assert rows == [('{"id":1}', "crm/engagements/20240101/000001.json"),
                    ('{"id":1}', "crm/engagements/20240101/000001.json"),
                    ('{"id":2}', "crm/engagements/20231231/000001.json")]
    assert {r.metadata for r in spark.read.parquet(table).collect()} == {None, '"7"'}


def test_hourly_counts_count_late_records_once(spark, workdir):
    land, table, cp = f"{workdir}/land", f"{workdir}/hourly", f"{workdir}/cp"
    hour = 1704067200000
    # made-up engagements for two owners
    _write(land, "crm/engagements/a/1.json", [{"engagement": {"id": 1, "ownerId": 5, "timestamp": hour + 10}},
                                              {"engagement": {"id": 2, "ownerId": 5, "timestamp": hour + 20}}])
    _run(ingest.hourly_owner_activity(spark, land, table, cp))
    _write(land, "crm/engagements/b/2.json", [{"engagement": {"id": 1, "ownerId": 5, "timestamp": hour + 30}},
                                              {"engagement": {"id": 3, "ownerId": 5, "timestamp": hour - 3600000}}])
    _run(ingest.hourly_owner_activity(spark, land, table, cp))
    got = sorted((r.ownerId, str(r.window_start), r.n_engagements) for r in read_table(spark, table).collect())
    assert got == [(5, "2023-12-31 23:00:00", 1), (5, "2024-01-01 00:00:00", 2)]


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_upsert_is_idempotent_and_keeps_one_version_for_readers(spark, workdir):
    table = f"{workdir}/t"
    store = table_store(spark, table)
    upsert(store, table, spark.createDataFrame([(str(i), 1) for i in range(50)], "k string, v long"), _largest)
    change = spark.createDataFrame([("3", 9), ("new", 1)], "k string, v long")
    for _ in range(3):
        upsert(store, table, change, _largest)
    got = {r.k: r.v for r in read_table(spark, table).collect()}
    assert len(got) == 51 and got["3"] == 9 and got["new"] == 1
    assert len(store.superseded("t")) == 1
    upsert(table_store(spark, table), table, change, _largest)  # another run deletes nothing of this one
    assert len(store.superseded("t")) == 2


def test_upsert_stopped_on_the_way_changes_nothing(spark, workdir):
    table = f"{workdir}/t"
    store = table_store(spark, table)
    upsert(store, table, spark.createDataFrame([(str(i), 1) for i in range(40)], "k string, v long"), _largest)
    change = spark.createDataFrame([("7", 5), ("new", 1)], "k string, v long")
    fails = lambda rows: _largest(rows).withColumn("v", F.when(F.col("k") == "new", F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        upsert(store, table, change, fails)
    assert {r.k: r.v for r in read_table(spark, table).collect()} == {str(i): 1 for i in range(40)}
    upsert(store, table, change, _largest)
    got = {r.k: r.v for r in read_table(spark, table).collect()}
    assert len(got) == 41 and got["7"] == 5 and got["new"] == 1


def test_streams_list_files_in_few_tasks(spark, workdir):
    _write(workdir, "crm/deals/20240101/000001.json", [{"id": "1"}])  # made-up record
    before = spark.conf.get(LISTING_TASKS)
    session = ingest.object_stream(spark, workdir, entities=["deals"]).sparkSession
    assert int(session.conf.get(LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get(LISTING_TASKS) == before
