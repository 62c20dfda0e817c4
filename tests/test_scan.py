"""Scanning landed JSON trees: recursion, skipping, failures, drift, layouts, lineage."""

from __future__ import annotations

import json
import os

import pytest
from crmflow.session import LISTING_TASKS
from crmflow.sources.json_tree import LandingReadError, scan_json, scan_mixed_layouts, scan_shallow
from crmflow.sources.landing import preview_file, scan_entity, scan_objects


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _record(i, **props):
    # made-up CRM record
    return json.dumps({"id": str(i), "properties": props, "createdAt": "2024-01-01T00:00:00Z",
                       "updatedAt": "2024-01-02T00:00:00Z", "archived": False}, ensure_ascii=False)


def test_reads_json_files_at_any_depth_and_skips_other_objects(spark, workdir):
    _write(workdir, "crm/deals/top.json", _record(1) + "\n")
    _write(workdir, "crm/deals/20240101/000001.json", _record(2) + "\n")
    _write(workdir, "crm/deals/a/20240102/000002.json", _record(3) + "\n")
    _write(workdir, "crm/deals/20240101/notes.txt", "not json")
    _write(workdir, "crm/deals/20240101/000003.json.part", '{"id":"4"')
    df = scan_objects(spark, workdir, "deals")
    assert sorted(r.id for r in df.collect()) == ["1", "2", "3"]
    assert sorted(r.filename for r in df.collect()) == [
        "crm/deals/20240101/000001.json", "crm/deals/a/20240102/000002.json", "crm/deals/top.json"]


def test_no_matching_file_is_an_error(spark, workdir):
    _write(workdir, "crm/deals/readme.txt", "x")
    with pytest.raises(LandingReadError):
        scan_objects(spark, workdir, "deals").collect()


def test_malformed_record_fails_the_read(spark, workdir):
    _write(workdir, "crm/deals/x.json", _record(1) + "\n{\"id\": \"2\", broken\n")
    with pytest.raises(Exception):
        scan_objects(spark, workdir, "deals").collect()


def test_schema_drift_widens_and_fills_absent_keys(spark, workdir):
    _write(workdir, "crm/companies/20240101/000001.json", _record(1, a=1) + "\n")
    _write(workdir, "crm/companies/20240102/000001.json", _record(2, a="x", b=True) + "\n")
    df = scan_objects(spark, workdir, "companies")
    props = df.schema["properties"].dataType
    assert props["a"].dataType.simpleString() == "string"
    assert props["b"].dataType.simpleString() == "boolean"
    rows = {r.id: r.properties for r in df.collect()}
    assert rows["1"].b is None and rows["1"].a == "1" and rows["2"].a == "x"


def test_layouts_give_the_same_rows(spark, workdir):
    recs = [_record(i, amount=i * 1.5, stage="x") for i in range(4)]
    _write(workdir, "crm/deals/d1/lines.json", "\n".join(recs[:2]) + "\n")
    _write(workdir, "crm/deals/d2/array.json", "[" + ",".join(recs[2:3]) + "]\n")
    pretty = json.dumps([json.loads(recs[3])], indent=2)
    _write(workdir, "crm/deals/d3/pretty.json", pretty + "\n")
    _write(workdir, "crm/deals/d4/doc.json", json.dumps(json.loads(recs[0]), indent=2) + "\n")
    df = scan_objects(spark, workdir, "deals", layout="auto")
    got = sorted((r.id, r.properties.amount) for r in df.collect())
    assert got == [("0", 0.0), ("0", 0.0), ("1", 1.5), ("2", 3.0), ("3", 4.5)]


def test_concatenated_indented_objects_are_rejected(spark, workdir):
    one = json.dumps(json.loads(_record(1)), indent=2)
    _write(workdir, "crm/deals/bad.json", one + "\n" + one + "\n")
    with pytest.raises(LandingReadError):
        scan_mixed_layouts(spark, f"{workdir}/crm/deals", root=workdir)


def test_shallow_read_keeps_json_text(spark, workdir):
    # made-up engagement records with differently shaped metadata
    _write(workdir, "crm/engagements/x.json",
           '{"engagement":{"id":1},"metadata":{"a":[1, 2]},"extra":1}\n{"engagement":{"id":2},"metadata":null}\n'
           '{"engagement":{"id":3},"metadata":"{x}"}\n{"engagement":{"id":4},"metadata":"7"}\n')
    df = scan_shallow(spark, f"{workdir}/crm/engagements", ["engagement", "metadata"], root=workdir)
    got = sorted((r.engagement, r.metadata) for r in df.collect())
    # one spelling for equal values, and text keeps its quotes
    assert got == [('{"id":1}', '{"a":[1,2]}'), ('{"id":2}', None), ('{"id":3}', '"{x}"'), ('{"id":4}', '"7"')]


def test_paths_with_space_and_plus_are_kept_literally(spark, workdir):
    _write(workdir, "crm/deals/manual import+fix/20240101/000037.json", _record(1) + "\n")
    df = scan_objects(spark, workdir, "deals")
    assert [r.filename for r in df.collect()] == ["crm/deals/manual import+fix/20240101/000037.json"]


def test_dated_scan_lists_only_that_folder(spark, workdir):
    _write(workdir, "crm/deals/20240101/000001.json", _record(1) + "\n")
    _write(workdir, "crm/deals/20240102/000002.json", _record(2) + "\n")
    _write(workdir, "crm/deals/x/20240101/000003.json", _record(3) + "\n")
    df = scan_entity(spark, workdir, "deals", "20240101")
    assert all("/20240102/" not in f and "/x/" not in f for f in df.inputFiles())
    got = [(r.id, r.partition_date, r.partition_time, r.source_table) for r in df.collect()]
    assert got == [("1", "20240101", "000001", "deals")]
    with pytest.raises(Exception):
        scan_entity(spark, workdir, "deals", "20991231").collect()


def test_envelope_times_and_extra_keys(spark, workdir):
    rec = {"id": "1", "properties": {}, "createdAt": "2024-01-02T03:04:05+02:00",
           "updatedAt": "2024-11-03T06:30:00Z", "archived": True, "extra": 5}
    _write(workdir, "crm/users/x.json", json.dumps(rec) + "\n")
    df = scan_objects(spark, workdir, "users")
    assert df.columns == ["id", "properties", "createdAt", "updatedAt", "archived", "filename"]
    r = df.first()
    assert (str(r.createdAt), str(r.updatedAt), r.archived) == ("2024-01-02 01:04:05", "2024-11-03 06:30:00", True)


def test_preview_shows_at_most_five_records_of_one_file(spark, workdir):
    _write(workdir, "crm/deals/a.json", "\n".join(_record(i) for i in range(7)) + "\n")
    _write(workdir, "crm/deals/b.json", _record(99) + "\n")
    df = preview_file(spark, workdir, "crm/deals/a.json")
    rows = df.collect()
    assert len(rows) == 5 and all(r.id != "99" for r in rows)


def test_document_layout_and_key_discovery(spark, workdir):
    # made-up engagement documents, one per file, indented
    _write(workdir, "crm/engagements/a.json", json.dumps({"engagement": {"id": 1}, "metadata": {"x": [1]}}, indent=2))
    _write(workdir, "crm/engagements/b.json", json.dumps({"engagement": {"id": 2}, "extra": True}, indent=2))
    df = scan_json(spark, f"{workdir}/crm/engagements", layout="document", root=workdir)
    assert sorted(r.engagement.id for r in df.collect()) == [1, 2]
    _write(workdir, "crm/lines/x.json", '{"a":{"k":1},"b":2}\n{"c":[1, 2]}\n')
    shallow = scan_shallow(spark, f"{workdir}/crm/lines", root=workdir)
    assert shallow.columns == ["a", "b", "c", "filename"]
    assert sorted(((r.a, r.b, r.c) for r in shallow.collect()), key=str) == sorted(
        [('{"k":1}', "2", None), (None, None, "[1,2]")], key=str)


def test_ordered_preview_is_repeatable(spark, workdir):
    _write(workdir, "crm/deals/a.json", "\n".join(_record(i) for i in (9, 3, 7, 1, 5, 8, 2)) + "\n")
    df = preview_file(spark, workdir, "crm/deals/a.json", n=3, order_by=["id"])
    assert [r.id for r in df.collect()] == ["1", "2", "3"]


def test_scans_list_files_in_few_tasks(spark, workdir):
    _write(workdir, "crm/deals/20240101/000001.json", _record(1) + "\n")
    session = scan_objects(spark, workdir, "deals").sparkSession
    assert int(session.conf.get(LISTING_TASKS)) <= 4 * spark.sparkContext.defaultParallelism
