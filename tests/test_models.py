"""Raw and bronze models, the table store and refresh jobs on small made-up landing areas."""

from __future__ import annotations

import json
import os

import pytest
from crmflow.plans import models, refresh
from crmflow.session import case_sensitive
from crmflow.warehouse import MissingTableError, TableStore


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n")


def _rec(i, props, archived=False, updated="2024-01-02T00:00:00Z"):
    # made-up CRM record
    return {"id": i, "properties": props, "createdAt": "2024-01-01T00:00:00Z", "updatedAt": updated,
            "archived": archived}


def _landing(root):
    _write(root, "crm/contacts/20240101/000001.json", [
        _rec("1", {"email": "a@x.example", "ID": "legacy", "Ab": 1, "ab": 2, "a.b": "dot", "nested": {"k": 1}}),
        _rec("2", None),
        _rec("3", {}),
    ])
    _write(root, "crm/contacts/20240102/000001.json", [_rec("1", {"email": "a@x.example"}, archived=True)])
    _write(root, "crm/engagements/20240101/000001.json", [
        {"engagement": {"id": "7", "ownerId": 1.7, "active": "true", "type": "CALL", "gdprDeleted": True,
                        "queueMembershipIds": []},
         "associations": {"contactIds": [1]}, "attachments": [], "scheduledTasks": [],
         "metadata": {"title": "Intro", "guestEmails": ["g@x.example"], "meetingOutcome": "X"}},
        {"engagement": None, "metadata": None},
    ])
    for e in ("companies", "deals", "users", "communications"):
        _write(root, f"crm/{e}/20240101/000001.json", [_rec("9", {"name": "n"})])


def test_bronze_flattens_one_level_and_keeps_rows(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    raw = models.build_raw(spark, workdir, "contacts", store)
    bronze = models.build_bronze(store, "contacts")
    assert raw.n_rows == bronze.n_rows == 4
    df = store.read("bronze_contacts")
    assert df.columns[0] == "id" and df.columns[-4:] == ["createdAt", "updatedAt", "archived", "filename"]
    assert {"ID_1", "Ab", "ab_1", "a.b", "email", "nested"} <= set(df.columns)
    rows = {(r["id"], r["archived"]): r for r in df.collect()}
    first = rows[("1", False)]
    assert first["ID_1"] == "legacy" and first["a.b"] == "dot" and first["nested"]["k"] == 1
    assert rows[("2", False)]["email"] is None and rows[("3", False)]["email"] is None
    assert rows[("1", True)]["email"] == "a@x.example"


def test_bronze_engagements_types_leniently(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    models.build_raw(spark, workdir, "engagements", store)
    models.build_bronze(store, "engagements")
    df = store.read("bronze_engagements")
    assert len(df.columns) == 33 and df.columns[-1] == "filename"
    rows = sorted(df.collect(), key=lambda r: (r["id"] is None, r["id"]))
    assert (rows[0]["id"], rows[0]["ownerId"], rows[0]["active"], rows[0]["title"]) == (7, 2, None, "Intro")
    assert rows[0]["queueMembershipIds"] == "[]" and rows[0]["guestEmails"] == '["g@x.example"]'
    assert "gdprDeleted" not in df.columns and "meetingOutcome" not in df.columns
    assert rows[1]["id"] is None and rows[1]["title"] is None


def test_refresh_is_repeatable_and_reports_every_table(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    first = sorted(tuple(r) for r in refresh.refresh_layers(spark, workdir, store).collect())
    second = sorted(tuple(r) for r in refresh.refresh_layers(spark, workdir, store).collect())
    assert first == second and len(first) == 12
    counts = {name: n for name, n, _ in first}
    assert counts["raw_contacts"] == counts["bronze_contacts"] == 4
    assert counts["raw_engagements"] == counts["bronze_engagements"] == 2


def test_failed_build_keeps_the_old_table(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    models.build_raw(spark, workdir, "deals", store)
    before = store.read("raw_deals").count()
    _write(workdir, "crm/deals/20240103/000001.json", [_rec("10", {"name": "m"})])
    with open(os.path.join(workdir, "crm/deals/20240103/000002.json"), "w") as fh:
        fh.write('{"id": "broken"\n')
    with pytest.raises(Exception):
        models.build_raw(spark, workdir, "deals", store)
    assert store.read("raw_deals").count() == before


def test_one_failing_entity_keeps_all_tables(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    tables = [r.table_name for r in refresh.refresh_layers(spark, workdir, store).collect()]
    before = {t: store.current_path(t) for t in tables}
    _write(workdir, "crm/deals/20240103/000001.json", [_rec("10", {"name": "m"})])
    with open(os.path.join(workdir, "crm/deals/20240103/000001.json")) as fh:
        good = fh.read()
    os.makedirs(os.path.join(workdir, "crm/users/20240103"), exist_ok=True)
    with open(os.path.join(workdir, "crm/users/20240103/000002.json"), "w") as fh:
        fh.write('{"id": "broken"\n')  # made-up record that was cut off
    with pytest.raises(refresh.RefreshError, match="users"):
        refresh.refresh_layers(spark, workdir, store)
    assert len(before) == 12 and {t: store.current_path(t) for t in tables} == before
    with open(os.path.join(workdir, "crm/users/20240103/000002.json"), "w") as fh:
        fh.write(good)
    refresh.refresh_layers(spark, workdir, store)
    assert all(store.current_path(t) != before[t] for t in tables)


def test_bronze_changes_only_when_raw_does(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    refresh.refresh(spark, workdir, store, entities=["deals"], layers=("raw",))
    _write(workdir, "crm/deals/20240104/000001.json", [_rec("11", {"name": "late"})])
    report = {r.table_name: r.n_rows for r in refresh.refresh_bronze_from_raw(spark, store, ["deals"]).collect()}
    assert report == {"bronze_deals": 1}


def test_entity_chain_leaves_other_tables_and_rejects_unknown(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    refresh.refresh_layers(spark, workdir, store)
    users_path = store.current_path("raw_users")
    rows = [tuple(r) for r in refresh.refresh_entity_chain(spark, workdir, store, "deals").collect()]
    assert [r[0] for r in rows] == ["raw_deals", "bronze_deals"]
    assert store.current_path("raw_users") == users_path
    with pytest.raises(ValueError):
        refresh.refresh_entity_chain(spark, workdir, store, "tickets")


def test_missing_raw_table_is_named(spark, workdir):
    store = TableStore(spark, f"{workdir}/wh")
    with pytest.raises(MissingTableError, match="raw_users"):
        refresh.refresh_bronze_from_raw(spark, store, ["users"])


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_load_plans_have_no_shuffle_or_python(spark, workdir):
    _landing(workdir)
    store = TableStore(spark, f"{workdir}/wh")
    for entity in ("contacts", "engagements"):
        raw = models.raw_frame(spark, workdir, entity)
        models.build_raw(spark, workdir, entity, store)
        raw_stored = TableStore(case_sensitive(spark), store.location).read(f"raw_{entity}")
        bronze = models.bronze_frame(raw_stored, entity)
        for df in (raw, bronze):
            plan = _plan(df)
            assert "Exchange" not in plan
            assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_new_version_replaces_rows_and_schema(spark, workdir):
    store = TableStore(spark, f"{workdir}/wh")
    store.write("t", spark.createDataFrame([(1,)], "a int"))
    store.write("t", spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string"))
    df = store.read("t")
    assert df.columns == ["a", "b"] and df.count() == 2


def test_declared_property_schema_skips_inference(spark, workdir):
    from pyspark.sql.types import StringType, StructField, StructType
    _landing(workdir)
    df = models.raw_frame(spark, workdir, "contacts",
                          properties_schema=StructType([StructField("email", StringType(), True)]))
    assert [f.name for f in df.schema["properties"].dataType.fields] == ["email"]
    assert sorted(r.properties.email or "" for r in df.collect() if r.properties is not None) == [
        "", "a@x.example", "a@x.example"]


def test_entity_without_any_property_key_still_loads(spark, workdir):
    _write(workdir, "crm/users/x/a.json", [_rec("1", {}), _rec("2", None)])
    store = TableStore(spark, f"{workdir}/wh")
    assert models.build_raw(spark, workdir, "users", store).n_rows == 2
    assert models.build_bronze(store, "users").n_rows == 2
    assert store.read("bronze_users").columns == ["id", "createdAt", "updatedAt", "archived", "filename"]
