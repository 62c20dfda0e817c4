"""Column functions: ISO instants, path facts, lenient JSON values and amounts."""

from __future__ import annotations

import datetime as dt

from crmflow.functions import lenient, properties as P
from crmflow.functions.paths import partition_date, partition_time
from crmflow.functions.timestamps import iso_to_utc_ntz, millis_to_utc_ntz


def test_iso_instants_become_utc_wall_clock_in_any_session_zone(spark):
    rows = [("2024-11-03T06:30:00Z",), ("2024-01-02T03:04:05+02:00",), ("2024-03-20T03:28:48.826Z",),
            ("2024-02-30T00:00:00Z",), ("2024",), ("",), (None,), ("2024-01-01T00:00:00",)]
    df = spark.createDataFrame(rows, "s string").select(iso_to_utc_ntz("s").alias("t"))
    got = [r.t for r in df.collect()]
    assert got == [dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 1, 2, 1, 4, 5),
                   dt.datetime(2024, 3, 20, 3, 28, 48, 826000), None, None, None, None, None]


def test_epoch_millis_to_utc(spark):
    df = spark.createDataFrame([(1704067200000,), (None,)], "m long").select(millis_to_utc_ntz("m").alias("t"))
    assert [r.t for r in df.collect()] == [dt.datetime(2024, 1, 1), None]




def test_partition_date_and_time(spark):
    paths = ["crm/deals/20240101/010203.json", "crm/deals/top.json", "crm/deals/99999999/1234567.json",
             "crm/deals/20241002/000748_retry.json", "crm/deals/manual import+fix/20240101/000037.json",
             "crm/deals/backfill-000-20240903.json"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r.d, r.t) for r in df.select(partition_date("p").alias("d"), partition_time("p").alias("t")).collect()]
    assert got == [("20240101", "010203"), ("", ""), ("99999999", ""), ("20241002", ""),
                   ("20240101", "000037"), ("", "")]


def test_lenient_bigint(spark):
    # made-up engagement fragments covering each lenient rule
    docs = ['{"v":7}', '{"v":"7"}', '{"v":1.7}', '{"v":-2.5}', '{"v":"x"}', '{"v":9007199254740993}',
            '{"v":12345678901234567890}', '{}', '{"v":true}', '{"v":[1]}', '{"v":null}', 'not json', None]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = [r.v for r in df.select(lenient.as_bigint(lenient.field(lenient.parse("j"), "v")).alias("v")).collect()]
    assert got == [7, 7, 2, -3, None, 9007199254740993, None, None, None, None, None, None, None]


def test_lenient_boolean_and_text(spark):
    docs = ['{"b":true,"s":"x"}', '{"b":"true","s":12}', '{"b":null,"s":null}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    v = lenient.parse("j")
    got = [tuple(r) for r in df.select(lenient.as_boolean(lenient.field(v, "b")),
                                       lenient.as_string(lenient.field(v, "s"))).collect()]
    assert got == [(True, "x"), (None, "12"), (None, None)]


def test_json_text_fields_keep_values(spark):
    docs = ['{"a":[1, 2]}', '{"a":[]}', '{"a":null}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = [r.a for r in df.select(lenient.as_json_text(lenient.field(lenient.parse("j"), "a")).alias("a")).collect()]
    assert got == ["[1,2]", "[]", None, None]


def test_amounts(spark):
    docs = ['{"amount":"1200.5"}', '{"amount":" 7 "}', '{"amount":""}', '{"amount":"TBD"}', '{"amount":42}',
            '{"amount":3.25}', '{"amount":"-1"}', '{"amount":"1e3"}', '{}', None]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = [r.a for r in df.select(P.amount(lenient.parse("j")).alias("a")).collect()]
    assert got == [1200.5, 7.0, None, None, 42.0, 3.25, -1.0, None, None, None]


def test_domains(spark):
    df = spark.createDataFrame([(" Ana@Mail.EXAMPLE ", " WWW.Mail.example "), ("nobody", ""), ("x@", None)],
                               "e string, d string")
    got = [tuple(r) for r in df.select(P.email_domain("e"), P.web_domain("d")).collect()]
    assert got == [("mail.example", "mail.example"), (None, None), (None, None)]


def test_declared_fields_follow_the_lenient_rules(spark):
    # made-up engagement objects covering each rule of the declared typing
    docs = ['{"v":7,"b":true,"s":"x"}', '{"v":"7","b":"true","s":12}', '{"v":1.7,"b":false,"s":null}',
            '{"v":-2.5}', '{"v":"x"}', '{"v":9007199254740993}', '{"v":12345678901234567890}', '{"v":true}',
            '{"v":[1]}', '{"v":null}', 'not json', None, '[1,2]']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    st = lenient.declared_struct("j", [("v", "bigint"), ("b", "boolean"), ("s", "string")])
    got = [tuple(r) for r in df.select(st.alias("x")).select(
        lenient.declared_value("x", "v", "bigint"), lenient.declared_value("x", "b", "boolean"),
        lenient.declared_value("x", "s", "string")).collect()]
    assert [g[0] for g in got] == [7, 7, 2, -3, None, 9007199254740993, None, None, None, None, None, None, None]
    assert [g[1] for g in got[:3]] == [True, None, False]
    assert [g[2] for g in got[:3]] == ["x", "12", None]
