"""Sources: typed load, snapshots, JSON export and request parsing."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Row
from clubhouse.sources import requests as rq
from clubhouse.sources import tables_io as io
from clubhouse.tables import DOMAIN_TABLES, Tables
from helpers import data_dir, rows_of


def test_parse_edge_values(spark):
    # Made-up request bodies, some deliberately broken.
    bodies = [
        ("check_in", '{"member_id": 12}', None, 12),
        ("check_in", '{"member_id": "12"}', None, 12),
        ("check_in", '{"member_id": 12.0}', "bad_value:member_id", None),
        ("check_in", '{"member_id": "x1"}', "bad_value:member_id", None),
        ("check_in", '{"member_id": null}', "missing:member_id", None),
        ("check_in", '{"member_id": 1', "malformed", None),
        ("check_in", "[1, 2]", "malformed", None),
        ("teleport", '{"member_id": 1}', "unknown_kind", 1),
        ("check_out", '{}', "missing:key", None),
        ("check_out", '{"attendance_id": "5"}', None, None),
        ("create_plan", '{"name": "A", "duration_months": 3, "price": "12.5"}', None, None),
        ("create_plan", '{"name": "A", "duration_months": 3, "price": "cheap"}', "bad_value:price", None),
        ("create_plan", '{"name": "  ", "duration_months": 3, "price": 1}', "missing:name", None),
        ("register", '{"full_name": "A", "phone": "1", "plan_id": "2", "trainer_id": true}',
         "bad_value:trainer_id", None),
    ]
    df = spark.createDataFrame([Row(seq=i, kind=k, received_at=dt.datetime(2026, 8, 1), body=b)
                                for i, (k, b, _, _) in enumerate(bodies)])
    got = {r.seq: (r.reason, r.member_id, r.valid) for r in rq.parse_change_requests(df).collect()}
    for i, (_, _, reason, member) in enumerate(bodies):
        assert got[i] == (reason, member, reason is None), (i, bodies[i], got[i])


def test_typed_load_and_rejects(spark, tmp_path):
    # Made-up birth dates in several layouts.
    members = spark.createDataFrame([
        Row(member_id=1, date_of_birth="1990-02-28"), Row(member_id=2, date_of_birth=" 1990-02-27\t"),
        Row(member_id=3, date_of_birth="1990-02-30"), Row(member_id=4, date_of_birth="15/03/1992"),
        Row(member_id=5, date_of_birth=""), Row(member_id=6, date_of_birth=None),
        Row(member_id=7, date_of_birth="soon"),
    ])
    t = Tables.of(spark, members=members)
    rejects = io.load_tables(t, str(tmp_path / "typed"))
    assert sorted((r.row_key, r.raw_value) for r in rejects.collect()) == [
        (3, "1990-02-30"), (4, "15/03/1992"), (5, ""), (7, "soon")]
    typed = spark.read.parquet(str(tmp_path / "typed" / "members"))
    assert typed.schema["date_of_birth"].dataType.typeName() == "date"
    got = {r.member_id: r.date_of_birth for r in typed.collect()}
    assert got[1] == dt.date(1990, 2, 28) and got[2] == dt.date(1990, 2, 27) and got[3] is None
    assert typed.count() == 7


def test_snapshot_round_trip(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    out = str(tmp_path / "snap")
    counts = {r.table_name: r.row_count for r in io.write_snapshot(t, out).collect()}
    back = io.read_snapshot(spark, out)
    for name in DOMAIN_TABLES:
        a, b = t.get(name), back.get(name)
        assert counts[name] == a.count()
        assert b.schema == a.schema, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert any(p.startswith("check_in_month=") for p in os.listdir(os.path.join(out, "attendance")))


def test_json_export_round_trip(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    lines = io.export_json(t, str(tmp_path / "json"))
    members = t.members
    assert lines.count() == members.count()
    parsed = spark.read.schema(members.schema).json(lines.select("json").rdd.map(lambda r: r.json))
    assert parsed.exceptAll(members).count() == 0 and members.exceptAll(parsed).count() == 0
    one = json.loads(lines.filter("member_id = 1").first().json)
    assert set(one) == set(members.columns)
