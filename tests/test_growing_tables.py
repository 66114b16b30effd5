"""Deliveries added to the visits table, and member records merged."""

import datetime as dt
import os

from clubhouse.operators import merging, quality
from clubhouse.sources import visit_table
from clubhouse.tables import SCHEMAS, Tables
from helpers import data_dir

THEN = dt.datetime(2026, 8, 1)


def visit(number, month, recorded=THEN):
    return number, 1, dt.date(2026, month, 3), "08:00:00", None, None, "Checked In", recorded


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_repeated_delivery_adds_nothing(spark, tmp_path):
    path, day = str(tmp_path / "visits"), dt.date(2026, 8, 7)

    def rows(*visits):
        return spark.createDataFrame(visits, SCHEMAS["attendance"])

    visit_table.create_visits(rows(visit(1, 6), visit(2, 7)), path)
    before = files(path)
    new = rows(visit(2, 7), visit(3, 7), visit(4, 8))
    visit_table.add_visits(new, path, day)
    after = files(path)
    assert before.items() <= after.items()
    visit_table.add_visits(new, path, day)
    visit_table.add_visits(new.limit(0), path, day)
    assert files(path) == after
    assert sorted(r.attendance_id for r in visit_table.read_visits(spark, path).collect()) == [1, 2, 3, 4]
    assert {tuple(r) for r in visit_table.deliveries(spark, path).collect()} == {(day, "2026-07", 1, 2), (day, "2026-08", 1, 1)}


def test_the_history_is_not_shuffled_for_a_delivery(spark, tmp_path, capsys):
    path = str(tmp_path / "visits")
    visit_table.create_visits(spark.createDataFrame([visit(n, 6) for n in (1, 5, 9)], SCHEMAS["attendance"]), path)
    repeated = visit_table.repeated_ids(spark.createDataFrame([visit(n, 7) for n in (0, 5, 10)], SCHEMAS["attendance"]), path)
    assert [r.attendance_id for r in repeated.collect()] == [5]
    capsys.readouterr()
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent whole
    try:
        visit_table.repeated_ids(spark.createDataFrame([visit(5, 7)], SCHEMAS["attendance"]), path).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_no_delivery_after_the_latest_visit(spark, tmp_path):
    t = Tables.of(spark, attendance=spark.createDataFrame([visit(1, 6), visit(2, 7)], SCHEMAS["attendance"]))
    assert visit_table.load_new_visits(t, str(tmp_path / "visits"), dt.date(2026, 8, 2)).isEmpty()
    assert visit_table.read_visits(spark, str(tmp_path / "visits")).count() == 2


def test_deliveries_give_the_whole_table(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    visit_table.load_new_visits(t, str(tmp_path / "visits"))
    loaded = visit_table.read_visits(spark, str(tmp_path / "visits"))
    assert loaded.count() == t.attendance.count() and loaded.exceptAll(t.attendance).isEmpty()


def test_merged_records_move_their_rows(spark):
    def member(number, phone, email):
        return number, f"M{number}", phone, email, None, None, None, THEN.date(), "Active", THEN

    t = Tables.of(spark, members=spark.createDataFrame([member(1, "010", "a@x"), member(2, "+010", None), member(3, "5", "A@x "), member(4, "6", None)], SCHEMAS["members"]),
                  attendance=spark.createDataFrame([(7, m, THEN.date(), "08:00:00", None, None, "Checked In", THEN) if m == 2 else (8, m, THEN.date(), "09:00:00", None, None, "Checked In", THEN)
                                                    for m in (2, 4)], SCHEMAS["attendance"]),
                  accounts=spark.createDataFrame([(1, "a", "Member", 3, None, None, THEN), (2, "b", "Trainer", 3, None, None, THEN)], SCHEMAS["accounts"]))
    result = merging.merge_member_records(t)
    assert {tuple(r) for r in result.verdicts.collect()} == {
        ("members", 2, "removed", 2, 1), ("members", 3, "removed", 3, 1), ("attendance", 7, "moved", 2, 1), ("accounts", 1, "moved", 3, 1)}
    after = result.apply_to(t)
    assert {r.member_id for r in after.members.collect()} == {1, 4}
    assert {(r.attendance_id, r.member_id) for r in after.attendance.collect()} == {(7, 1), (8, 4)}
    assert {(r.user_id, r.reference_id) for r in after.accounts.collect()} == {(1, 1), (2, 3)}
    assert quality.resolve_member_identities(after).isEmpty()
    assert merging.merge_member_records(after).verdicts.isEmpty()
