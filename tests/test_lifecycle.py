"""Lifecycle jobs: sweep properties, backfill resume, ids, roster, deletes, spells."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clubhouse.operators import lifecycle as L
from clubhouse.tables import Tables
from helpers import data_dir


def test_sweep_is_idempotent_and_counts_add_up(spark):
    t = Tables(spark, data_dir("sf0.001"))
    res = L.expiry_sweep(t, dt.date(2026, 8, 20))
    again = L.expiry_sweep(res.apply_to(t), dt.date(2026, 8, 20))
    assert again.verdicts.count() == 0
    created = res.verdicts.filter("alert_created").count()
    assert res.tables["alerts"].count() == t.alerts.count() + created
    ids = [r.alert_id for r in res.tables["alerts"].collect()]
    assert len(ids) == len(set(ids))


def test_backfill_resumes_without_repeating(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    work = str(tmp_path / "bf")
    first = L.sweep_backfill(t, work, dt.date(2026, 8, 1), dt.date(2026, 8, 5)).count()
    full = L.sweep_backfill(t, work, dt.date(2026, 8, 1), dt.date(2026, 8, 13))
    assert full.filter(F.col("as_of") <= dt.date(2026, 8, 5)).count() == first
    keys = full.select("as_of", "subscription_id").distinct().count()
    assert keys == full.count()


def test_backfill_goes_on_after_a_stop_within_a_day(spark, tmp_path, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    days = dt.date(2026, 8, 1), dt.date(2026, 8, 3)
    want = L.sweep_backfill(t, str(tmp_path / "whole"), *days)
    commit, begun = L.commit, []

    def stopping(result, folder):
        begun.append(folder)
        if len(begun) < 2:
            return commit(result, folder)
        result.verdicts.limit(1).write.parquet(f"{folder}/verdicts")
        raise RuntimeError("stopped")

    monkeypatch.setattr(L, "commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        L.sweep_backfill(t, str(tmp_path / "stopped"), *days, days_at_once=1)
    monkeypatch.undo()
    got = L.sweep_backfill(t, str(tmp_path / "stopped"), *days, days_at_once=1)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    whole, resumed = (L.backfilled_tables(t, str(tmp_path / name)) for name in ("whole", "stopped"))
    for name in ("subscriptions", "members", "alerts"):
        assert sorted(map(str, resumed.get(name).collect())) == sorted(map(str, whole.get(name).collect()))


def test_backfill_equals_daily_sweeps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "LAYERS", 2)
    t = now = Tables(spark, data_dir("sf0.001"))
    want = []
    for day in range(1, 7):
        result = L.expiry_sweep(now, dt.date(2026, 8, day))
        L.commit(result, str(tmp_path / f"day{day}"))
        now = L.committed(result, str(tmp_path / f"day{day}")).apply_to(now)
        want += [(dt.date(2026, 8, day), *r) for r in result.verdicts.collect()]
    for days_at_once in (2, 31):
        work = str(tmp_path / f"by{days_at_once}")
        got = L.sweep_backfill(t, work, dt.date(2026, 8, 1), dt.date(2026, 8, 6), days_at_once)
        assert sorted(map(tuple, got.collect())) == sorted(want)
        after = L.backfilled_tables(t, work)
        for name in ("subscriptions", "members", "alerts"):
            assert sorted(map(str, after.get(name).collect())) == sorted(map(str, now.get(name).collect()))


def test_assign_ids_ignore_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    reqs = t.change_requests.select("seq")
    a = {r.seq: r.new_id for r in L.assign_ids(reqs.repartition(7), ["seq"], 100).collect()}
    b = {r.seq: r.new_id for r in L.assign_ids(reqs.coalesce(1), ["seq"], 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 101 + len(a)))
    assert [a[s] for s in sorted(a)] == sorted(a.values())


def test_roster_skips_taken_and_blank_emails(spark):
    # Made-up people for the test.
    trainers = spark.createDataFrame([Row(trainer_id=2, email="x@y"), Row(trainer_id=1, email="admin@frontdesk.example")])
    members = spark.createDataFrame([Row(member_id=5, email="x@y"), Row(member_id=3, email=" "),
                                     Row(member_id=4, email="X@y"), Row(member_id=6, email=None)])
    got = [tuple(r) for r in L.provision_accounts(Tables.of(spark, trainers=trainers, members=members))
           .orderBy("user_id").collect()]
    assert got == [(1, "admin@frontdesk.example", "Admin", None), (2, "x@y", "Trainer", 2), (3, "X@y", "Member", 4)]


def test_delete_actions(spark):
    plans = spark.createDataFrame([Row(plan_id=1), Row(plan_id=2)])
    trainers = spark.createDataFrame([Row(trainer_id=7), Row(trainer_id=8)])
    members = spark.createDataFrame([Row(member_id=1), Row(member_id=2)])
    subs = spark.createDataFrame([Row(subscription_id=10, member_id=1, plan_id=1, trainer_id=7),
                                  Row(subscription_id=11, member_id=2, plan_id=2, trainer_id=7),
                                  Row(subscription_id=12, member_id=2, plan_id=2, trainer_id=8)])
    alerts = spark.createDataFrame([Row(alert_id=100, member_id=2, subscription_id=10),
                                    Row(alert_id=101, member_id=2, subscription_id=12)])
    att = spark.createDataFrame([Row(attendance_id=1000, member_id=1)])
    t = Tables.of(spark, plans=plans, trainers=trainers, members=members, subscriptions=subs, alerts=alerts,
                  attendance=att)
    targets = spark.createDataFrame([("members", 1), ("plans", 1), ("plans", 2), ("trainers", 7),
                                     ("subscriptions", 12), ("members", 99)], "table_name string, id long")
    res = L.delete_entities(t, targets)
    got = sorted(tuple(r) for r in res.verdicts.collect())
    assert got == [("alerts", 100, "deleted"), ("alerts", 101, "deleted"), ("attendance", 1000, "deleted"),
                   ("members", 1, "deleted"), ("plans", 1, "deleted"), ("plans", 2, "refused"),
                   ("subscriptions", 10, "deleted"), ("subscriptions", 11, "nulled"),
                   ("subscriptions", 12, "deleted"), ("trainers", 7, "deleted")]
    subs_left = {r.subscription_id: r.trainer_id for r in res.tables["subscriptions"].collect()}
    assert subs_left == {11: None}


def test_spells_match_brute_force(spark):
    t = Tables(spark, data_dir("odd"))
    rows = [r for r in t.subscriptions.collect() if r.status != "Cancelled" and r.start_date <= r.end_date]
    expect = set()
    by_member = {}
    for r in rows:
        by_member.setdefault(r.member_id, []).append(r)
    for m, subs in by_member.items():
        subs.sort(key=lambda r: (r.start_date, r.subscription_id))
        cur = None
        for r in subs:
            if cur and r.start_date <= cur[1] + dt.timedelta(days=1):
                cur = (cur[0], max(cur[1], r.end_date), cur[2] + 1)
            else:
                if cur:
                    expect.add((m, *cur))
                cur = (r.start_date, r.end_date, 1)
        expect.add((m, *cur))
    got = {(r.member_id, r.spell_start, r.spell_end, r.subscriptions) for r in L.membership_spells(t).collect()}
    assert got == expect


def test_spells_do_not_depend_on_partitions(spark):
    t = Tables(spark, data_dir("odd"))
    results = [sorted(tuple(r) for r in L.membership_spells(t, parts).collect()) for parts in (1, 3, 11)]
    assert results[0] == results[1] == results[2]
