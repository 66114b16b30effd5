"""Front-desk jobs on small made-up tables with the awkward cases."""

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from clubhouse.operators import front_desk as fd
from clubhouse.operators.lifecycle import commit, committed
from clubhouse.tables import Tables

T = dt.date(2026, 8, 13)


def req(spark, kinds_bodies, start=1):
    # Made-up change requests for the test.
    rows = [Row(seq=start + i, kind=k, received_at=dt.datetime(2026, 8, 13, 9, 0, i), body=json.dumps(b))
            for i, (k, b) in enumerate(kinds_bodies)]
    return spark.createDataFrame(rows, "seq long, kind string, received_at timestamp, body string")


def base(spark, **extra):
    # Made-up plans, trainers, members and visits for the test.
    plans = spark.createDataFrame([Row(plan_id=1, name="Month", duration_months=1, price=10.0, status="Active"),
                                   Row(plan_id=2, name="Quarter", duration_months=3, price=25.0, status="Active"),
                                   Row(plan_id=3, name="Old", duration_months=1, price=5.0, status="Inactive")])
    trainers = spark.createDataFrame([Row(trainer_id=1, full_name="T One", phone="0111", email="t1@x", status="Active")])
    members = spark.createDataFrame([
        Row(member_id=1, full_name="A", phone="0100", email="a@x", membership_status="Active"),
        Row(member_id=2, full_name="B", phone="0200", email=None, membership_status="Expired"),
        Row(member_id=3, full_name="C", phone="0300", email="c@x", membership_status="Active")])
    subs = spark.createDataFrame([
        Row(subscription_id=10, member_id=1, plan_id=1, trainer_id=1, start_date=dt.date(2026, 8, 1),
            end_date=dt.date(2026, 9, 1), status="Active"),
        Row(subscription_id=11, member_id=2, plan_id=3, trainer_id=None, start_date=dt.date(2026, 5, 31),
            end_date=dt.date(2026, 6, 28), status="Expired")])
    att = spark.createDataFrame([
        Row(attendance_id=100, member_id=1, check_in_date=T, check_in_time="08:00:00", check_out_date=None,
            check_out_time=None, status="Checked In"),
        Row(attendance_id=101, member_id=1, check_in_date=T, check_in_time="07:00:00", check_out_date=None,
            check_out_time=None, status="Checked In"),
        Row(attendance_id=102, member_id=3, check_in_date=T, check_in_time="07:30:00", check_out_date=T,
            check_out_time="07:45:00", status="Checked In")])
    tables = dict(plans=plans, trainers=trainers, members=members, subscriptions=subs, attendance=att)
    tables.update(extra)
    return Tables.of(spark, **tables)


def test_renewals_chain_and_expire_priors(spark):
    t = base(spark, change_requests=req(spark, [
        ("renew", {"member_id": 1}), ("renew", {"member_id": 1, "plan_id": 2}),
        ("renew", {"member_id": 2}), ("renew", {"member_id": 2, "plan_id": "2"}), ("renew", {"member_id": 9}),
        ("renew", {"member_id": 1, "trainer_id": 42})]))
    res = fd.renew_subscriptions(t, T)
    v = {r.seq: r for r in res.verdicts.collect()}
    assert (v[1].accepted, v[1].prior_subscription_id, v[1].subscription_id) == (True, 10, 12)
    assert (v[1].start_date, v[1].end_date) == (dt.date(2026, 9, 2), dt.date(2026, 10, 2))
    assert (v[2].prior_subscription_id, v[2].subscription_id, v[2].plan_id, v[2].trainer_id) == (12, 13, 2, 1)
    assert (v[2].start_date, v[2].end_date) == (dt.date(2026, 10, 3), dt.date(2027, 1, 3))
    assert v[3].reason == "plan"                      # inherits the Inactive plan 3
    assert (v[4].accepted, v[4].start_date, v[4].end_date) == (True, T, dt.date(2026, 11, 13))
    assert v[5].reason == "no_subscription"
    assert v[6].reason == "trainer"
    subs = {r.subscription_id: r.status for r in res.tables["subscriptions"].collect()}
    assert subs[10] == "Expired" and subs[12] == "Expired" and subs[13] == "Active" and subs[11] == "Expired"
    members = {r.member_id: r.membership_status for r in res.tables["members"].collect()}
    assert members[2] == "Active"


def test_check_out_by_id_and_by_member(spark):
    t = base(spark, change_requests=req(spark, [
        ("check_out", {"attendance_id": 101}), ("check_out", {"member_id": 1}), ("check_out", {"member_id": 1}),
        ("check_out", {"attendance_id": 102}), ("check_out", {"attendance_id": 101}), ("check_out", {})]))
    res = fd.check_out(t)
    v = sorted((r.seq, r.accepted, r.reason, r.attendance_id) for r in res.verdicts.collect())
    assert v == [(1, True, None, 101), (2, True, None, 100), (3, False, "no_match", None),
                 (4, True, None, 102), (5, False, "no_match", None), (6, False, "invalid", None)]
    closed = {r.attendance_id: (r.status, r.check_out_time) for r in res.tables["attendance"].collect()}
    assert closed[100] == ("Checked Out", "09:00:01") and closed[102] == ("Checked Out", "09:00:03")


def test_check_in_rules(spark):
    t = base(spark, change_requests=req(spark, [
        ("check_in", {"member_id": 1}), ("check_in", {"member_id": 2}), ("check_in", {"member_id": 3}),
        ("check_in", {"member_id": 3}), ("check_in", {"member_id": 77})]))
    v = {r.seq: (r.reason, r.attendance_id, r.check_in_time) for r in fd.check_in(t).verdicts.collect()}
    assert v == {1: ("already_inside", None, None), 2: ("blocked", None, None), 3: (None, 103, "09:00:02"),
                 4: ("already_inside", None, None), 5: ("unknown_member", None, None)}


def test_only_new_and_changed_rows_are_written(spark, tmp_path):
    t = base(spark, change_requests=req(spark, [("check_in", {"member_id": 3}), ("check_out", {"attendance_id": 101})]))
    for job, folder, ids in ((fd.check_in, "added", [103]), (fd.check_out, "changed", [101])):
        result = job(t)
        out = str(tmp_path / folder)
        commit(result, out)
        assert sorted(p.name for p in (tmp_path / folder).iterdir()) == sorted([folder, "verdicts"])
        assert [r.attendance_id for r in spark.read.parquet(f"{out}/{folder}/attendance").collect()] == ids
        after = committed(result, out).tables["attendance"].collect()
        assert sorted(r.attendance_id for r in after) == sorted({100, 101, 102, *ids})
        assert sorted(map(str, after)) == sorted(map(str, result.tables["attendance"].collect()))


def test_renewals_of_a_plan_that_is_gone_name_it(spark):
    lost = base(spark).subscriptions.withColumn("plan_id", F.lit(77))
    t = base(spark, subscriptions=lost, change_requests=req(spark, [("renew", {"member_id": 1}), ("renew", {"member_id": 1, "plan_id": 1})]))
    got = [(r.accepted, r.reason, r.plan_id, r.prior_subscription_id) for r in fd.renew_subscriptions(t, T).verdicts.collect()]
    assert got == [(False, "plan", 77, 10), (True, None, 1, 10)]


def test_register_first_claims_win(spark):
    t = base(spark, change_requests=req(spark, [
        ("register", {"full_name": "N1", "phone": " 0900 ", "email": "", "plan_id": 2}),
        ("register", {"full_name": "N2", "phone": "0900", "email": "n@x", "plan_id": 1}),
        ("register", {"full_name": "N3", "phone": "0901", "email": "a@x", "plan_id": 1}),
        ("register", {"full_name": "N4", "phone": "0902", "email": "", "plan_id": 3}),
        ("register", {"full_name": "N5", "phone": "0903", "email": "", "plan_id": 1, "trainer_id": 5}),
        ("register", {"full_name": "N6", "phone": "0904", "plan_id": 1})]))
    v = {r.seq: (r.reason, r.member_id, r.end_date) for r in fd.register_members(t, T).verdicts.collect()}
    assert v == {1: (None, 4, dt.date(2026, 11, 13)), 2: ("phone", None, None), 3: ("email", None, None),
                 4: ("plan", None, None), 5: ("trainer", None, None), 6: (None, 5, dt.date(2026, 9, 13))}


def test_update_members_duplicates(spark):
    t = base(spark, change_requests=req(spark, [
        ("update_member", {"member_id": 1, "full_name": "A2", "phone": "0300"}),
        ("update_member", {"member_id": 1, "full_name": "A3", "phone": "0100", "email": " "}),
        ("update_member", {"member_id": 2, "full_name": "B2", "phone": "0999", "gender": "male"}),
        ("update_member", {"member_id": 2, "full_name": "B3", "phone": "0999"}),
        ("update_member", {"member_id": 3, "full_name": "C2", "phone": "0999"}),
        ("update_member", {"member_id": 8, "full_name": "X", "phone": "1"})]))
    res = fd.update_members(t)
    v = {r.seq: r.reason for r in res.verdicts.collect()}
    assert v == {1: "duplicate", 2: None, 3: "gender", 4: None, 5: "duplicate", 6: "unknown_member"}
    m = {r.member_id: (r.full_name, r.phone, r.email) for r in res.tables["members"].collect()}
    assert m[1] == ("A3", "0100", None) and m[2] == ("B3", "0999", None) and m[3][0] == "C"


def test_signup_age_and_leap_day(spark):
    bodies = [{"full_name": "S", "phone": "01234567890", "national_id": "12345678901234",
               "email": "S@GMAIL.COM", "date_of_birth": d} for d in
              ("2010-08-13", "2010-08-14", "2008-02-29", "2010-02-30", "13/08/2000")]
    bodies.append({"full_name": " ", "phone": "0123456789", "national_id": "1", "email": "x@mail.example",
                   "date_of_birth": "1990-01-01"})
    t = base(spark, change_requests=req(spark, [("signup", b) for b in bodies]))
    v = {r.seq: list(r.errors) for r in fd.validate_signups(t, dt.date(2026, 8, 13)).collect()}
    assert v == {1: [], 2: ["age"], 3: [], 4: ["age"], 5: ["age"], 6: ["name", "phone", "national_id", "email"]}
    leap = {r.seq: list(r.errors) for r in fd.validate_signups(t, dt.date(2024, 2, 28)).collect()}
    assert leap[3] == ["age"]


def test_create_plans_by_name_duration_and_price(spark):
    t = base(spark, change_requests=req(spark, [("create_plan", dict(zip(("name", "duration_months", "price"), b))) for b in [
        (" Year ", 12, 90), ("Year", 6, 50), ("Month", 1, 9), ("Zero", 0, 1), ("Minus", 1, -1), ("year", 1, 0),
        ("Big", 99999999999, 1)]]))
    res = fd.create_plans(t)
    v = {r.seq: (r.reason, r.plan_id) for r in res.verdicts.collect()}
    assert v == {1: (None, 4), 2: ("name", None), 3: ("name", None), 4: ("duration", None), 5: ("price", None),
                 6: (None, 5), 7: ("invalid", None)}
    plans = {r.plan_id: (r.name, r.duration_months, r.price, r.status) for r in res.tables["plans"].collect()}
    assert len(plans) == 5 and plans[4] == ("Year", 12, 90.0, "Active") and plans[5] == ("year", 1, 0.0, "Active")


def test_update_plans_keep_names_unique(spark):
    t = base(spark, change_requests=req(spark, [
        ("update_plan", {k: x for k, x in zip(("plan_id", "name", "duration_months", "price", "status"), b) if x is not None})
        for b in [(1, "Monthly", 1, 12, "Active"), (2, "Month", 3, 30, "Active"), (2, "Monthly", 3, 30, "Active"),
                  (9, "New", 3, 30, "Active"), (2, "Quarter", 3, 30, None), (2, "Quarter", 0, 30, "Active"),
                  (2, "Quarter", 3, -1, "Active"), (2, "Quarter", 3, 30, "active"), (2, "Quarterly", 3, 30, "Inactive")]]))
    res = fd.update_plans(t)
    assert {r.seq: r.reason for r in res.verdicts.collect()} == {
        1: None, 2: "name", 3: "name", 4: "unknown_plan", 5: "required", 6: "duration", 7: "price", 8: "status", 9: None}
    plans = {r.plan_id: (r.name, r.duration_months, r.price, r.status) for r in res.tables["plans"].collect()}
    assert plans == {1: ("Monthly", 1, 12.0, "Active"), 2: ("Quarterly", 3, 30.0, "Inactive"), 3: ("Old", 1, 5.0, "Inactive")}


def test_create_trainers_with_free_phone_and_email(spark):
    t = base(spark, change_requests=req(spark, [("create_trainer", b) for b in [
        {"full_name": " T Two ", "phone": "0222", "email": ""}, {"full_name": "T Three", "phone": "0222"},
        {"full_name": "T Four", "email": "t1@x"}, {"full_name": "T Five"}, {"full_name": " "}]]))
    res = fd.create_trainers(t, T)
    assert {r.seq: (r.reason, r.trainer_id, r.hire_date) for r in res.verdicts.collect()} == {
        1: (None, 2, T), 2: ("phone", None, None), 3: ("email", None, None), 4: (None, 3, T), 5: ("invalid", None, None)}
    trainers = {r.trainer_id: (r.full_name, r.phone, r.email, r.status) for r in res.tables["trainers"].collect()}
    assert len(trainers) == 3 and trainers[2] == ("T Two", "0222", None, "Active")


def test_update_trainers_overwrites_accepted_fields(spark):
    trainers = spark.createDataFrame([(1, "T One", "0111", "t1@x", "Active"), (2, "T Two", "0222", "t2@x", "Active")],
                                     "trainer_id long, full_name string, phone string, email string, status string")
    t = base(spark, trainers=trainers, change_requests=req(spark, [("update_trainer", b) for b in [
        {"trainer_id": 1, "full_name": "First", "phone": "0111", "email": " ", "status": "Inactive"},
        {"trainer_id": 5, "full_name": "X", "status": "Active"}, {"trainer_id": 1, "full_name": "X"},
        {"trainer_id": 1, "full_name": "X", "status": "Gone"},
        {"trainer_id": 2, "full_name": "X", "phone": "0111", "status": "Active"}]]))
    res = fd.update_trainers(t)
    assert {r.seq: r.reason for r in res.verdicts.collect()} == {
        1: None, 2: "unknown_trainer", 3: "required", 4: "status", 5: "duplicate"}
    assert {r.trainer_id: (r.full_name, r.phone, r.email, r.status) for r in res.tables["trainers"].collect()} == {
        1: ("First", "0111", None, "Inactive"), 2: ("T Two", "0222", "t2@x", "Active")}


def test_signups_of_every_role_are_onboarded(spark):
    # Made-up people for the test; each number stands for a phone, a national id and an email.
    def form(phone, person, **more):
        return ("signup", {"full_name": f"S{phone}", "phone": f"010{phone:08}", "national_id": f"{person:014}",
                           "email": f"s{person}@gmail.com", "date_of_birth": "2000-01-01", **more})

    t = base(spark, change_requests=req(spark, [
        form(1, 1), form(2, 2, role="Trainer"), form(3, 3, role="Admin"), form(1, 4), form(5, 5, role="Guest"),
        form(6, 6, email="s6@x"), form(7, 4)]))
    res = fd.onboard_signups(t, T)
    assert {r.seq: (r.reason, r.user_id, r.role, r.reference_id) for r in res.verdicts.collect()} == {
        1: (None, 1, "Member", 4), 2: (None, 2, "Trainer", 2), 3: (None, 3, "Admin", None), 4: ("phone", None, "Member", None),
        5: ("role", None, "Guest", None), 6: ("invalid", None, "Member", None), 7: (None, 4, "Member", 5)}
    subs = {r.subscription_id: (r.member_id, r.plan_id, r.start_date, r.end_date) for r in res.tables["subscriptions"].collect()}
    assert subs[12] == (4, 1, T, dt.date(2026, 9, 12)) and subs[13][0] == 5 and len(subs) == 4
    assert res.tables["accounts"].count() == 4 and res.tables["trainers"].count() == 2
