"""A small club with a pinned clock (as_of 2026-08-13, now 20:00) and the
results worked out for it by hand: reports, directories, checks and
lifecycle jobs. Names, phones and emails are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from clubhouse.operators import directory, front_desk, lifecycle, quality, reports
from clubhouse.tables import Tables, schema_of

T = dt.date(2026, 8, 13)


def day(n):
    return T - dt.timedelta(days=n)


def frame(spark, name, rows):
    """Rows as a table with its fixed schema (absent columns NULL)."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.asDict().get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def club(spark):
    plans = [Row(plan_id=i, name=n, duration_months=m, price=p, description=None, status="Active")
             for i, n, m, p in [(1, "Basic", 1, 500.0), (2, "Standard", 3, 1300.0), (3, "Premium", 6, 2400.0),
                                (4, "Annual", 12, 4000.0)]]
    trainers = [Row(trainer_id=i, full_name=f"Coach {i}", phone=f"0120000000{i}", email=f"coach{i}@club.example",
                    specialization="Strength", hire_date=dt.date(2024, 1, 1), status="Active") for i in range(1, 5)]
    status = {3: "Expiring Soon", 4: "Expired"}
    members = [Row(member_id=i, full_name=f"Member {i}", phone=f"010000000{i:02d}", email=f"m{i}@club.example",
                   date_of_birth="1990-01-01", gender="Male", address=None, registration_date=dt.date(2026, 1, 1),
                   membership_status=status.get(i, "Active")) for i in range(1, 11)]
    subs_spec = [(1, 1, 3, 1, "2026-08-01", "2027-02-01", "Active"), (2, 2, 2, 2, "2026-07-15", "2026-10-15", "Active"),
                 (3, 5, 1, 3, "2026-08-05", "2026-09-05", "Active"), (4, 6, 4, 1, "2026-07-01", "2027-07-01", "Active"),
                 (5, 7, 2, 4, "2026-08-02", "2026-11-02", "Active"), (6, 8, 3, 2, "2026-07-20", "2027-01-20", "Active"),
                 (7, 3, 2, 3, "2026-05-12", str(T + dt.timedelta(days=3)), "Expiring Soon"),
                 (8, 4, 1, 4, "2026-06-01", "2026-07-01", "Expired"), (9, 9, 3, 1, "2026-08-01", "2027-02-01", "Active"),
                 (10, 10, 2, 2, "2026-08-09", "2026-11-09", "Active")]
    subs = [Row(subscription_id=a, member_id=b, plan_id=c, trainer_id=d, start_date=dt.date.fromisoformat(e),
                end_date=dt.date.fromisoformat(f), status=g) for a, b, c, d, e, f, g in subs_spec]
    visits_spec = [(1, 1, 1, "08:30", "10:00"), (2, 2, 1, "17:30", "19:15"), (3, 3, 1, "18:00", "19:30"),
                   (4, 6, 1, "18:15", "20:00"), (5, 7, 1, "19:00", "20:30"), (6, 1, 3, "17:45", "19:15"),
                   (7, 2, 3, "18:10", "19:40"), (8, 5, 3, "10:15", "11:45"), (9, 8, 4, "19:30", "21:00"),
                   (10, 6, 5, "17:30", "19:00"), (11, 6, 0, "09:00", "10:30"), (12, 7, 0, "11:00", "12:30"),
                   (13, 1, 0, "17:30", None), (14, 2, 0, "18:10", None), (15, 5, 0, "18:45", None),
                   (16, 6, 0, "19:00", None)]
    visits = [Row(attendance_id=a, member_id=m, check_in_date=day(d), check_in_time=i + ":00",
                  check_out_date=day(d) if o else None, check_out_time=o + ":00" if o else None,
                  status="Checked Out" if o else "Checked In") for a, m, d, i, o in visits_spec]
    progress = [Row(progress_id=i + 1, member_id=m, recorded_date=dt.date.fromisoformat(d), weight_kg=w, body_fat_pct=f,
                    notes=None) for i, (m, d, w, f) in enumerate([(1, "2026-08-01", 82.5, 18.5), (1, "2026-08-08", 81.8, 17.9),
                                                                  (2, "2026-07-15", 90.0, 22.0), (2, "2026-08-01", 87.5, 20.2),
                                                                  (5, "2026-08-05", 62.0, 24.0)])]
    t = Tables.of(spark, plans=frame(spark, "plans", plans), trainers=frame(spark, "trainers", trainers),
                  members=frame(spark, "members", members), subscriptions=frame(spark, "subscriptions", subs),
                  attendance=frame(spark, "attendance", visits), progress=frame(spark, "progress", progress))
    alerts = lifecycle.number_alerts(lifecycle.alerts_for_new_subscriptions(t.subscriptions, T), ["subscription_id"], 0, T)
    return t.with_tables(alerts=alerts)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_occupancy_and_day_log(club):
    assert rows(reports.current_occupancy(club), "member_id", "duration_minutes") == [(1, 150), (2, 110), (5, 75), (6, 60)]
    assert rows(reports.day_attendance(club), "attendance_id") == [(16,), (15,), (14,), (13,), (12,), (11,)]
    assert rows(reports.dashboard_stats(club), "total_members", "active_members", "expiring_soon", "expired_members",
                "inside_gym", "crowd_level", "crowd_color", "today_check_ins", "total_trainers") == \
        [(10, 8, 1, 1, 4, "Quiet", "Green", 6, 4)]


def test_counts_over_time(club):
    assert rows(reports.daily_attendance(club), "date", "total_visitors", "currently_inside", "completed_visits") == [
        (T, 6, 4, 2), (day(1), 5, 0, 5), (day(3), 3, 0, 3), (day(4), 1, 0, 1), (day(5), 1, 0, 1)]
    assert rows(reports.weekly_attendance(club), "week_start", "total_visits") == [
        (dt.date(2026, 8, 10), 11), (dt.date(2026, 8, 3), 5)]
    assert rows(reports.weekly_attendance(club, iso=True), "week_start", "total_visits") == [
        (dt.date(2026, 8, 10), 14), (dt.date(2026, 8, 3), 2)]
    assert rows(reports.monthly_attendance(club), "month", "total_visits", "unique_members_attending",
                "avg_daily_attendance") == [("2026-08", 16, 7, 3.2)]
    assert rows(reports.peak_hours(club), "time_slot", "total_check_ins", "avg_duration_minutes") == [
        ("17:00 - 19:00", 9, 95.0), ("19:00 - 21:00", 3, 90.0), ("08:00 - 10:00", 2, 90.0), ("10:00 - 12:00", 2, 90.0)]


def test_member_activity(club):
    assert rows(reports.visits_per_member(club), "member_id", "total_visits") == [
        (6, 4), (1, 3), (2, 3), (5, 2), (7, 2), (3, 1), (8, 1), (4, 0), (9, 0), (10, 0)]
    assert [m for m, in rows(reports.most_active_members(club), "member_id")] == [6, 1, 2, 5, 7, 3, 8]
    assert sorted(m for m, in rows(reports.low_attendance(club, T), "member_id")) == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    assert rows(reports.inactive_members(club, T), "member_id", "last_visit", "days_inactive") == [
        (4, None, None), (9, None, None), (10, None, None)]
    assert rows(reports.visit_duration(club), "member_id", "avg_duration_minutes", "completed_visits") == [
        (2, 97.5, 2), (6, 95.0, 3), (1, 90.0, 2), (3, 90.0, 1), (5, 90.0, 1), (7, 90.0, 2), (8, 90.0, 1)]
    assert rows(reports.attendance_by_plan(club), "plan_id", "total_visits", "distinct_members_attended") == [
        (2, 6, 3), (3, 4, 2), (4, 4, 1), (1, 2, 1)]
    assert rows(reports.attendance_by_trainer(club), "trainer_id", "total_visits_by_assigned_members",
                "assigned_member_count") == [(1, 7, 3), (2, 4, 3), (3, 2, 1), (4, 2, 1)]


def test_directories(club):
    d = directory.member_directory(club)
    assert d.count() == 10
    assert rows(d.filter("member_id = 4"), "subscription_id", "plan_name", "trainer_name") == [(None, None, None)]
    prof = {r.member_id: r for r in directory.member_profiles(club).collect()}
    assert (prof[7].total_visits, prof[7].last_visit_date, prof[7].current_gym_status) == (2, T, None)
    assert (prof[6].total_visits, prof[6].current_gym_status) == (4, "Checked In")
    assert rows(directory.trainer_load(club), "trainer_id", "active_members_count") == [(1, 3), (2, 3), (3, 1), (4, 1)]
    assert rows(directory.expiring_subscriptions(club, T), "subscription_id", "days_remaining") == [(8, -43), (7, 3)]
    assert rows(directory.alert_inbox(club), "alert_id", "alert_type", "days_left") == [(2, "Expired", -43), (1, "Urgent", 3)]


def test_checks_and_roster(club):
    for check in (quality.check_constraints, quality.find_duplicates, quality.find_orphans,
                  quality.duplicate_open_visits):
        assert check(club).count() == 0, check.__name__
    assert dict(rows(quality.table_counts(club), "table_name", "row_count")) == {
        "plans": 4, "trainers": 4, "members": 10, "subscriptions": 10, "attendance": 16, "alerts": 2,
        "progress": 5, "accounts": 0}
    roster = rows(lifecycle.provision_accounts(club), "role")
    assert len(roster) == 15 and roster.count(("Admin",)) == 1 and roster.count(("Trainer",)) == 4


def _requests(spark, items):
    # Made-up front-desk requests for the test.
    return spark.createDataFrame(
        [Row(seq=i + 1, kind=k, received_at=dt.datetime(2026, 8, 13, 20, 30), body=json.dumps(b))
         for i, (k, b) in enumerate(items)], "seq long, kind string, received_at timestamp, body string")


def test_registration_and_renewals(spark, club):
    reg = club.with_tables(change_requests=_requests(spark, [("register", {
        "full_name": "New Member", "phone": "01099999999", "email": "new@club.example", "plan_id": 3, "trainer_id": 1})]))
    res = front_desk.register_members(reg, T)
    assert rows(res.verdicts, "accepted", "member_id", "subscription_id", "start_date", "end_date") == [
        (True, 11, 11, T, dt.date(2027, 2, 13))]
    assert res.tables["alerts"].count() == 2
    ren = club.with_tables(change_requests=_requests(spark, [("renew", {"member_id": 5}), ("renew", {"member_id": 4})]))
    res = front_desk.renew_subscriptions(ren, T)
    assert rows(res.verdicts, "member_id", "start_date", "end_date") == [
        (5, dt.date(2026, 9, 6), dt.date(2026, 10, 6)), (4, T, dt.date(2026, 9, 13))]
    subs = dict(rows(res.tables["subscriptions"], "subscription_id", "status"))
    assert subs[3] == "Expired"
    assert dict(rows(res.tables["members"], "member_id", "membership_status"))[4] == "Active"


def test_check_in_and_out(spark, club):
    cin = club.with_tables(change_requests=_requests(spark, [("check_in", {"member_id": m}) for m in (1, 4, 99, 3)]))
    assert rows(front_desk.check_in(cin).verdicts, "reason") == [("already_inside",), ("blocked",),
                                                                   ("unknown_member",), (None,)]
    out = club.with_tables(change_requests=_requests(spark, [("check_out", {"member_id": 1}),
                                                            ("check_out", {"attendance_id": 1}), ("check_out", {})]))
    assert rows(front_desk.check_out(out).verdicts, "reason", "attendance_id") == [
        (None, 13), ("no_match", None), ("invalid", None)]


def test_expiry_sweep_over_days(club):
    assert lifecycle.expiry_sweep(club, T).verdicts.count() == 0
    res = lifecycle.expiry_sweep(club, dt.date(2026, 8, 30))
    got = sorted(rows(res.verdicts, "subscription_id", "new_status", "alert_type", "days_left"))
    assert got == [(3, "Expiring Soon", "Warning", 6), (7, "Expired", "Expired", -1)]
    later = lifecycle.expiry_sweep(res.apply_to(club), dt.date(2026, 9, 3))
    assert later.verdicts.count() == 0
