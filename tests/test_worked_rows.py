"""Small clubs with results worked out by hand. All people are made up."""

import datetime as dt

import pytest

from clubhouse.operators import business, directory, front_desk, quality, reports
from clubhouse.tables import SCHEMAS, Tables

D = dt.date
THEN = dt.datetime(2026, 8, 1)
PLANS = [(1, "Year", 12, 90.0, None, "Active", THEN), (2, "Month", 1, 10.0, None, "Inactive", THEN), (3, "Week", 0, 10.0, None, "active", THEN)]
TRAINERS = [(1, "Sam", "1", "s@x", "Yoga", D(2020, 1, 1), "Active", THEN), (2, "Sam", "2", None, None, D(2021, 1, 1), "Active", THEN)]
MEMBERS = [(1, "Ana", "100", "a@x", "1990-01-01", "Female", "Oak St", D(2026, 1, 1), "Active", THEN),
           (2, "Bo", "100", None, None, "F", None, D(2026, 2, 1), "Expired", THEN),
           (3, "Cy", "300", "", None, None, None, None, "Active", THEN)]
SUBSCRIPTIONS = [(1, 1, 1, 2, D(2026, 1, 1), D(2026, 12, 31), "Active", THEN), (2, 1, 9, None, D(2026, 1, 1), D(2026, 3, 1), "Expiring Soon", THEN),
                 (3, 2, 2, 1, D(2026, 2, 1), D(2026, 8, 31), "Expired", THEN), (4, 2, 2, 1, D(2026, 5, 1), D(2026, 4, 1), "Cancelled", THEN)]
VISITS = [(1, 1, D(2026, 8, 1), "08:00:00", None, None, "Checked In", THEN), (2, 1, D(2026, 7, 1), "09:00:00", D(2026, 7, 1), "10:00:00", "Checked Out", THEN),
          (3, 2, D(2026, 8, 2), "08:00:00", None, "09:00:00", "Checked In", THEN), (4, 8, D(2026, 8, 3), None, None, None, "Gone", THEN)]
PROGRESS = [(1, 1, D(2026, 1, 5), 80.0, 20.0, "start", THEN), (2, 1, D(2026, 2, 5), 0.0, 180.0, None, THEN), (3, 1, D(2026, 2, 5), None, None, " ", THEN)]
ACCOUNTS = [(1, "boss@x", "Admin", None, None, None, THEN), (2, "s@x", "Trainer", 1, None, None, THEN), (3, "a@x", "Member", 1, None, None, THEN),
            (4, "a@x", "Member", 9, None, None, THEN), (5, None, "member", 1, None, None, THEN)]


@pytest.fixture(scope="module")
def club(spark):
    rows = {"plans": PLANS, "trainers": TRAINERS, "members": MEMBERS, "subscriptions": SUBSCRIPTIONS, "attendance": VISITS, "progress": PROGRESS, "accounts": ACCOUNTS}
    return Tables.of(spark, **{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_directory_has_a_row_for_each_live_subscription(club):
    rows = directory.member_directory(club)
    assert [tuple(r) for r in rows.select("member_id", "subscription_id", "plan_name", "trainer_name", "trainer_id").collect() if r.member_id != 1] == [
        (3, None, None, None, None), (2, None, None, None, None)]
    assert found(rows.filter("member_id = 1"), "full_name", "address", "subscription_id", "end_date", "subscription_status", "plan_name", "plan_id", "trainer_name", "trainer_id") == [
        ("Ana", "Oak St", 1, D(2026, 12, 31), "Active", "Year", 1, "Sam", 2), ("Ana", "Oak St", 2, D(2026, 3, 1), "Expiring Soon", None, 9, None, None)]


def test_clients_belong_to_trainers_by_id(club):
    assert found(directory.trainer_clients(club), "trainer_id", "member_id", "subscription_id", "full_name", "plan_name") == [(2, 1, 1, "Ana", "Year")]


def test_latest_visits_are_those_with_the_highest_ids(club):
    assert found(directory.visit_history(club), "member_id", "attendance_id", "position", "check_in_date") == [
        (1, 1, 2, D(2026, 8, 1)), (1, 2, 1, D(2026, 7, 1)), (2, 3, 1, D(2026, 8, 2)), (8, 4, 1, D(2026, 8, 3))]


def test_progress_is_newest_first(club):
    assert found(directory.progress_history(club), "position", "progress_id", "weight_kg", "notes") == [(1, 3, None, " "), (2, 2, 0.0, None), (3, 1, 80.0, "start")]


def test_plans_are_cheapest_first(club):
    assert found(directory.plan_catalog(club), "position", "plan_id", "status") == [(1, 2, "Inactive"), (2, 3, "active"), (3, 1, "Active")]


def test_latest_subscription_counts_any_status(club):
    assert found(directory.latest_subscription(club), "member_id", "subscription_id", "status") == [(1, 2, "Expiring Soon"), (2, 4, "Cancelled")]


def test_a_visit_with_a_time_out_is_over(club):
    assert found(reports.member_presence(club), "member_id", "inside") == [(1, True), (2, False), (3, False)]


def test_broken_rules_are_named(club):
    assert found(quality.check_constraints(club), "table_name", "row_key", "rule") == [
        ("accounts", 5, "check:role"), ("accounts", 5, "not_null:email"), ("attendance", 4, "check:status"), ("attendance", 4, "not_null:check_in_time"),
        ("members", 2, "check:gender"), ("members", 3, "not_null:registration_date"), ("plans", 3, "check:duration_months"), ("plans", 3, "check:status"),
        ("progress", 2, "check:body_fat_pct"), ("progress", 2, "check:weight_kg"), ("subscriptions", 4, "check:dates")]


def test_repeated_keys_and_lost_parents(club):
    assert found(quality.find_duplicates(club), "table_name", "column_name", "value", "occurrences") == [("accounts", "email", "a@x", 2), ("members", "phone", "100", 2)]
    assert found(quality.find_orphans(club), "child_table", "child_key", "fk_column", "fk_value") == [
        ("attendance", 4, "member_id", 8), ("subscriptions", 2, "plan_id", 9)]


def test_visits_after_an_open_one(club):
    assert found(quality.duplicate_open_visits(club), "attendance_id", "member_id", "first_open_id") == [(2, 1, 1)]


def test_scopes_follow_exact_roles(club):
    scopes = {(r.user_id, r.resource): (r.scope, r.own_member_id) for r in quality.scope_rows(club).collect()}
    assert len(scopes) == 40
    assert {scopes[1, r] for r in quality.RESOURCES} == {("all", None)} and {scopes[5, r] for r in quality.RESOURCES} == {("none", None)}
    assert [scopes[k] for k in ((2, "occupancy"), (2, "alerts"), (3, "profiles"), (4, "profiles"), (3, "plans"), (3, "directory"))] == [
        ("all", None), ("none", None), ("own", 1), ("none", None), ("all", None), ("none", None)]


def test_stored_status_against_cover(club):
    assert found(quality.access_mismatch(club, D(2026, 8, 13)), "member_id", "problem", "last_end_date") == [
        (2, "refused_but_covered", D(2026, 8, 31)), (3, "admitted_but_uncovered", None)]


def test_desk_and_gate_are_compared_by_day(spark, club):
    def event(number, member, kind, day):
        ts = dt.datetime(2026, 8, day, 12, tzinfo=dt.timezone.utc)
        return number, member, kind, ts, "A", ts

    events = [event(1, 1, "in", 1), event(1, 1, "in", 1), event(2, 3, "in", 2), event(2, 3, "in", 2), event(3, 3, "in", 2), event(4, 2, "out", 2), event(5, None, "in", 3)]
    t = club.with_tables(door_events=spark.createDataFrame(events, SCHEMAS["door_events"]))
    assert found(quality.reconcile_gate_visits(t)) == [
        (2, D(2026, 8, 2), "no_gate_entry", 1), (3, D(2026, 8, 2), "no_desk_visit", 2), (8, D(2026, 8, 3), "no_gate_entry", 1)]


def test_membership_balance(spark):
    terms = [(1, D(2026, 1, 10), D(2026, 2, 27)), (1, D(2026, 2, 28), D(2026, 3, 31)),      # renewed without a gap
             (2, D(2026, 1, 5), D(2026, 1, 20)), (2, D(2026, 3, 1), D(2026, 9, 1)),         # first term within a month
             (3, D(2026, 2, 1), D(2026, 2, 28)), (3, D(2026, 2, 10), D(2026, 2, 20))]
    subs = spark.createDataFrame([(i, m, 1, None, a, b, "Expired", THEN) for i, (m, a, b) in enumerate(terms)], SCHEMAS["subscriptions"])
    got = business.membership_movement(Tables.of(spark, subscriptions=subs), D(2026, 5, 30))
    assert sorted(map(tuple, got.collect())) == [("2026-01", 0, 1, 0, 0, 1), ("2026-02", 1, 1, 0, 0, 2), ("2026-03", 2, 0, 1, 1, 2), ("2026-04", 2, 0, 0, 1, 1)]
    assert business.membership_movement(Tables.of(spark), D(2026, 5, 30)).isEmpty()


def test_status_changes_and_accepted_mail_domains(spark, club):
    def requests(kind, *bodies):
        return spark.createDataFrame([(i, kind, dt.datetime(2026, 8, 13, tzinfo=dt.timezone.utc), b) for i, b in enumerate(bodies)], SCHEMAS["change_requests"])

    t = club.with_tables(change_requests=requests(
        "set_member_status", '{"member_id": 1, "status": " Expired "}', '{"member_id": 1, "status": "expired"}', '{"member_id": 9, "status": "Active"}',
        '{"member_id": "2", "status": "Inactive"}', '{"member_id": 2, "status": "Active"}', '{"member_id": 2'))
    result = front_desk.set_member_status(t)
    assert found(result.verdicts, "seq", "reason") == [(0, None), (1, "status"), (2, "unknown_member"), (3, None), (4, None), (5, "invalid")]
    assert found(result.tables["members"], "member_id", "membership_status") == [(1, "Expired"), (2, "Active"), (3, "Active")]
    person = '{"full_name": "Di", "phone": "01000000001", "national_id": "12345678901234", "date_of_birth": "1990-01-01", "email": "%s"}'
    t = club.with_tables(change_requests=requests("signup", person % "di@letters.example", person % "di@elsewhere.example"))
    assert found(front_desk.onboard_signups(t).verdicts) == [(0, True, None, 6, "Member", 4), (1, False, "invalid", None, "Member", None)]
