"""Cases that used to fail or lose rows as data grows, and business reports, with hand-worked rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubhouse.functions import round_ratio
from clubhouse.operators import business, quality
from clubhouse.sources.requests import parse_requests, parsed_once
from clubhouse.tables import Tables

D = dt.date


def test_a_long_chain_of_shared_contacts_is_one_person(spark):
    rows = [(i, f"p{i // 2}".replace("p", "0100000") , f"mail{(i + 1) // 2}@x.example") for i in range(80)]
    people = quality.resolve_member_identities(Tables.of(spark, members=spark.createDataFrame(rows, "member_id long, phone string, email string"))).collect()
    assert sorted(tuple(r) for r in people) == [(i, 0, 80) for i in range(80)]


def test_a_mean_just_under_a_half_rounds_down(spark):
    df = spark.createDataFrame([(875_000_000 // 10 * 10 - 1, 10_000_000), (5, 2), (-5, 2), (1, 0)], "s long, n long")
    assert [r[0] for r in df.select(round_ratio("s", "n")).collect()] == [87.0, 3.0, -3.0, None]


def test_an_oversized_number_is_refused_and_its_neighbours_are_not(spark):
    body = '{"name": "x", "price": 1, "duration_months": %s}'
    rows = [(1, "create_plan", body % 99999999999), (2, "create_plan", body % 3)]
    df = spark.createDataFrame(rows, "seq long, kind string, body string").withColumn("received_at", F.current_timestamp())
    got = {r.seq: (r.valid, r.reason, r.duration_months) for r in parse_requests(df).collect()}
    assert got == {1: (False, "bad_value:duration_months", None), 2: (True, None, 3)}


def test_a_feed_in_one_file_is_parsed_by_several_tasks(spark):
    feed = spark.range(200).selectExpr("id seq", "'check_in' kind", "timestamp'2026-08-01' received_at", "concat('{\"member_id\": ', id, '}') body").coalesce(1)
    parsed = parsed_once(feed)
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted((r.seq, r.member_id) for r in parsed.collect()) == [(i, i) for i in range(200)]


def events(spark, rows):
    df = spark.createDataFrame([(i, 7, "in", dt.datetime(2026, 8, day, 9), "north", dt.datetime(2026, 8, day, 10)) for i, day in rows],
                               "event_id long, member_id long, event_type string, ts timestamp, gate string, received_at timestamp")
    return df.coalesce(1)


def club(spark):
    members = spark.createDataFrame([(1, D(2026, 1, 31)), (2, D(2026, 1, 5)), (3, D(2026, 8, 1))], "member_id long, registration_date date")
    subs = spark.createDataFrame([
        (1, 1, 1, 9, D(2026, 1, 31), D(2026, 2, 28), "Expired"), (2, 2, 1, 9, D(2026, 1, 5), D(2026, 5, 5), "Active"),
        (3, 2, 2, 9, D(2026, 2, 1), D(2026, 12, 1), "Cancelled"), (4, 2, 2, 9, D(2026, 1, 10), D(2026, 2, 1), "Active"), (5, 3, 99, None, D(2026, 8, 1), D(2026, 9, 1), "Active")],
        "subscription_id long, member_id long, plan_id long, trainer_id long, start_date date, end_date date, status string")
    plans = spark.createDataFrame([(1, "Month", 300.0), (2, "Free", 0.0)], "plan_id long, name string, price double")
    trainers = spark.createDataFrame([(9, "Sam"), (10, "Kim")], "trainer_id long, full_name string")
    visits = spark.createDataFrame([(1, 2, D(2026, 1, 13)), (2, 2, D(2026, 1, 13)), (3, 1, D(2026, 1, 14)), (4, 1, D(2026, 2, 3)), (5, 3, D(2026, 8, 4))],
                                   "attendance_id long, member_id long, check_in_date date")
    return Tables.of(spark, members=members, subscriptions=subs, plans=plans, trainers=trainers, attendance=visits)


def test_retention_by_cohort(spark):
    got = {(r.cohort, r.months): (r.members, r.eligible, r.retained, r.retention) for r in business.cohort_retention(club(spark)).collect()}
    assert got == {("2026-01", 1): (2, 2, 1, 0.5), ("2026-01", 3): (2, 2, 1, 0.5), ("2026-01", 6): (2, 2, 0, 0.0), ("2026-01", 12): (2, 0, 0, None),
                   **{("2026-08", m): (1, 0, 0, None) for m in (1, 3, 6, 12)}}


def test_revenue_by_month_and_plan(spark):
    assert [tuple(r) for r in business.plan_revenue_estimate(club(spark)).collect()] == [
        ("2026-01", 1, "Month", 300.0, 2, 600.0), ("2026-01", 2, "Free", 0.0, 1, 0.0), ("2026-02", 2, "Free", 0.0, 1, 0.0)]


def test_trainer_workload_by_week(spark):
    weeks = D(2026, 1, 12), D(2026, 2, 2), D(2026, 8, 3)
    assert [tuple(r) for r in business.trainer_utilization(club(spark)).collect()] == [
        (9, weeks[0], "Sam", 1, 2, 2.0), (9, weeks[1], "Sam", 2, 1, 0.5), (9, weeks[2], "Sam", 0, 0, None),
        *[(10, w, "Kim", 0, 0, None) for w in weeks]]
