"""Properties that hold on any data: totals add up, results do not depend
on how the work is partitioned, and the profile filter keeps profiles whole."""

import pytest
from pyspark.sql import functions as F

from clubhouse.operators import directory, reports
from clubhouse.tables import Tables
from helpers import data_dir, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_time_buckets_sum_to_the_visit_count(spark, folder):
    t = Tables(spark, data_dir(folder))
    n = t.attendance.count()
    assert reports.daily_attendance(t, limit=None).agg(F.sum("total_visitors")).first()[0] == n
    assert reports.weekly_attendance(t).agg(F.sum("total_visits")).first()[0] == n
    assert reports.weekly_attendance(t, iso=True).agg(F.sum("total_visits")).first()[0] == n
    assert reports.monthly_attendance(t).agg(F.sum("total_visits")).first()[0] == n
    assert reports.peak_hours(t).agg(F.sum("total_check_ins")).first()[0] == n
    assert reports.weekday_slot_attendance(t).agg(F.sum("total_check_ins")).first()[0] == n


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    jobs = [reports.attendance_by_plan, reports.visit_duration, reports.crowd_level_history,
            directory.alert_inbox, directory.visit_history]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            t = Tables(spark, root)
            results.append([sorted(rows_of(job(t)), key=str) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_profile_filter_matches_full_profiles(spark):
    t = Tables(spark, data_dir("sf0.001"))
    ids = [7, 1, 999999]
    some = sorted(rows_of(directory.member_profiles(t, member_ids=ids)), key=str)
    full = sorted((r for r in rows_of(directory.member_profiles(t)) if r[0] in ids), key=str)
    assert some == full and len(some) == 2


def test_grouped_positions_match_a_window(spark):
    from pyspark.sql import Window

    from clubhouse.functions.ranking import grouped_positions

    t = Tables(spark, data_dir("odd"))
    order = [F.desc("check_in_date"), F.desc("attendance_id")]
    w = Window.partitionBy("member_id").orderBy(*order)
    want = {r.attendance_id: r.p for r in t.attendance.select("attendance_id", F.row_number().over(w).alias("p")).collect()}
    for parts in (1, 5, 13):
        got = {r.attendance_id: r.p for r in grouped_positions(t.attendance, "member_id", order, "p", parts)
               .select("attendance_id", "p").collect()}
        assert got == want, parts
