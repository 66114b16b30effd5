"""Attendance reports against their SQL statements, on generated and odd data."""

import pytest

from clubhouse.operators import reports as r
from clubhouse.reference_sql import reference_sql
from clubhouse.tables import Tables
from helpers import assert_same, data_dir

CASES = {
    "peak_hours": r.peak_hours,
    "current_occupancy": r.current_occupancy,
    "member_presence": r.member_presence,
    "day_attendance": r.day_attendance,
    "dashboard_stats": r.dashboard_stats,
    "crowd_level": r.crowd_level_history,
    "daily_attendance": r.daily_attendance,
    "weekly_attendance": r.weekly_attendance,
    "monthly_attendance": r.monthly_attendance,
    "visits_per_member": r.visits_per_member,
    "most_active_members": r.most_active_members,
    "low_attendance": r.low_attendance,
    "inactive_members": r.inactive_members,
    "visit_duration": r.visit_duration,
    "attendance_by_plan": r.attendance_by_plan,
    "attendance_by_trainer": r.attendance_by_trainer,
    "weekday_slot_attendance": r.weekday_slot_attendance,
    "uncovered_visits": r.uncovered_visits,
    "progress_change": r.progress_change,
    "lapsing_members": r.lapsing_members,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(CASES[name](Tables(spark, root)), root, reference_sql(name))
