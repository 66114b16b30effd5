"""Physical plan checks: batch reports stay on the JVM, never build a
cartesian product, and limit per member before shuffling."""

import contextlib
import io

import pytest

from clubhouse.operators import directory, quality, reports
from clubhouse.tables import Tables
from helpers import data_dir

BATCH = [reports.peak_hours, reports.current_occupancy, reports.dashboard_stats, reports.attendance_by_plan,
         reports.attendance_by_trainer, reports.uncovered_visits, reports.visits_per_member,
         reports.lapsing_members, directory.member_directory, directory.member_profiles,
         quality.subscription_overlaps, quality.duplicate_open_visits, quality.find_orphans]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH, ids=lambda f: f.__name__)
def test_no_cartesian_no_python(spark, job):
    plan = plan_of(job(Tables(spark, data_dir("sf0.001"))))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_top_n_per_member_is_limited_before_the_shuffle(spark):
    plan = plan_of(directory.visit_history(Tables(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan


def test_dashboard_on_empty_tables(spark):
    rows = reports.dashboard_stats(Tables.of(spark)).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0, 0, "Quiet", "Green", 0, 0)]
