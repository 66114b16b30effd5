"""Ready-to-run jobs: each takes a Spark session and the folder holding the
raw tables (``{root}/{table}.parquet``), and returns the job's DataFrame with
its default parameters. Use the operator modules directly to pass other
parameters or DataFrames already in hand."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from clubhouse.operators import business, desk_replay, directory, front_desk, handover, insights, lifecycle, merging, quality, reports
from clubhouse.plans import database
from clubhouse.session import fresh_dir
from clubhouse.sources import analyst_copy as analysts
from clubhouse.sources import month_sketches, requests, schema_load, tables_io, visit_table
from clubhouse.streaming import door
from clubhouse.tables import Tables


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return business.cohort_retention(_t(spark, root))


def plan_revenue_estimate(spark: SparkSession, root: str) -> DataFrame:
    return business.plan_revenue_estimate(_t(spark, root))


def trainer_utilization(spark: SparkSession, root: str) -> DataFrame:
    return business.trainer_utilization(_t(spark, root))


def membership_movement(spark: SparkSession, root: str) -> DataFrame:
    return business.membership_movement(_t(spark, root))


def access_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.access_mismatch(_t(spark, root))


def reconcile_gate_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_gate_visits(_t(spark, root))


def merge_member_records(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, merging.merge_member_records(_t(spark, root)), "merge")


def load_new_visits(spark: SparkSession, root: str) -> DataFrame:
    return visit_table.load_new_visits(_t(spark, root), fresh_dir(spark, "visit-table"))


def enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    return schema_load.enforce_schema(_t(spark, root), fresh_dir(spark, "schema-load"))


def shared_cards(spark: SparkSession, root: str) -> DataFrame:
    return quality.shared_cards(_t(spark, root))


def alert_response(spark: SparkSession, root: str) -> DataFrame:
    return business.alert_response(_t(spark, root))


def trainer_results(spark: SparkSession, root: str) -> DataFrame:
    return business.trainer_results(_t(spark, root))


def reassign_clients(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, handover.reassign_clients(_t(spark, root)), "handover")


def analyst_copy(spark: SparkSession, root: str) -> DataFrame:
    """Each run draws a new secret; call the library function to keep one."""
    return analysts.analyst_copy(_t(spark, root), fresh_dir(spark, "analysts"), secrets.token_hex())


def status_history(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "history")
    lifecycle.status_history(_t(spark, root), work).write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Attendance reports
def current_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return reports.current_occupancy(_t(spark, root))


def member_presence(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_presence(_t(spark, root))


def day_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.day_attendance(_t(spark, root))


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_stats(_t(spark, root))


def crowd_level(spark: SparkSession, root: str) -> DataFrame:
    return reports.crowd_level_history(_t(spark, root))


def daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_attendance(_t(spark, root))


def weekly_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_attendance(_t(spark, root))


def monthly_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_attendance(_t(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_hours(_t(spark, root))


def weekday_slot_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_slot_attendance(_t(spark, root))


def visits_per_member(spark: SparkSession, root: str) -> DataFrame:
    return reports.visits_per_member(_t(spark, root))


def most_active_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_active_members(_t(spark, root))


def low_attendance(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_attendance(_t(spark, root))


def inactive_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.inactive_members(_t(spark, root))


def visit_duration(spark: SparkSession, root: str) -> DataFrame:
    return reports.visit_duration(_t(spark, root))


def attendance_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.attendance_by_plan(_t(spark, root))


def attendance_by_trainer(spark: SparkSession, root: str) -> DataFrame:
    return reports.attendance_by_trainer(_t(spark, root))


def uncovered_visits(spark: SparkSession, root: str) -> DataFrame:
    return reports.uncovered_visits(_t(spark, root))


def progress_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.progress_change(_t(spark, root))


def lapsing_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.lapsing_members(_t(spark, root))


# Directories and lookups
def member_directory(spark: SparkSession, root: str) -> DataFrame:
    return directory.member_directory(_t(spark, root))


def search_members(spark: SparkSession, root: str) -> DataFrame:
    return directory.search_members(_t(spark, root))


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    return directory.member_profiles(_t(spark, root))


def visit_history(spark: SparkSession, root: str) -> DataFrame:
    return directory.visit_history(_t(spark, root))


def progress_history(spark: SparkSession, root: str) -> DataFrame:
    return directory.progress_history(_t(spark, root))


def plan_catalog(spark: SparkSession, root: str) -> DataFrame:
    return directory.plan_catalog(_t(spark, root))


def trainer_load(spark: SparkSession, root: str) -> DataFrame:
    return directory.trainer_load(_t(spark, root))


def trainer_clients(spark: SparkSession, root: str) -> DataFrame:
    return directory.trainer_clients(_t(spark, root))


def latest_subscription(spark: SparkSession, root: str) -> DataFrame:
    return directory.latest_subscription(_t(spark, root))


def expiring_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return directory.expiring_subscriptions(_t(spark, root))


def alert_inbox(spark: SparkSession, root: str) -> DataFrame:
    return directory.alert_inbox(_t(spark, root))


# Data quality and scoping
def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_t(spark, root))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_duplicates(_t(spark, root))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_orphans(_t(spark, root))


def duplicate_open_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_open_visits(_t(spark, root))


def visit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.visit_anomalies(_t(spark, root))


def subscription_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.subscription_overlaps(_t(spark, root))


def dangling_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_accounts(_t(spark, root))


def duplicate_alerts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_alerts(_t(spark, root))


def alert_member_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.alert_member_mismatch(_t(spark, root))


def resolve_member_identities(spark: SparkSession, root: str) -> DataFrame:
    return quality.resolve_member_identities(_t(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_counts(_t(spark, root))


def scope_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.scope_rows(_t(spark, root))


# Sources and sinks: each writes into a new folder under the session's
# checkpoint folder and returns what it wrote.
def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables_io.load_tables(_t(spark, root), fresh_dir(spark, "typed"))


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return tables_io.write_snapshot(_t(spark, root), fresh_dir(spark, "snapshot"))


def export_json(spark: SparkSession, root: str) -> DataFrame:
    return tables_io.export_json(_t(spark, root), fresh_dir(spark, "json"))


def parse_change_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.parse_change_requests(_t(spark, root).change_requests)


# Lifecycle jobs: each writes its new tables and verdicts into a new folder
# under the session's checkpoint folder and returns the verdicts.
def _commit(spark: SparkSession, result: lifecycle.JobResult, purpose: str) -> DataFrame:
    return lifecycle.commit(result, fresh_dir(spark, purpose))


def alerts_for_new_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.alerts_for_new_subscriptions(_t(spark, root).subscriptions)


def expiry_sweep(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, lifecycle.expiry_sweep(_t(spark, root)), "sweep")


def sweep_backfill(spark: SparkSession, root: str) -> DataFrame:
    t, work = _t(spark, root), fresh_dir(spark, "backfill")
    transitions = lifecycle.sweep_backfill(t, work)
    after = lifecycle.backfilled_tables(t, work)
    for name in ("subscriptions", "members", "alerts"):
        after.get(name).write.parquet(f"{work}/final/{name}")
    return transitions


def provision_accounts(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.provision_accounts(_t(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycle.assign_ids(t.change_requests.select("seq"), ["seq"], lifecycle.max_id(t.attendance, "attendance_id"))


def membership_spells(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.membership_spells(_t(spark, root))


def register_members(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.register_members(_t(spark, root)), "register")


def renew_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.renew_subscriptions(_t(spark, root)), "renew")


def check_in(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.check_in(_t(spark, root)), "check-in")


def check_out(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.check_out(_t(spark, root)), "check-out")


def front_desk_visits(spark: SparkSession, root: str) -> DataFrame:
    done = _commit(spark, desk_replay.work_through(_t(spark, root)), "front-desk")
    return done.filter(done["kind"].isin("check_in", "check_out"))


def update_members(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.update_members(_t(spark, root)), "update-members")


def set_member_status(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.set_member_status(_t(spark, root)), "member-status")


def create_plans(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.create_plans(_t(spark, root)), "create-plans")


def update_plans(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.update_plans(_t(spark, root)), "update-plans")


def create_trainers(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.create_trainers(_t(spark, root)), "create-trainers")


def update_trainers(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.update_trainers(_t(spark, root)), "update-trainers")


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    return front_desk.validate_signups(_t(spark, root))


def onboard_signups(spark: SparkSession, root: str) -> DataFrame:
    return _commit(spark, front_desk.onboard_signups(_t(spark, root)), "signups")


# Streaming jobs: each runs its stream over everything available into new
# folders under the session's checkpoint folder, then returns what it wrote.
def _tracked(spark: SparkSession, root: str) -> str:
    work = fresh_dir(spark, "visits")
    door.track_visits(door.stream_table(spark, root, "door_events"), _t(spark, root).members,
                      f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def track_visits(spark: SparkSession, root: str) -> DataFrame:
    return door.read_visits(spark, _tracked(spark, root))


def door_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return door.read_rejects(spark, _tracked(spark, root))


def live_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return door.live_occupancy(door.read_visits(spark, _tracked(spark, root)))


def gate_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "gates")
    door.gate_traffic_hourly(door.stream_table(spark, root, "door_events"), f"{work}/out", f"{work}/checkpoint")
    return door.read_gate_traffic(spark, f"{work}/out", f"{work}/checkpoint")


def land_door_events(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "landed")
    door.land_door_events(door.stream_table(spark, root, "door_events"), f"{work}/out", f"{work}/checkpoint")
    return door.read_landed(spark, f"{work}/out")


def stream_expiry_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream-alerts")
    door.stream_expiry_alerts(door.stream_table(spark, root, "subscriptions"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("subscription_id", "member_id", "alert_type", "days_left",
                                                    "message", "alert_date", "is_read")


def stream_change_requests(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream-requests")
    door.stream_change_requests(door.stream_table(spark, root, "change_requests"), f"{work}/out",
                                f"{work}/checkpoint")
    return door.read_routed_requests(spark, f"{work}/out")


# Estimates and models
def approx_monthly_unique_members(spark: SparkSession, root: str) -> DataFrame:
    return month_sketches.monthly_unique_members(_t(spark, root), fresh_dir(spark, "month-sketches"))


def visit_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return insights.visit_duration_quantiles(_t(spark, root))


def frequent_visitors(spark: SparkSession, root: str) -> DataFrame:
    return insights.frequent_visitors(_t(spark, root))


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return insights.churn_risk_model(_t(spark, root))


def occupancy_forecast(spark: SparkSession, root: str) -> DataFrame:
    return insights.occupancy_forecast(_t(spark, root))


# Multi-step jobs
def bootstrap_database(spark: SparkSession, root: str) -> DataFrame:
    return database.bootstrap_database(_t(spark, root), fresh_dir(spark, "bootstrap"))


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    return database.publish_reports(_t(spark, root), fresh_dir(spark, "reports"))


def apply_change_requests(spark: SparkSession, root: str) -> DataFrame:
    return database.apply_change_requests(_t(spark, root), fresh_dir(spark, "apply"))
