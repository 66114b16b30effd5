"""Multi-step jobs built from the operators: bootstrapping a database from
raw tables, publishing the dashboard's report set, and applying the whole
change-request feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.defaults import ADMIN_EMAIL, AS_OF, NOW
from clubhouse.functions.ranking import global_positions
from clubhouse.operators import desk_replay, directory, front_desk, lifecycle, reports
from clubhouse.sources import tables_io
from clubhouse.sources.requests import parsed_once
from clubhouse.tables import DOMAIN_TABLES, Tables, conform


def _write_all(spark, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    for name in DOMAIN_TABLES:
        tables[name].write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    counts = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in DOMAIN_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def bootstrap_database(t: Tables, out_dir: str, as_of: dt.date = AS_OF,
                       admin_email: str = ADMIN_EMAIL) -> DataFrame:
    """A fresh database from the raw tables: typed load, one alert per
    subscription ending within seven days of ``as_of`` (ids in subscription
    order), the login roster, all written to ``out_dir``; returns row counts
    per table as verification."""
    typed = tables_io.typed_tables(t)
    alerts = lifecycle.alerts_for_new_subscriptions(t.subscriptions, as_of)
    alerts = lifecycle.number_alerts(alerts, ["subscription_id"], 0, as_of)
    accounts = lifecycle.provision_accounts(t, admin_email).withColumn(
        "created_at", F.to_timestamp_ntz(F.lit(as_of.isoformat())))
    typed["alerts"] = alerts
    typed["accounts"] = conform(accounts, "accounts")
    return _write_all(t.spark, typed, out_dir)


REPORTS = {
    "dashboard_stats": lambda t, a, n: reports.dashboard_stats(t, a),
    "current_occupancy": lambda t, a, n: reports.current_occupancy(t, n),
    "daily_attendance": lambda t, a, n: reports.daily_attendance(t),
    "weekly_attendance": lambda t, a, n: reports.weekly_attendance(t),
    "monthly_attendance": lambda t, a, n: reports.monthly_attendance(t),
    "peak_hours": lambda t, a, n: reports.peak_hours(t),
    "most_active_members": lambda t, a, n: reports.most_active_members(t),
    "low_attendance": lambda t, a, n: reports.low_attendance(t, a),
    "inactive_members": lambda t, a, n: reports.inactive_members(t, a),
    "visit_duration": lambda t, a, n: reports.visit_duration(t),
    "attendance_by_plan": lambda t, a, n: reports.attendance_by_plan(t),
    "attendance_by_trainer": lambda t, a, n: reports.attendance_by_trainer(t),
    "expiring_subscriptions": lambda t, a, n: directory.expiring_subscriptions(t, a),
    "alert_inbox": lambda t, a, n: directory.alert_inbox(t),
}


def publish_reports(t: Tables, out_dir: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """Compute the dashboard's reports for one ``as_of`` and ``now`` and write
    each as JSON lines (NULL fields kept) into ``out_dir/<report>``; returns
    the rows written per report."""
    spark = t.spark
    counts = []
    for name, build in REPORTS.items():
        path = f"{out_dir}/{name}"
        build(t, as_of, now).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
        counts.append((name, spark.read.text(path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


# What changes plans, trainers and records of people comes first, one kind after
# another. The front desk's daily requests then run in their true order.
PHASES = [
    ("create_plan", front_desk.create_plans), ("update_plan", front_desk.update_plans),
    ("create_trainer", front_desk.create_trainers), ("update_trainer", front_desk.update_trainers),
    ("register", front_desk.register_members), ("signup", front_desk.onboard_signups),
    ("update_member", front_desk.update_members), ("front_desk", desk_replay.work_through),
]


def apply_change_requests(t: Tables, out_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Apply all eleven kinds of change requests: changes to plans, trainers and
    people's records kind by kind, then status changes, renewals, check-ins and
    check-outs together in ``seq`` order. The rows that a step adds and changes
    are written to ``out_dir/<step>``, where the next step reads them. Returns
    one verdict per request: seq, kind, accepted, reason. The final tables are
    in ``out_dir/final``."""
    spark = t.spark
    cur = t.with_parsed_requests(parsed_once(t.change_requests))
    verdicts = []
    for i, (kind, job) in enumerate(PHASES):
        step = f"{out_dir}/{i:02d}-{kind}"
        takes_date = job in (front_desk.register_members, front_desk.onboard_signups,
                             front_desk.create_trainers, desk_replay.work_through)
        res = job(cur, as_of) if takes_date else job(cur)
        v = res.verdicts if "kind" in res.verdicts.columns else res.verdicts.withColumn("kind", F.lit(kind))
        v = v.select("seq", "kind", "accepted", "reason")
        res = replace(res, verdicts=v)
        lifecycle.commit(res, step)
        cur = lifecycle.committed(res, step).apply_to(cur)
        verdicts.append(f"{step}/verdicts")
    parsed = cur.change_requests.select("seq", "kind")
    known = spark.read.parquet(*verdicts).select("seq", "kind", "accepted", "reason")
    unknown = (parsed.join(known.select("seq"), "seq", "left_anti")
               .select("seq", "kind", F.lit(False).alias("accepted"), F.lit("unknown_kind").alias("reason")))
    for name in DOMAIN_TABLES:
        cur.get(name).write.mode("errorifexists").parquet(f"{out_dir}/final/{name}")
    return known.unionByName(unknown)
