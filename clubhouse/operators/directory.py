"""Directories and lookups: members with their live subscription, search,
full profiles with nested histories, plans, trainers, renewals' base row,
expiring subscriptions and the alert inbox."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.functions import ascii_lower
from clubhouse.functions.ranking import global_positions, grouped_positions
from clubhouse.operators.reports import live_subscriptions
from clubhouse.tables import Tables

DIRECTORY_COLUMNS = ["member_id", "full_name", "phone", "email", "date_of_birth", "gender", "address",
                     "registration_date", "membership_status", "subscription_id", "start_date", "end_date",
                     "subscription_status", "plan_name", "plan_id", "trainer_name", "trainer_id"]


def _ascii_fold(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def member_directory(t: Tables, status: str | None = None, plan_id: int | None = None,
                     trainer_id: int | None = None, query: str | None = None) -> DataFrame:
    """One row per (member, live subscription); members without one keep a row
    with NULL subscription columns. Filters are ANDed. ``query`` follows SQL
    LIKE '%query%' on name, phone or email: ASCII letters fold case, '%' and
    '_' are wildcards, and there is no escape character."""
    subs = live_subscriptions(t).select("member_id", "subscription_id", "start_date", "end_date",
                                        F.col("status").alias("subscription_status"), "plan_id", "trainer_id")
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"))
    trainers = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"))
    members = t.members
    if status is not None:
        members = members.filter(F.col("membership_status") == status)
    if query is not None:
        pattern = "%" + _ascii_fold(query).replace("\\", "\\\\") + "%"
        members = members.filter(ascii_lower("full_name").like(pattern) | ascii_lower("phone").like(pattern)
                                 | ascii_lower("email").like(pattern))
    df = (members.join(subs, "member_id", "left")
          .join(plans, "plan_id", "left")
          .join(trainers, "trainer_id", "left"))
    if plan_id is not None:
        df = df.filter(F.col("plan_id") == plan_id)
    if trainer_id is not None:
        df = df.filter(F.col("trainer_id") == trainer_id)
    return df.select(*DIRECTORY_COLUMNS).orderBy(F.desc("member_id"), "subscription_id")


def search_members(t: Tables, text: str = "sel", status: str = "All") -> DataFrame:
    """Literal, case-insensitive substring search over name, email and phone
    joined by spaces (so a match may span fields), plus a status filter."""
    d = member_directory(t)
    hay = F.lower(F.concat_ws(" ", F.coalesce("full_name", F.lit("")), F.coalesce("email", F.lit("")),
                              F.coalesce("phone", F.lit(""))))
    d = d.filter(F.contains(hay, F.lower(F.lit(text))))
    if status != "All":
        d = d.filter(F.col("membership_status") == status)
    return d.select("member_id", "subscription_id", "full_name", "phone", "email", "membership_status",
                    "plan_name", "trainer_name")


def trainer_clients(t: Tables, trainer_ids: list[int] | None = None) -> DataFrame:
    """Directory rows assigned to each trainer through a live subscription,
    matched by trainer id."""
    trainers = t.trainers.select("trainer_id")
    if trainer_ids is not None:
        trainers = trainers.filter(F.col("trainer_id").isin(list(trainer_ids)))
    return (member_directory(t).join(trainers, "trainer_id", "left_semi")
            .select("trainer_id", "member_id", "subscription_id", "full_name", "phone", "membership_status",
                    "plan_name", "end_date"))


VISIT_FIELDS = ["attendance_id", "check_in_date", "check_in_time", "check_out_date", "check_out_time", "status"]
PROGRESS_FIELDS = ["progress_id", "recorded_date", "weight_kg", "body_fat_pct", "notes"]


def visit_history(t: Tables, n: int = 20) -> DataFrame:
    """Each member's ``n`` visits with the highest ids, position 1 the highest.
    The filter on row_number lets Spark keep only n rows per member in each
    task before the shuffle, so a very busy account moves n rows, not all."""
    w = Window.partitionBy("member_id").orderBy(F.desc("attendance_id"))
    return (t.attendance.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("member_id", "attendance_id", F.col("position").cast("int").alias("position"),
                    *VISIT_FIELDS[1:]))


def progress_history(t: Tables, member_ids: list[int] | None = None) -> DataFrame:
    """Every progress log of the chosen members, latest date first. Positions
    come from range partitioning on (member, date, id), so a member with a
    very long history is spread over several tasks instead of one window."""
    p = t.progress
    if member_ids is not None:
        p = p.filter(F.col("member_id").isin(list(member_ids)))
    ranked = grouped_positions(p, "member_id", [F.desc("recorded_date"), F.desc("progress_id")])
    return ranked.select("member_id", "progress_id", F.col("position").cast("int").alias("position"),
                         "recorded_date", "weight_kg", "body_fat_pct", "notes")


def member_profiles(t: Tables, history: int = 20, member_ids: list[int] | None = None) -> DataFrame:
    """A full profile per member (or per member of ``member_ids``) with nested
    visit and progress histories.

    One aggregate over visits gives the count, the date of the highest visit
    id and the status of the lowest open visit; the history arrays are built
    from the top-``history`` visits only."""
    if member_ids is not None:
        keep = list(member_ids)
        t = t.with_tables(**{name: t.get(name).filter(F.col("member_id").isin(keep))
                             for name in ("members", "subscriptions", "attendance", "progress")})
    live = (live_subscriptions(t).groupBy("member_id")
            .agg(F.min(F.struct("subscription_id", "start_date", "end_date", "status", "plan_id",
                                "trainer_id")).alias("s"))
            .select("member_id", "s.subscription_id", "s.start_date", "s.end_date",
                    F.col("s.status").alias("subscription_status"), "s.plan_id", "s.trainer_id"))
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"), F.col("price").alias("plan_price"),
                           "duration_months")
    trainers = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"),
                                 F.col("specialization").alias("trainer_specialization"))
    visits = (t.attendance.groupBy("member_id")
              .agg(F.count(F.lit(1)).alias("total_visits"),
                   F.max(F.struct("attendance_id", "check_in_date")).alias("last"),
                   F.min(F.when(F.col("check_out_time").isNull(), F.struct("attendance_id", "status")))
                   .alias("open"))
              .select("member_id", "total_visits", F.col("last.check_in_date").alias("last_visit_date"),
                      F.col("open.status").alias("current_gym_status")))
    recent = (visit_history(t, history).groupBy("member_id")
              .agg(F.sort_array(F.collect_list(F.struct(*VISIT_FIELDS)), asc=False).alias("attendance_history")))
    logs = (t.progress.groupBy("member_id")
            .agg(F.collect_list(F.struct(F.struct("recorded_date", "progress_id").alias("k"),
                                         F.struct(*PROGRESS_FIELDS).alias("v"))).alias("p"))
            .select("member_id", F.transform(F.sort_array("p", asc=False), lambda x: x["v"]).alias("progress_logs")))
    empty_visits = F.array().cast("array<struct<attendance_id:bigint,check_in_date:date,check_in_time:string,"
                                  "check_out_date:date,check_out_time:string,status:string>>")
    empty_logs = F.array().cast("array<struct<progress_id:bigint,recorded_date:date,weight_kg:double,"
                                "body_fat_pct:double,notes:string>>")
    return (t.members.select("member_id", "full_name", "phone", "email", "membership_status")
            .join(live, "member_id", "left")
            .join(plans, "plan_id", "left")
            .join(trainers, "trainer_id", "left")
            .join(visits, "member_id", "left")
            .join(recent, "member_id", "left")
            .join(logs, "member_id", "left")
            .select("member_id", "full_name", "phone", "email", "membership_status", "subscription_id",
                    "start_date", "end_date", "subscription_status", "plan_name", "plan_price",
                    "duration_months", "trainer_name", "trainer_specialization",
                    F.coalesce("total_visits", F.lit(0)).alias("total_visits"), "last_visit_date",
                    "current_gym_status",
                    F.coalesce("attendance_history", empty_visits).alias("attendance_history"),
                    F.coalesce("progress_logs", empty_logs).alias("progress_logs")))


def plan_catalog(t: Tables) -> DataFrame:
    """All plans, cheapest first (ties by id), with their position."""
    return (global_positions(t.plans, ["price", "plan_id"], "position", partitions=1)
            .select("plan_id", F.col("position").cast("int").alias("position"), "name", "duration_months",
                    "price", "description", "status")
            .orderBy("position"))


def trainer_load(t: Tables) -> DataFrame:
    """Every trainer with the count of its 'Active' subscriptions."""
    n = (t.subscriptions.filter(F.col("status") == "Active")
         .groupBy("trainer_id").agg(F.count(F.lit(1)).alias("active_members_count")))
    return (t.trainers.drop("created_at").join(n, "trainer_id", "left")
            .select("trainer_id", "full_name", "phone", "email", "specialization", "hire_date", "status",
                    F.coalesce("active_members_count", F.lit(0)).alias("active_members_count"))
            .orderBy("trainer_id"))


def latest_subscription(t: Tables) -> DataFrame:
    """Each member's subscription with the latest start date (ties by highest
    id), any status. A max over structs is combined map-side, so it needs no
    sort of a member's whole history."""
    return (t.subscriptions.groupBy("member_id")
            .agg(F.max(F.struct("start_date", "subscription_id", "plan_id", "trainer_id", "end_date",
                                "status")).alias("s"))
            .select("member_id", "s.subscription_id", "s.plan_id", "s.trainer_id", "s.start_date",
                    "s.end_date", "s.status"))


def expiring_subscriptions(t: Tables, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Subscriptions ending by ``as_of + days`` (no lower bound, any status),
    with contact, plan, trainer and signed days remaining."""
    subs = t.subscriptions.filter(F.col("end_date") <= F.date_add(F.lit(as_of), days))
    members = t.members.select("member_id", F.col("full_name").alias("member_name"), "phone", "email",
                               "membership_status")
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"))
    trainers = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"))
    return (subs.join(members, "member_id", "inner").join(plans, "plan_id", "inner")
            .join(trainers, "trainer_id", "left")
            .select("subscription_id", "member_id", "member_name", "phone", "email", "plan_name",
                    "trainer_name", "start_date", "end_date",
                    F.datediff("end_date", F.lit(as_of)).cast("int").alias("days_remaining"),
                    F.col("status").alias("subscription_status"), "membership_status")
            .orderBy("days_remaining", "subscription_id"))


def alert_inbox(t: Tables, member_id: int | None = None) -> DataFrame:
    """Alerts of known members with name and phone: unread first, then fewest
    days left, then newest; ``position`` numbers that order from 1."""
    alerts = t.alerts
    if member_id is not None:
        alerts = alerts.filter(F.col("member_id") == member_id)
    members = t.members.select("member_id", F.col("full_name").alias("member_name"), "phone")
    joined = alerts.join(members, "member_id", "inner")
    ranked = global_positions(joined, [F.col("is_read"), F.col("days_left"), F.desc("alert_id")], "position")
    return (ranked.select("alert_id", "position", "member_id", "member_name", "phone", "alert_type",
                          "days_left", "message", "alert_date", "is_read")
            .orderBy("position"))
