"""Attendance analytics: occupancy, visit logs, daily/weekly/monthly counts,
peak hours, per-member activity, and attribution of visits to plans and
trainers.

Design notes for scale. The visit table is by far the largest, and one
shared walk-in account can hold a large share of it. Every report therefore
aggregates visits by a key first (Spark combines map-side before the
shuffle, so a hot member costs one partial row per task), and only the small
aggregated result is joined to members, subscriptions, plans or trainers.
Range joins (a visit date inside a subscription's dates) run on visits
already reduced to distinct (member, date) pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF, LIVE_SUBSCRIPTION, NOW
from clubhouse.functions import (
    crowd_color, crowd_level, round_ratio, time_slot, wall_seconds,
)
from clubhouse.tables import Tables


def _now_seconds(now: dt.datetime):
    return F.lit(int((now - dt.datetime(1970, 1, 1)).total_seconds())).cast("bigint")


def trunc_div(x, d: int):
    """Integer division truncating toward zero."""
    return F.when(x >= 0, F.floor(x / d)).otherwise(-F.floor(-x / d)).cast("bigint")


def is_open():
    """A visit still inside: status 'Checked In' and no check-out time."""
    return (F.col("status") == "Checked In") & F.col("check_out_time").isNull()


def live_subscriptions(t: Tables) -> DataFrame:
    return t.subscriptions.filter(F.col("status").isin(*LIVE_SUBSCRIPTION))


def visit_counts(t: Tables, alias: str = "total_visits") -> DataFrame:
    """Visits per member_id; map-side combining makes a hot member cheap."""
    return t.attendance.groupBy("member_id").agg(F.count(F.lit(1)).alias(alias))


# --------------------------------------------------------------------------
# Occupancy and the day's log
# --------------------------------------------------------------------------

def current_occupancy(t: Tables, now: dt.datetime = NOW) -> DataFrame:
    """Visits open now, one row per (visit, live subscription of its member),
    with plan, trainer and whole minutes inside so far."""
    open_visits = t.attendance.filter(is_open()).select(
        "attendance_id", "member_id", "check_in_date", "check_in_time")
    members = t.members.select("member_id", "full_name", "phone", "membership_status")
    subs = live_subscriptions(t).select("member_id", "subscription_id", "plan_id", "trainer_id")
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"))
    trainers = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"))
    in_s = wall_seconds("check_in_date", "check_in_time")
    return (open_visits.join(members, "member_id", "inner")
            .join(subs, "member_id", "left")
            .join(plans, "plan_id", "left")
            .join(trainers, "trainer_id", "left")
            .select("attendance_id", "subscription_id", "member_id", "full_name", "phone",
                    "membership_status", "plan_name", "trainer_name", "check_in_date", "check_in_time",
                    trunc_div(_now_seconds(now) - in_s, 60).alias("duration_minutes"))
            .orderBy("check_in_time", "attendance_id", "subscription_id"))


def member_presence(t: Tables) -> DataFrame:
    """Every member with a flag: inside the gym now or not."""
    inside = t.attendance.filter(is_open()).select("member_id").distinct().withColumn("_in", F.lit(True))
    return (t.members.select("member_id").join(inside, "member_id", "left")
            .select("member_id", F.coalesce("_in", F.lit(False)).alias("inside")))


def day_attendance(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Every visit that began on ``as_of`` with member name and phone, newest id first."""
    visits = t.attendance.filter(F.col("check_in_date") == F.lit(as_of))
    members = t.members.select("member_id", "full_name", "phone")
    return (visits.join(members, "member_id", "inner")
            .select("attendance_id", "member_id", "full_name", "phone", "check_in_date", "check_in_time",
                    "check_out_date", "check_out_time", "status")
            .orderBy(F.desc("attendance_id")))


def dashboard_stats(t: Tables, as_of: dt.date = AS_OF, quiet_max: int = 15,
                    moderate_max: int = 30) -> DataFrame:
    """One row: member counts by status, people inside and the crowd label,
    check-ins today, active trainers. The three tables are tagged, stacked
    and counted in one global aggregate (one partial row per task), so an
    empty table still gives zeros."""
    src = F.col("src")
    stacked = (t.members.select(F.lit("m").alias("src"), F.col("membership_status").alias("v"),
                                F.lit(False).alias("open_now"), F.lit(False).alias("today"))
               .unionByName(t.attendance.select(F.lit("a").alias("src"), F.lit(None).cast("string").alias("v"),
                                                is_open().alias("open_now"),
                                                (F.col("check_in_date") == F.lit(as_of)).alias("today")))
               .unionByName(t.trainers.select(F.lit("t").alias("src"), F.col("status").alias("v"),
                                              F.lit(False).alias("open_now"), F.lit(False).alias("today"))))
    counts = stacked.agg(
        F.count_if(src == "m").alias("total_members"),
        F.count_if((src == "m") & (F.col("v") == "Active")).alias("active_members"),
        F.count_if((src == "m") & (F.col("v") == "Expiring Soon")).alias("expiring_soon"),
        F.count_if((src == "m") & (F.col("v") == "Expired")).alias("expired_members"),
        F.count_if((src == "a") & F.col("open_now")).alias("inside_gym"),
        F.count_if((src == "a") & F.col("today")).alias("today_check_ins"),
        F.count_if((src == "t") & (F.col("v") == "Active")).alias("total_trainers"))
    return counts.select("total_members", "active_members", "expiring_soon", "expired_members", "inside_gym",
                         crowd_level("inside_gym", quiet_max, moderate_max).alias("crowd_level"),
                         crowd_color("inside_gym", quiet_max, moderate_max).alias("crowd_color"),
                         "today_check_ins", "total_trainers")


def crowd_level_history(t: Tables, quiet_max: int = 15, moderate_max: int = 30) -> DataFrame:
    """Occupancy at every hour start between the first and last check-in date.

    Each visit contributes +1 at the first hour start at or after its check-in
    and -1 at the first hour start at or after its check-out; the per-hour sums
    are small (24 per calendar day) and a running sum over them gives the
    occupancy, so no visit is ever compared with every hour."""
    a = t.attendance.select(
        "check_in_date",
        wall_seconds("check_in_date", "check_in_time").alias("in_s"),
        wall_seconds("check_out_date", "check_out_time").alias("out_s"))
    a = a.filter(F.col("in_s").isNotNull())

    def ceil_hour(s):
        return (F.ceil(s / 3600) * 3600).cast("bigint")

    stays = a.filter(F.col("out_s").isNull() | (F.col("out_s") > F.col("in_s")))
    deltas = (stays.select(F.explode(F.array(
        F.struct(ceil_hour(F.col("in_s")).alias("h"), F.lit(1).alias("d")),
        F.when(F.col("out_s").isNotNull(),
               F.struct(ceil_hour(F.col("out_s")).alias("h"), F.lit(-1).alias("d"))))).alias("e"))
        .filter(F.col("e").isNotNull())
        .groupBy(F.col("e.h").alias("h")).agg(F.sum("e.d").alias("delta")))
    span = a.agg(F.min("check_in_date").alias("lo"), F.max("check_in_date").alias("hi"))
    grid = (span.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("day"))
            .select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
            .withColumn("h", F.unix_date("day").cast("bigint") * 86400 + F.col("hour") * 3600))
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    occ = F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint")
    return (grid.join(deltas, "h", "left")
            .select(F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"),
                                         F.lit(0), F.lit(0)).alias("hour_start"),
                    occ.alias("occupancy"))
            .select("hour_start", "occupancy",
                    crowd_level("occupancy", quiet_max, moderate_max).alias("level"),
                    crowd_color("occupancy", quiet_max, moderate_max).alias("color")))


# --------------------------------------------------------------------------
# Counts over time
# --------------------------------------------------------------------------

def daily_attendance(t: Tables, limit: int | None = 30) -> DataFrame:
    """Visits per check-in date with still-inside and completed counts, for the
    ``limit`` latest dates that had visits (all dates when None)."""
    out = F.col("check_out_time")
    df = (t.attendance.groupBy(F.col("check_in_date").alias("date"))
          .agg(F.count(F.lit(1)).alias("total_visitors"),
               F.count_if(out.isNull()).alias("currently_inside"),
               F.count_if(out.isNotNull()).alias("completed_visits"))
          .orderBy(F.desc("date")))
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must not be negative")
        df = df.limit(limit)
    return df


def week_start(d, iso: bool = False):
    """Monday on or before the date (ISO), or by default the Monday on or before
    the day before, giving Tuesday-to-Monday weeks."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d if iso else F.date_sub(d, 1), "week")


def weekly_attendance(t: Tables, iso: bool = False) -> DataFrame:
    return (t.attendance.groupBy(week_start("check_in_date", iso).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("total_visits"))
            .orderBy(F.desc("week_start")))


def monthly_attendance(t: Tables) -> DataFrame:
    """Per month: visits, distinct members, and visits per day that had visits."""
    return (t.attendance.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_visits"),
                 F.count_distinct("member_id").alias("unique_members_attending"),
                 F.count_distinct("check_in_date").alias("days"))
            .select("month", "total_visits", "unique_members_attending",
                    round_ratio("total_visits", "days", 1).alias("avg_daily_attendance"))
            .orderBy(F.desc("month")))


def visit_minutes():
    """Completed-visit length in seconds when both instants are valid."""
    in_s = wall_seconds("check_in_date", "check_in_time")
    out_s = wall_seconds("check_out_date", "check_out_time")
    return F.when(F.col("check_out_time").isNotNull(), out_s - in_s)


def peak_hours(t: Tables) -> DataFrame:
    """Check-ins and mean completed minutes (each visit truncated to whole
    minutes) per fixed time slot, busiest first."""
    mins = trunc_div(visit_minutes(), 60)
    return (t.attendance.select(time_slot("check_in_time").alias("time_slot"), mins.alias("m"))
            .groupBy("time_slot")
            .agg(F.count(F.lit(1)).alias("total_check_ins"), F.sum("m").alias("s"), F.count("m").alias("n"))
            .select("time_slot", "total_check_ins", round_ratio("s", "n", 0).alias("avg_duration_minutes"))
            .orderBy(F.desc("total_check_ins"), "time_slot"))


def weekday_slot_attendance(t: Tables) -> DataFrame:
    """Check-ins by ISO day of week and peak-hours slot."""
    return (t.attendance.groupBy((F.weekday("check_in_date") + 1).alias("weekday"),
                                 time_slot("check_in_time").alias("time_slot"))
            .agg(F.count(F.lit(1)).alias("total_check_ins"))
            .orderBy("weekday", "time_slot"))


# --------------------------------------------------------------------------
# Per-member activity
# --------------------------------------------------------------------------

def _named_members(t: Tables) -> DataFrame:
    return t.members.select("member_id", F.col("full_name").alias("member_name"))


def visits_per_member(t: Tables) -> DataFrame:
    """Lifetime visits for every member, zeros included, most first."""
    return (_named_members(t).join(visit_counts(t), "member_id", "left")
            .select("member_id", "member_name", F.coalesce("total_visits", F.lit(0)).alias("total_visits"))
            .orderBy(F.desc("total_visits"), "member_id"))


def most_active_members(t: Tables, top_n: int = 10) -> DataFrame:
    """The ``top_n`` members by lifetime visits, ties broken by member id."""
    if top_n is None or top_n < 0:
        raise ValueError("top_n must be a non-negative integer")
    top = (visit_counts(t).join(_named_members(t), "member_id", "inner")
           .orderBy(F.desc("total_visits"), "member_id").limit(top_n))
    w = Window.orderBy(F.desc("total_visits"), "member_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "member_name",
                      "total_visits")


def low_attendance(t: Tables, as_of: dt.date = AS_OF, threshold: int = 4, days: int = 30) -> DataFrame:
    """Members with fewer than ``threshold`` visits dated on or after
    ``as_of - days`` (no upper bound), zeros included, fewest first."""
    recent = (t.attendance.filter(F.col("check_in_date") >= F.date_sub(F.lit(as_of), days))
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("visits_count")))
    return (_named_members(t).join(recent, "member_id", "left")
            .select("member_id", "member_name", F.coalesce("visits_count", F.lit(0)).alias("visits_count"))
            .filter(F.col("visits_count") < threshold)
            .orderBy("visits_count", "member_id"))


def inactive_members(t: Tables, as_of: dt.date = AS_OF, days: int = 14) -> DataFrame:
    """Members who never came, or whose latest visit is ``days`` or more before
    ``as_of``; longest gap first, never-visited last."""
    last = t.attendance.groupBy("member_id").agg(F.max("check_in_date").alias("last_visit"))
    gap = F.datediff(F.lit(as_of), F.col("last_visit"))
    return (_named_members(t).join(last, "member_id", "left")
            .select("member_id", "member_name", "last_visit", gap.cast("int").alias("days_inactive"))
            .filter(F.col("days_inactive").isNull() | (F.col("days_inactive") >= days))
            .orderBy(F.desc_nulls_last("days_inactive"), "member_id"))


def visit_duration(t: Tables) -> DataFrame:
    """Mean completed-visit minutes (1 decimal) and completed-visit count per member."""
    secs = visit_minutes()
    per = (t.attendance.filter(F.col("check_out_time").isNotNull())
           .groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("completed_visits"), F.sum(secs).alias("s"), F.count(secs).alias("n")))
    return (per.join(_named_members(t), "member_id", "inner")
            .select("member_id", "member_name",
                    round_ratio(F.col("s"), F.col("n") * 60, 1).alias("avg_duration_minutes"),
                    "completed_visits")
            .orderBy(F.desc_nulls_last("avg_duration_minutes"), "member_id"))


def _member_day_visits(t: Tables) -> DataFrame:
    """Visits reduced to (member_id, check_in_date, visits): the input of every
    range join against subscriptions."""
    return t.attendance.groupBy("member_id", "check_in_date").agg(F.count(F.lit(1)).alias("visits"))


def attendance_by_plan(t: Tables) -> DataFrame:
    """Credit each visit to every subscription covering its date; visits and
    distinct members per plan."""
    subs = t.subscriptions.select("member_id", "plan_id", "start_date", "end_date")
    md = _member_day_visits(t)
    credited = md.join(subs, (md.member_id == subs.member_id)
                       & md.check_in_date.between(subs.start_date, subs.end_date), "inner")
    per_plan = (credited.groupBy(subs.plan_id)
                .agg(F.sum("visits").alias("total_visits"),
                     F.count_distinct(md.member_id).alias("distinct_members_attended")))
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"))
    return (per_plan.join(plans, "plan_id", "inner")
            .select("plan_id", "plan_name", F.col("total_visits").cast("bigint").alias("total_visits"),
                    "distinct_members_attended")
            .orderBy(F.desc("total_visits"), "plan_id"))


def attendance_by_trainer(t: Tables) -> DataFrame:
    """Per trainer, zeros included: lifetime visits of members holding an
    Active subscription with the trainer (once per such subscription), and
    how many such members."""
    assigned = (t.subscriptions.filter((F.col("status") == "Active") & F.col("trainer_id").isNotNull())
                .groupBy("trainer_id", "member_id").agg(F.count(F.lit(1)).alias("subs")))
    credited = assigned.join(visit_counts(t, "v"), "member_id", "left")
    per = (credited.groupBy("trainer_id")
           .agg(F.sum(F.col("subs") * F.coalesce("v", F.lit(0))).alias("tv"),
                F.count_distinct("member_id").alias("assigned_member_count")))
    return (t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"))
            .join(per, "trainer_id", "left")
            .select("trainer_id", "trainer_name",
                    F.coalesce("tv", F.lit(0)).cast("bigint").alias("total_visits_by_assigned_members"),
                    F.coalesce("assigned_member_count", F.lit(0)).cast("bigint").alias("assigned_member_count"))
            .orderBy(F.desc("total_visits_by_assigned_members"), "trainer_id"))


def uncovered_visits(t: Tables) -> DataFrame:
    """Visits on dates no non-cancelled subscription of the member covers, with
    the latest earlier end date and the days since it."""
    subs = (t.subscriptions.filter(F.col("status") != "Cancelled")
            .select("member_id", "start_date", "end_date"))
    days = t.attendance.select("member_id", "check_in_date").distinct()
    cover = (days.join(subs, "member_id", "left")
             .groupBy("member_id", "check_in_date")
             .agg(F.max(F.coalesce(F.col("check_in_date").between(F.col("start_date"), F.col("end_date")),
                                   F.lit(False))).alias("covered"),
                  F.max(F.when(F.col("end_date") < F.col("check_in_date"), F.col("end_date")))
                  .alias("last_end_date"))
             .filter(~F.col("covered")))
    return (t.attendance.select("attendance_id", "member_id", "check_in_date")
            .join(cover, ["member_id", "check_in_date"], "inner")
            .select("attendance_id", "member_id", "check_in_date", "last_end_date",
                    F.datediff("check_in_date", "last_end_date").cast("int").alias("days_since_end")))


def progress_change(t: Tables) -> DataFrame:
    """First and latest logged weight per member and the change between them."""
    p = t.progress.filter(F.col("weight_kg").isNotNull())
    first = F.min(F.struct(F.col("recorded_date"), F.col("progress_id"), F.col("weight_kg")))
    latest = F.max(F.struct(F.col("recorded_date"), F.col("progress_id"), F.col("weight_kg")))
    agg = p.groupBy("member_id").agg(first.alias("f"), latest.alias("l"), F.count(F.lit(1)).alias("logs"))
    return (agg.filter(F.col("logs") >= 2)
            .select("member_id", F.col("f.recorded_date").alias("first_date"),
                    F.col("f.weight_kg").alias("first_weight"), F.col("l.recorded_date").alias("latest_date"),
                    F.col("l.weight_kg").alias("latest_weight"),
                    F.round(F.col("l.weight_kg") - F.col("f.weight_kg"), 1).alias("change_kg"), "logs"))


def lapsing_members(t: Tables, as_of: dt.date = AS_OF, days: int = 14) -> DataFrame:
    """Members holding a live subscription that runs to ``as_of`` or later who
    have not visited for ``days`` days (or ever, up to ``as_of``)."""
    live = (live_subscriptions(t).filter(F.col("end_date") >= F.lit(as_of))
            .groupBy("member_id").agg(F.max("end_date").alias("live_end_date")))
    last = (t.attendance.filter(F.col("check_in_date") <= F.lit(as_of))
            .groupBy("member_id").agg(F.max("check_in_date").alias("last_visit")))
    gap = F.datediff(F.lit(as_of), F.col("last_visit")).cast("int")
    return (live.join(t.members.select("member_id", F.col("full_name").alias("member_name"), "phone"),
                      "member_id", "inner")
            .join(last, "member_id", "left")
            .select("member_id", "member_name", "phone", "last_visit", gap.alias("days_inactive"),
                    "live_end_date")
            .filter(F.col("days_inactive").isNull() | (F.col("days_inactive") >= days))
            .orderBy(F.desc_nulls_first("days_inactive"), "member_id"))
