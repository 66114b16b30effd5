"""Data-quality checks over whole tables, and per-account row scoping.

Parquet enforces none of the schema's rules (required fields, allowed
values, unique and foreign keys, one open visit per member), so each rule is
a job that lists the rows breaking it. Every check is one scan per table;
several rules are evaluated together and exploded into one row per
violation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import (
    ALERT_TYPES, AS_OF, GENDERS, LIVE_SUBSCRIPTION, MEMBER_STATUSES, NOW, PLAN_STATUSES, ROLES,
    SUBSCRIPTION_STATUSES, TRAINER_STATUSES, VISIT_STATUSES,
)
from clubhouse.functions.components import connected_components
from clubhouse.functions import trim_unicode, utc_date, valid_time, wall_seconds
from clubhouse.tables import DOMAIN_TABLES, KEYS, Tables

# Required columns per table (the key column aside).
REQUIRED = {
    "plans": ["name", "duration_months", "price", "status"],
    "trainers": ["full_name", "hire_date", "status"],
    "members": ["full_name", "phone", "registration_date", "membership_status"],
    "subscriptions": ["member_id", "plan_id", "start_date", "end_date", "status"],
    "attendance": ["member_id", "check_in_date", "check_in_time", "status"],
    "alerts": ["member_id", "subscription_id", "alert_type", "days_left", "message", "alert_date", "is_read"],
    "progress": ["member_id", "recorded_date"],
    "accounts": ["email", "role"],
}

# Allowed values per column.
ALLOWED = {
    "plans": {"status": PLAN_STATUSES},
    "trainers": {"status": TRAINER_STATUSES},
    "members": {"gender": GENDERS, "membership_status": MEMBER_STATUSES},
    "subscriptions": {"status": SUBSCRIPTION_STATUSES},
    "attendance": {"status": VISIT_STATUSES},
    "alerts": {"alert_type": ALERT_TYPES, "is_read": (0, 1)},
    "accounts": {"role": ROLES},
}


def _ranges(table: str) -> dict[str, Column]:
    """Range rules as 'holds' predicates; NULL means undecidable, which passes."""
    c = F.col
    return {
        "plans": {"duration_months": c("duration_months") > 0, "price": c("price") >= 0},
        "progress": {"weight_kg": c("weight_kg") > 0, "body_fat_pct": c("body_fat_pct").between(0, 100)},
        "subscriptions": {"dates": c("start_date") <= c("end_date")},
    }.get(table, {})


def _violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return (df.select(F.col(KEYS[table]).alias("row_key"), F.explode(flags).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_key", "rule"))


def broken_rules(table: str) -> list[tuple[str, Column]]:
    """The table's required-field, allowed-value and range rules: (name, true where a row breaks it)."""
    rules = [(f"not_null:{col}", F.col(col).isNull()) for col in REQUIRED[table]]
    for col, allowed in ALLOWED.get(table, {}).items():
        rules.append((f"check:{col}", F.coalesce(~F.col(col).isin(*allowed), F.lit(False))))
    for col, holds in _ranges(table).items():
        rules.append((f"check:{col}", F.coalesce(~holds, F.lit(False))))
    return rules


def check_constraints(t: Tables) -> DataFrame:
    """One row per (table, key, rule) broken: 'not_null:<col>', 'check:<col>'
    and 'check:dates'."""
    parts = [_violations(t.get(table), table, broken_rules(table)) for table in DOMAIN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_COLUMNS = {
    "plans": ["plan_id", "name"],
    "trainers": ["trainer_id", "phone", "email"],
    "members": ["member_id", "phone", "email"],
    "subscriptions": ["subscription_id"],
    "attendance": ["attendance_id"],
    "alerts": ["alert_id"],
    "progress": ["progress_id"],
    "accounts": ["user_id", "email"],
}


def find_duplicates(t: Tables) -> DataFrame:
    """Values of key and unique columns that occur more than once, compared
    exactly as stored; NULLs never collide. All columns of all tables go
    through one aggregation."""
    parts = []
    for table, cols in UNIQUE_COLUMNS.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in cols])
        parts.append(t.get(table).select(F.lit(table).alias("table_name"), F.explode(pairs).alias("p"))
                     .select("table_name", "p.column_name", "p.value"))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return (allv.filter(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


REFERENCES = [
    ("subscriptions", "member_id", "members"),
    ("subscriptions", "plan_id", "plans"),
    ("subscriptions", "trainer_id", "trainers"),
    ("attendance", "member_id", "members"),
    ("alerts", "member_id", "members"),
    ("alerts", "subscription_id", "subscriptions"),
    ("progress", "member_id", "members"),
]


def find_orphans(t: Tables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent, for all seven
    references (anti joins)."""
    parts = []
    for child, fk, parent in REFERENCES:
        parents = t.get(parent).select(F.col(KEYS[parent]).alias(fk))
        orphans = (t.get(child).filter(F.col(fk).isNotNull()).select(KEYS[child], fk)
                   .join(parents, fk, "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.col(KEYS[child]).alias("child_key"),
                                    F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_open_visits(t: Tables) -> DataFrame:
    """Visits added after a member's first still-open visit, which the
    one-open-visit rule would have refused."""
    a = t.attendance
    first_open = (a.filter((F.col("status") == "Checked In") & F.col("check_out_time").isNull())
                  .groupBy("member_id").agg(F.min("attendance_id").alias("first_open_id")))
    return (a.select("attendance_id", "member_id").join(first_open, "member_id", "inner")
            .filter(F.col("attendance_id") > F.col("first_open_id"))
            .select("attendance_id", "member_id", "first_open_id"))


def visit_anomalies(t: Tables, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """One row per (visit, anomaly) among unreadable times, out before in,
    visits over 12 hours, contradictory status, future dates and stale open
    sessions. Each instant is computed once per row; the rules then only
    compare columns."""
    now_s = F.lit(int((now - dt.datetime(1970, 1, 1)).total_seconds()))
    a = t.attendance.select("attendance_id", "member_id", "status", "check_in_date", "check_out_time",
                            valid_time("check_in_time").alias("in_ok"), valid_time("check_out_time").alias("out_ok"),
                            wall_seconds("check_in_date", "check_in_time").alias("in_s"),
                            wall_seconds("check_out_date", "check_out_time").alias("out_s"))
    status, out_t, in_s, out_s = F.col("status"), F.col("check_out_time"), F.col("in_s"), F.col("out_s")
    both = in_s.isNotNull() & out_s.isNotNull()
    rules = [
        ("bad_check_in_time", ~F.col("in_ok")),
        ("bad_check_out_time", out_t.isNotNull() & ~F.col("out_ok")),
        ("out_before_in", both & (out_s < in_s)),
        ("over_12_hours", both & (out_s - in_s > 12 * 3600)),
        ("checked_out_without_time", (status == "Checked Out") & out_t.isNull()),
        ("checked_in_with_time", (status == "Checked In") & out_t.isNotNull()),
        ("future", F.col("check_in_date") > F.lit(as_of)),
        ("stale_open", (status == "Checked In") & out_t.isNull() & in_s.isNotNull() & (now_s - in_s > 12 * 3600)),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return a.select("attendance_id", "member_id", F.explode(flags).alias("anomaly"))


def subscription_overlaps(t: Tables) -> DataFrame:
    """Pairs of live subscriptions of one member whose inclusive date ranges
    share at least one day.

    Candidates meet only inside a calendar month both ranges cover (a range
    join by month buckets), and a pair is emitted in the month where the
    later of the two starts falls, so it appears once and members with long
    renewal chains only compare neighbouring terms."""
    live = (t.subscriptions.filter(F.col("status").isin(*LIVE_SUBSCRIPTION)
                                   & (F.col("start_date") <= F.col("end_date")))
            .select("member_id", "subscription_id", "start_date", "end_date"))
    months = live.withColumn("bucket", F.explode(F.sequence(F.trunc("start_date", "MM"), F.trunc("end_date", "MM"),
                                                            F.expr("INTERVAL 1 MONTH"))))
    a = months.alias("a")
    b = months.alias("b")
    pairs = a.join(b, (F.col("a.member_id") == F.col("b.member_id")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.subscription_id") < F.col("b.subscription_id")))
    lo = F.greatest("a.start_date", "b.start_date")
    hi = F.least("a.end_date", "b.end_date")
    return (pairs.filter((lo <= hi) & (F.col("a.bucket") == F.trunc(lo, "MM")))
            .select(F.col("a.member_id").alias("member_id"), F.col("a.subscription_id").alias("subscription_a"),
                    F.col("b.subscription_id").alias("subscription_b"),
                    (F.datediff(hi, lo) + 1).cast("int").alias("overlap_days")))


def dangling_accounts(t: Tables) -> DataFrame:
    """Accounts whose role and reference do not resolve, with the first problem."""
    trainers = t.trainers.select(F.col("trainer_id").alias("reference_id"), F.lit(True).alias("_t"))
    members = t.members.select(F.col("member_id").alias("reference_id"), F.lit(True).alias("_m"))
    a = (t.accounts.select("user_id", "role", "reference_id")
         .join(trainers.distinct(), "reference_id", "left").join(members.distinct(), "reference_id", "left"))
    role, ref = F.col("role"), F.col("reference_id")
    problem = (F.when(role.isin("Trainer", "Member") & ref.isNull(), "missing_reference")
               .when((role == "Trainer") & F.col("_t").isNull(), "unknown_trainer")
               .when((role == "Member") & F.col("_m").isNull(), "unknown_member")
               .when((role == "Admin") & ref.isNotNull(), "admin_with_reference")
               .when(role.isNull() | ~role.isin(*ROLES), "bad_role"))
    return (a.select("user_id", "role", "reference_id", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def duplicate_alerts(t: Tables) -> DataFrame:
    """(subscription, alert type) pairs held by two or more alerts."""
    return (t.alerts.groupBy("subscription_id", "alert_type")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.min("alert_id").alias("first_alert_id"),
                 F.max("alert_id").alias("last_alert_id"),
                 F.count_if(F.col("is_read") == 0).alias("unread_count"))
            .filter(F.col("alert_count") >= 2))


def alert_member_mismatch(t: Tables) -> DataFrame:
    """Alerts whose member differs from the member of their subscription."""
    subs = t.subscriptions.select("subscription_id", F.col("member_id").alias("subscription_member_id"))
    return (t.alerts.select("alert_id", "subscription_id", F.col("member_id").alias("alert_member_id"))
            .join(subs, "subscription_id", "inner")
            .filter(~F.col("alert_member_id").eqNullSafe(F.col("subscription_member_id")))
            .select("alert_id", "subscription_id", "alert_member_id", "subscription_member_id"))


def table_counts(t: Tables) -> DataFrame:
    """Row count of each of the eight domain tables (zero when empty)."""
    parts = [t.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                         "row_count")
             for name in DOMAIN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RESOURCES = ("directory", "profiles", "occupancy", "day_log", "plans", "trainers", "alerts", "reports")
TRAINER_RESOURCES = ("directory", "profiles", "occupancy", "day_log", "plans", "trainers")


def scope_rows(t: Tables) -> DataFrame:
    """Each account's scope per resource ('all', 'own' or 'none'). A data filter
    for building per-account views, not a security boundary."""
    known = t.members.select(F.col("member_id").alias("reference_id")).distinct().withColumn("_known", F.lit(True))
    a = t.accounts.select("user_id", "role", "reference_id").join(known, "reference_id", "left")
    a = a.select("user_id", "role", "reference_id", "_known",
                 F.explode(F.array(*[F.lit(r) for r in RESOURCES])).alias("resource"))
    role, res = F.col("role"), F.col("resource")
    own = (role == "Member") & (res == "profiles") & F.col("_known").isNotNull()
    scope = (F.when(role == "Admin", "all")
             .when((role == "Trainer") & res.isin(*TRAINER_RESOURCES), "all")
             .when(own, "own")
             .when((role == "Member") & res.isin("plans", "trainers"), "all")
             .otherwise("none"))
    return a.select("user_id", "resource", scope.alias("scope"),
                    F.when(F.coalesce(own, F.lit(False)), F.col("reference_id")).alias("own_member_id"))


def identity_keys(t: Tables) -> DataFrame:
    """(member_id, key) links: phone digits (a leading '2' country code dropped
    from 12 digits) and trimmed, lower-cased email."""
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    phone = F.when((F.length(digits) == 12) & digits.startswith("2"), F.substring(digits, 2, 11)).otherwise(digits)
    email = F.lower(trim_unicode(F.coalesce("email", F.lit(""))))
    keys = F.array(F.when(phone != "", F.concat(F.lit("p:"), phone)),
                   F.when(email != "", F.concat(F.lit("e:"), email)))
    return t.members.select("member_id", F.explode(F.array_compact(keys)).alias("key"))


def resolve_member_identities(t: Tables) -> DataFrame:
    """Members linked through shared phone or email keys, transitively. Each key
    links its members to the smallest of them, so a key that many members share
    makes as many links as it has members, and long chains need few rounds."""
    keys = identity_keys(t).distinct()
    smallest = keys.groupBy("key").agg(F.min("member_id").alias("first"))
    people = connected_components(keys.join(smallest, "key"), "member_id", "first")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "component").select(F.col("node").alias("member_id"), F.col("component").alias("person_id"), "group_size")


def access_mismatch(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Members whom the front desk refuses although a subscription covers
    ``as_of``, and members whom it admits without one. The desk looks only at
    the stored status: Expired and Inactive are refused."""
    today = F.lit(as_of)
    cover = (t.subscriptions.filter((F.col("status") != "Cancelled") & (F.col("start_date") <= today)).groupBy("member_id")
             .agg(F.max("end_date").alias("last_end_date")))
    refused, covered = F.coalesce(F.col("membership_status").isin("Expired", "Inactive"), F.lit(False)), F.coalesce(F.col("last_end_date") >= today, F.lit(False))
    problem = F.when(refused & covered, "refused_but_covered").when(~refused & ~covered, "admitted_but_uncovered")
    return (t.members.join(cover, "member_id", "left").select("member_id", "membership_status", problem.alias("problem"), "last_end_date")
            .filter("problem is not null"))


def reconcile_gate_visits(t: Tables) -> DataFrame:
    """Dates on which a member has visits at the desk but no entry at the gate, or the
    reverse, with their number. Covers the dates of the gate's feed. Both
    sides are counted by member and date before they are compared."""
    first, last = t.door_events.agg(F.min(utc_date(F.col("ts"))), F.max(utc_date(F.col("ts")))).first()
    desk = (t.attendance.filter(F.col("check_in_date").between(F.lit(first), F.lit(last))).groupBy("member_id", F.col("check_in_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("visits")))
    gate = (t.door_events.filter((F.col("event_type") == "in") & F.col("member_id").isNotNull())
            .groupBy("member_id", utc_date(F.col("ts")).alias("date")).agg(F.count_distinct("event_id").alias("entries")))
    return (desk.join(gate, ["member_id", "date"], "full").filter("visits is null or entries is null")
            .select("member_id", "date", F.when(F.col("entries").isNull(), "no_gate_entry").otherwise("no_desk_visit").alias("problem"),
                    F.coalesce("visits", "entries").alias("records")))


def shared_cards(t: Tables) -> DataFrame:
    """Members with visits that overlap in time, a sign of a card used by several people.

    Visits are first added up to their starts and ends by member and second, so that
    even a much-used account has few rows to put in order. A visit is alone
    if nobody else is inside when it starts and the next thing to happen is its end."""
    a = t.attendance.select("member_id", wall_seconds("check_in_date", "check_in_time").alias("begin"), wall_seconds("check_out_date", "check_out_time").alias("end"))
    moves = F.array(F.struct(F.col("begin").alias("second"), F.lit(1).alias("start"), F.lit(0).alias("stop")), F.struct(F.col("end").alias("second"), F.lit(0).alias("start"), F.lit(1).alias("stop")))
    seconds = a.filter("begin < end").select("member_id", F.inline(moves)).groupBy("member_id", "second").agg(F.sum("start").alias("starts"), F.sum("stop").alias("stops"))
    in_order = Window.partitionBy("member_id").orderBy("second")
    seconds = seconds.withColumns({"inside": F.sum(F.col("starts") - F.col("stops")).over(in_order), "next_stops": F.lead("stops").over(in_order)})
    alone = (F.col("inside") == 1) & (F.col("next_stops") > 0)
    date = F.date_from_unix_date(F.floor(F.col("second") / 86400).cast("int"))
    together = seconds.withColumn("together", F.when(alone, 0).otherwise(F.col("starts"))).withColumn("date", F.when(F.col("together") > 0, date))
    return (together.groupBy("member_id").agg(F.sum("together").alias("overlapping_visits"), F.max("inside").alias("most_at_once"),
                                              F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .filter("overlapping_visits > 0"))
