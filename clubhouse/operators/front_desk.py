"""Front-desk change requests applied as batch jobs.

Each job takes the tables and the change-request feed, judges every request
of its kind in arrival (``seq``) order, and returns a ``JobResult``: one
verdict row per request (accepted, or the first reason it fails) and the rows
it adds and changes. New ids continue above each table's largest id in ``seq`` order of
the accepted requests (``global_positions``). Checks against earlier
requests of the same batch use map-side minima per key, or the round-based
``first_claims`` when acceptance of an earlier request matters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF, GENDERS, MEMBER_STATUSES, PLAN_STATUSES, ROLES, TRAINER_STATUSES
from clubhouse.functions import add_months_capped, blank_to_null, hms, trim_unicode, utc_date, utc_day_seconds
from clubhouse.functions.ranking import global_positions, grouped_positions
from clubhouse.operators.claims import first_claims
from clubhouse.operators.directory import latest_subscription
from clubhouse.operators.lifecycle import JobResult, alerts_for_new_subscriptions, max_id, number_alerts
from clubhouse.session import materialize
from clubhouse.sources.requests import parsed_once
from clubhouse.sources.tables_io import birth_date
from clubhouse.tables import Tables


def requests_of(t: Tables, kind: str) -> DataFrame:
    """The parsed requests of one kind, materialised once: every verdict and
    table the job derives reads them, and a short plan keeps the optimizer
    from re-deriving the parse rules in each branch."""
    if t.parsed_requests is not None:
        return t.parsed_requests.filter(F.col("kind") == kind)
    return parsed_once(t.change_requests.filter(F.col("kind") == kind))


def stamp_date(ts="received_at") -> Column:
    """Date of an instant read as a UTC wall clock."""
    return utc_date(F.col(ts) if isinstance(ts, str) else ts)


def stamp_time(ts="received_at") -> Column:
    """HH:mm:ss of an instant read as a UTC wall clock (seconds truncated)."""
    return hms(utc_day_seconds(F.col(ts) if isinstance(ts, str) else ts))


def stamp_ntz(ts="received_at") -> Column:
    secs = utc_day_seconds(F.col(ts) if isinstance(ts, str) else ts)
    d = stamp_date(ts)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), (secs / 3600).cast("int"),
                                ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def _mark_later(df: DataFrame, key: str, eligible: Column, name: str) -> DataFrame:
    """Add ``name``: true for eligible rows whose ``key`` already appeared on an
    eligible row with a smaller seq (the first such row stays false)."""
    firsts = (df.filter(eligible & F.col(key).isNotNull()).groupBy(key)
              .agg(F.min("seq").alias(f"_first_{name}")))
    return (df.join(firsts, key, "left")
            .withColumn(name, F.coalesce(eligible & (F.col("seq") > F.col(f"_first_{name}")), F.lit(False)))
            .drop(f"_first_{name}"))


def _trainers_allowed(t: Tables, require_active: bool) -> DataFrame:
    """Trainers a request may name: any existing one, or only Active ones
    when ``require_active`` is set."""
    tr = t.trainers
    return tr.filter(F.col("status") == "Active") if require_active else tr


def _verdict(reason: Column) -> list[Column]:
    return [(reason.isNull()).alias("accepted"), reason.alias("reason")]


# --------------------------------------------------------------------------
# Registration and renewal
# --------------------------------------------------------------------------

def register_members(t: Tables, as_of: dt.date = AS_OF, require_active_trainer: bool = False) -> JobResult:
    """Register members: an Active plan, an existing trainer when one is given,
    and a phone and email (trimmed; blank email means none) unused by members
    and by earlier requests that passed the previous checks. Accepted
    requests add an Active member and a subscription from ``as_of``."""
    r = requests_of(t, "register").withColumns({
        "phone_t": trim_unicode("phone"), "email_t": blank_to_null("email"), "full_name": trim_unicode("full_name")})
    plans = t.plans.select("plan_id", F.col("status").alias("_plan_status"), F.col("duration_months").alias("_dur"))
    r = (r.join(plans, "plan_id", "left")
         .join(_flag(_trainers_allowed(t, require_active_trainer), "trainer_id", "_trainer_ok"), "trainer_id", "left")
         .join(_flag(t.members.select(F.col("phone").alias("phone_t")), "phone_t", "_phone_taken"), "phone_t", "left")
         .join(_flag(t.members.select(F.col("email").alias("email_t")), "email_t", "_email_taken"), "email_t", "left"))
    reason = (F.when(~F.col("valid"), "invalid")
              .when(F.coalesce(F.col("_plan_status") != "Active", F.lit(True)), "plan")
              .when(F.col("trainer_id").isNotNull() & F.col("_trainer_ok").isNull(), "trainer"))
    r = r.withColumn("_r", reason)
    r = _mark_later(r, "phone_t", F.col("_r").isNull(), "_phone_later")
    r = r.withColumn("_r", F.when(F.col("_r").isNull() & (F.col("_phone_taken").isNotNull() | F.col("_phone_later")),
                                  "phone").otherwise(F.col("_r")))
    r = _mark_later(r, "email_t", F.col("_r").isNull(), "_email_later")
    r = materialize(r.withColumn("_r", F.when(F.col("_r").isNull() & (F.col("_email_taken").isNotNull() | F.col("_email_later")),
                                  "email").otherwise(F.col("_r"))))
    accepted = global_positions(r.filter(F.col("_r").isNull()), ["seq"], "_rank")
    mm, ms = max_id(t.members, "member_id"), max_id(t.subscriptions, "subscription_id")
    accepted = accepted.withColumns({
        "member_id": F.col("_rank") + mm, "subscription_id": F.col("_rank") + ms,
        "start_date": F.lit(as_of), "end_date": add_months_capped(F.lit(as_of), F.col("_dur")),
        "created_at": stamp_ntz()})
    verdicts = (r.filter(F.col("_r").isNotNull()).select("seq", *_verdict(F.col("_r")),
                                                        F.lit(None).cast("bigint").alias("member_id"),
                                                        F.lit(None).cast("bigint").alias("subscription_id"),
                                                        F.lit(None).cast("date").alias("start_date"),
                                                        F.lit(None).cast("date").alias("end_date"))
                .unionByName(accepted.select("seq", F.lit(True).alias("accepted"),
                                             F.lit(None).cast("string").alias("reason"), "member_id",
                                             "subscription_id", "start_date", "end_date")))
    new_members = accepted.select("member_id", "full_name", F.col("phone_t").alias("phone"),
                                  F.col("email_t").alias("email"), "date_of_birth", "gender", "address",
                                  F.lit(as_of).alias("registration_date"),
                                  F.lit("Active").alias("membership_status"), "created_at")
    new_subs = accepted.select("subscription_id", "member_id", "plan_id", "trainer_id", "start_date", "end_date",
                               F.lit("Active").alias("status"), "created_at")
    alerts = alerts_for_new_subscriptions(new_subs, as_of)
    new_alerts = number_alerts(alerts, ["subscription_id"], max_id(t.alerts, "alert_id"), as_of)
    return JobResult(verdicts.orderBy("seq"), t, added={"members": new_members, "subscriptions": new_subs, "alerts": new_alerts})


def _renewal(state: Column, request: Column, as_of: dt.date) -> Column:
    """One renewal applied to ``state``: ``cur``, the member's subscription so far
    (null if there is none), and ``done``, the verdicts of earlier renewals."""
    cur = state.getField("cur")
    plan = F.when(request.getField("plan").getField("id").isNotNull(), request.getField("plan")).otherwise(cur.getField("plan"))
    trainer = F.coalesce(request.getField("trainer_id"), cur.getField("trainer_id"))
    reason = (F.when(cur.isNull(), "no_subscription")
              .when(~F.coalesce(plan.getField("active"), F.lit(False)), "plan")
              .when(request.getField("trainer_id").isNotNull() & ~request.getField("trainer_ok"), "trainer"))
    start = F.greatest(F.date_add(cur.getField("end_date"), 1), F.lit(as_of))
    end = add_months_capped(start, plan.getField("months"))
    verdict = F.struct(
        request.getField("seq").alias("seq"), reason.isNull().alias("accepted"), reason.alias("reason"),
        cur.getField("id").alias("prior_id"), cur.getField("seq").alias("prior_seq"),
        F.when(cur.isNotNull(), plan.getField("id")).alias("plan_id"),
        F.when(cur.isNotNull(), trainer).alias("trainer_id"),
        F.when(reason.isNull(), start).alias("start_date"), F.when(reason.isNull(), end).alias("end_date"))
    renewed = F.struct(F.lit(None).cast("bigint").alias("id"), request.getField("seq").alias("seq"), plan.alias("plan"),
                       trainer.alias("trainer_id"), start.alias("start_date"), end.alias("end_date"))
    follows = reason.isNull() & F.coalesce(start >= cur.getField("start_date"), F.lit(True))
    return F.struct(F.when(follows, renewed).otherwise(cur).alias("cur"),
                    F.concat(state.getField("done"), F.array(verdict)).alias("done"))


#: So many renewals of one member are decided in one row.
RENEWALS_AT_ONCE = 1000
_RENEWAL_STATE = ("struct<cur: struct<id: bigint, seq: bigint, plan: struct<id: bigint, active: boolean, months: int>, trainer_id: bigint, "
                  "start_date: date, end_date: date>, done: array<struct<seq: bigint, accepted: boolean, reason: string, prior_id: bigint, "
                  "prior_seq: bigint, plan_id: bigint, trainer_id: bigint, start_date: date, end_date: date>>>")


def renew_subscriptions(t: Tables, as_of: dt.date = AS_OF, require_active_trainer: bool = False) -> JobResult:
    """Renew subscriptions, chaining several renewals of one member in seq
    order: each starts the day after the prior's end (or on ``as_of`` if that
    end has passed), inherits plan and trainer unless given, expires its
    prior and makes the member Active.

    A member's renewals depend on one another, so they are folded in order, as
    column expressions over the member's requests of this batch. Members with more
    than ``RENEWALS_AT_ONCE`` go on from where they were in further passes."""
    r = requests_of(t, "renew")
    plans = t.plans.select("plan_id", (F.col("status") == "Active").alias("active"), F.col("duration_months").alias("months"))
    plan = F.struct(F.col("plan_id").alias("id"), "active", "months").alias("plan")
    requests = (r.filter("valid").select("seq", "member_id", "plan_id", "trainer_id").join(plans, "plan_id", "left")
                .join(_flag(_trainers_allowed(t, require_active_trainer), "trainer_id", "trainer_ok"), "trainer_id", "left")
                .select("seq", "member_id", F.struct("seq", plan, "trainer_id", F.coalesce("trainer_ok", F.lit(False)).alias("trainer_ok")).alias("request")))
    requests = grouped_positions(requests, "member_id", ["seq"]).withColumn("turn", F.floor((F.col("position") - 1) / RENEWALS_AT_ONCE))
    prior = (latest_subscription(t).join(plans, "plan_id", "left")
             .select("member_id", F.struct(F.col("subscription_id").alias("id"), F.lit(None).cast("bigint").alias("seq"), plan, "trainer_id",
                                           "start_date", "end_date").alias("cur")))
    before = F.struct(F.col("cur"), F.array().alias("done")).cast(_RENEWAL_STATE)
    parts = []
    for turn in range((requests.agg(F.max("turn")).first()[0] or 0) + 1):
        batch = requests.filter(F.col("turn") == turn).groupBy("member_id").agg(F.sort_array(F.collect_list("request")).alias("requests"))
        after = materialize(batch.join(prior, "member_id", "left").select("member_id", F.aggregate(
            "requests", before, lambda state, request: _renewal(state, request, as_of).cast(_RENEWAL_STATE)).alias("state")))
        parts.append(after.select("member_id", F.inline("state.done")))
        prior = after.select("member_id", "state.cur")
    folded = reduce(DataFrame.unionByName, parts)
    ms = max_id(t.subscriptions, "subscription_id")
    acc = global_positions(folded.filter("accepted"), ["seq"], "_rank").withColumn("subscription_id",
                                                                                   F.col("_rank") + ms)
    ids = acc.select(F.col("seq").alias("prior_seq"), F.col("subscription_id").alias("_prior_new"))
    decided = (folded.join(acc.select("seq", "subscription_id"), "seq", "left")
               .join(ids, "prior_seq", "left")
               .withColumn("prior_subscription_id", F.coalesce("prior_id", "_prior_new")))
    invalid = r.filter(~F.col("valid")).select("seq", F.lit(False).alias("accepted"), F.lit("invalid").alias("reason"),
                                               "member_id")
    cols = ["seq", "accepted", "reason", "member_id", "prior_subscription_id", "subscription_id", "plan_id",
            "trainer_id", "start_date", "end_date"]
    verdicts = decided.select(*cols).unionByName(invalid, allowMissingColumns=True).select(*cols).orderBy("seq")

    accepted = decided.filter("accepted")
    expired_old = accepted.select(F.col("prior_id").alias("subscription_id")).filter("subscription_id IS NOT NULL")
    expired_new = accepted.select(F.col("prior_seq").alias("seq")).filter("seq IS NOT NULL").withColumn("_exp", F.lit(True))
    old = t.subscriptions.join(expired_old, "subscription_id", "left_semi").withColumn("status", F.lit("Expired"))
    new_subs = (accepted.join(expired_new.distinct(), "seq", "left")
                .join(r.select("seq", "received_at"), "seq")
                .select("subscription_id", "member_id", "plan_id", "trainer_id", "start_date", "end_date",
                        F.when(F.col("_exp").isNotNull(), "Expired").otherwise("Active").alias("status"),
                        stamp_ntz().alias("created_at")))
    members = t.members.join(accepted, "member_id", "left_semi").withColumn("membership_status", F.lit("Active"))
    alerts = alerts_for_new_subscriptions(new_subs, as_of)
    new_alerts = number_alerts(alerts, ["subscription_id"], max_id(t.alerts, "alert_id"), as_of)
    return JobResult(verdicts, t, added={"subscriptions": new_subs, "alerts": new_alerts}, changed={"subscriptions": old, "members": members})


# --------------------------------------------------------------------------
# Check-in and check-out
# --------------------------------------------------------------------------

def _open_visits(t: Tables) -> DataFrame:
    return t.attendance.filter((F.col("status") == "Checked In") & F.col("check_out_time").isNull())


def check_in(t: Tables) -> JobResult:
    """Open a visit per accepted check-in: the member must exist, not be
    Expired or Inactive, and not be inside already (an open visit, or an
    earlier accepted check-in of this batch)."""
    r = requests_of(t, "check_in")
    members = t.members.select("member_id", F.col("membership_status").alias("_ms"), F.lit(True).alias("_known"))
    inside = _flag(_open_visits(t), "member_id", "_inside")
    r = r.join(members, "member_id", "left").join(inside, "member_id", "left")
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown_member")
              .when(F.col("_ms").isin("Expired", "Inactive"), "blocked")
              .when(F.col("_inside").isNotNull(), "already_inside"))
    r = r.withColumn("_r", reason)
    r = _mark_later(r, "member_id", F.col("_r").isNull(), "_again")
    r = materialize(r.withColumn("_r", F.when(F.col("_again"), "already_inside").otherwise(F.col("_r"))))
    ma = max_id(t.attendance, "attendance_id")
    acc = (global_positions(r.filter(F.col("_r").isNull()), ["seq"], "_rank")
           .withColumns({"attendance_id": F.col("_rank") + ma, "check_in_date": stamp_date(),
                         "check_in_time": stamp_time(), "created_at": stamp_ntz()}))
    cols = ["seq", "accepted", "reason", "member_id", "attendance_id", "check_in_date", "check_in_time"]
    verdicts = (r.filter(F.col("_r").isNotNull()).select("seq", *_verdict(F.col("_r")), "member_id")
                .unionByName(acc.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                                        "member_id", "attendance_id", "check_in_date", "check_in_time"),
                             allowMissingColumns=True)
                .select(*cols).orderBy("seq"))
    visits = acc.select("attendance_id", "member_id", "check_in_date", "check_in_time",
                        F.lit("Checked In").alias("status"), "created_at")
    return JobResult(verdicts, t, added={"attendance": visits})


def check_out(t: Tables) -> JobResult:
    """Close visits: by attendance id (which alone decides when given; the
    visit must be 'Checked In'), else all of a member's open visits. Each
    visit is closed by the earliest request that targets it, so a later
    request finds it closed; a request closing nothing is 'no_match'."""
    r = requests_of(t, "check_out").withColumns({"_d": stamp_date(), "_t": stamp_time()})
    by_id = r.filter(F.col("valid") & F.col("attendance_id").isNotNull())
    by_member = r.filter(F.col("valid") & F.col("attendance_id").isNull())
    a = t.attendance.select("attendance_id", "member_id", "status", "check_out_time")
    id_first = by_id.groupBy("attendance_id").agg(F.min("seq").alias("_s_id"))
    member_first = by_member.groupBy("member_id").agg(F.min("seq").alias("_s_m"))
    targets = (a.filter(F.col("status") == "Checked In")
               .join(id_first, "attendance_id", "left")
               .join(member_first, "member_id", "left")
               .withColumn("_s_m", F.when(F.col("check_out_time").isNull(), F.col("_s_m")))
               .withColumn("closer", F.least("_s_id", "_s_m"))
               .filter(F.col("closer").isNotNull())
               .select("attendance_id", "closer"))
    closed = materialize(targets.join(r.select(F.col("seq").alias("closer"), "_d", "_t"), "closer")
              .select(F.col("closer").alias("seq"), "attendance_id", F.col("_d").alias("check_out_date"),
                      F.col("_t").alias("check_out_time")))
    closing = closed.select("seq").distinct()
    rejected = (r.join(closing, "seq", "left_anti")
                .select("seq", F.lit(False).alias("accepted"),
                        F.when(~F.col("valid"), "invalid").otherwise("no_match").alias("reason"),
                        F.lit(None).cast("bigint").alias("attendance_id"),
                        F.lit(None).cast("date").alias("check_out_date"),
                        F.lit(None).cast("string").alias("check_out_time")))
    verdicts = (closed.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                              "attendance_id", "check_out_date", "check_out_time")
                .unionByName(rejected).orderBy("seq", "attendance_id"))
    visits = (t.attendance.drop("check_out_date", "check_out_time").join(closed.drop("seq").distinct(), "attendance_id")
              .withColumn("status", F.lit("Checked Out")))
    return JobResult(verdicts, t, changed={"attendance": visits})


# --------------------------------------------------------------------------
# Profile, status, plan and trainer maintenance
# --------------------------------------------------------------------------

def _others_hold(table: DataFrame, key_col: str, owner_col: str, value: Column, owner: Column,
                 r: DataFrame, name: str) -> DataFrame:
    """Flag ``name``: the starting table holds ``value`` for an owner other
    than ``owner`` (count and smallest owner per value, aggregated map-side)."""
    held = (table.filter(F.col(key_col).isNotNull()).groupBy(F.col(key_col).alias(f"_k_{name}"))
            .agg(F.count(F.lit(1)).alias(f"_n_{name}"), F.min(owner_col).alias(f"_o_{name}")))
    j = r.join(held, value == F.col(f"_k_{name}"), "left").drop(f"_k_{name}")
    flag = F.coalesce((F.col(f"_n_{name}") > 1) | ~F.col(f"_o_{name}").eqNullSafe(owner), F.lit(False))
    return j.withColumn(name, F.col(f"_n_{name}").isNotNull() & flag).drop(f"_n_{name}", f"_o_{name}")


def _latest_wins(table: DataFrame, accepted: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The rows of ``table`` that accepted requests change, with ``fields`` from the highest seq per key."""
    last = (accepted.groupBy(key).agg(F.max(F.struct("seq", *fields)).alias("_u"))
            .select(key, *[F.col(f"_u.{f}").alias(f) for f in fields]))
    return table.drop(*fields).join(last, key)


def update_members(t: Tables) -> JobResult:
    """Overwrite name, phone, email, address and gender (trimmed, blank as
    NULL, omitted as NULL); refuse unknown members, missing name or phone, a
    gender outside the allowed set, and a phone or email held by another
    member or set by an earlier accepted update of another member."""
    fields = ["full_name", "phone", "email", "address", "gender"]
    r = requests_of(t, "update_member").withColumns({f: blank_to_null(f) for f in fields})
    r = r.join(_flag(t.members, "member_id", "_known"), "member_id", "left")
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown_member")
              .when(F.col("full_name").isNull() | F.col("phone").isNull(), "required")
              .when(F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS), "gender"))
    r = r.withColumn("_r", reason)
    r = _others_hold(t.members, "phone", "member_id", F.col("phone"), F.col("member_id"), r, "_phone_held")
    r = _others_hold(t.members, "email", "member_id", F.col("email"), F.col("member_id"), r, "_email_held")
    cand = first_claims(r.filter(F.col("_r").isNull()), ["phone", "email"], "member_id",
                        static_conflict={"phone": F.col("_phone_held"), "email": F.col("_email_held")})
    decided = (cand.withColumn("_r", F.when(~F.col("claim_ok"), "duplicate"))
               .unionByName(r.filter(F.col("_r").isNotNull()), allowMissingColumns=True))
    verdicts = decided.select("seq", *_verdict(F.col("_r")), "member_id", *fields).orderBy("seq")
    members = _latest_wins(t.members, decided.filter(F.col("_r").isNull()), "member_id", fields)
    return JobResult(verdicts, t, changed={"members": members})


def set_member_status(t: Tables) -> JobResult:
    """Set membership_status to one of the four allowed values (trimmed, exact
    case); subscriptions and alerts are untouched."""
    r = (requests_of(t, "set_member_status").withColumn("status", trim_unicode("status"))
         .join(_flag(t.members, "member_id", "_known"), "member_id", "left"))
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown_member")
              .when(~F.coalesce(F.col("status").isin(*MEMBER_STATUSES), F.lit(False)), "status"))
    r = r.withColumn("_r", reason)
    verdicts = r.select("seq", *_verdict(F.col("_r")), "member_id", "status").orderBy("seq")
    acc = r.filter(F.col("_r").isNull()).withColumnRenamed("status", "membership_status")
    members = _latest_wins(t.members, acc, "member_id", ["membership_status"])
    return JobResult(verdicts, t, changed={"members": members})


def create_plans(t: Tables) -> JobResult:
    """Add Active plans: duration over zero, price not negative, and a trimmed
    name no plan or earlier accepted request holds (case-sensitive)."""
    r = requests_of(t, "create_plan").withColumn("name", trim_unicode("name"))
    r = r.join(_flag(t.plans.select("name"), "name", "_taken"), "name", "left")
    reason = (F.when(~F.col("valid"), "invalid")
              .when(~F.coalesce(F.col("duration_months") > 0, F.lit(False)), "duration")
              .when(~F.coalesce(F.col("price") >= 0, F.lit(False)), "price"))
    r = r.withColumn("_r", reason)
    r = _mark_later(r, "name", F.col("_r").isNull(), "_later")
    r = materialize(r.withColumn("_r", F.when(F.col("_r").isNull() & (F.col("_taken").isNotNull() | F.col("_later")), "name")
                     .otherwise(F.col("_r"))))
    mp = max_id(t.plans, "plan_id")
    acc = global_positions(r.filter(F.col("_r").isNull()), ["seq"], "_rank").withColumn("plan_id", F.col("_rank") + mp)
    cols = ["seq", "accepted", "reason", "plan_id", "name", "duration_months", "price"]
    verdicts = (r.filter(F.col("_r").isNotNull()).select("seq", *_verdict(F.col("_r")), "name", "duration_months", "price")
                .unionByName(acc.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                                        "plan_id", "name", "duration_months", "price"), allowMissingColumns=True)
                .select(*cols).orderBy("seq"))
    plans = acc.select("plan_id", "name", "duration_months", "price", "description", F.lit("Active").alias("status"),
                       stamp_ntz().alias("created_at"))
    return JobResult(verdicts, t, added={"plans": plans})


def update_plans(t: Tables) -> JobResult:
    """Overwrite plans; sold subscriptions keep their dates. Refuse unknown
    plans, missing values, bad duration, price or status, and a name another
    plan holds or an earlier accepted update of another plan set."""
    fields = ["name", "duration_months", "price", "description", "status"]
    r = requests_of(t, "update_plan").withColumn("name", trim_unicode("name"))
    r = r.join(_flag(t.plans, "plan_id", "_known"), "plan_id", "left")
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown_plan")
              .when(F.col("name").isNull() | F.col("duration_months").isNull() | F.col("price").isNull()
                    | F.col("status").isNull(), "required")
              .when(F.col("duration_months") <= 0, "duration").when(F.col("price") < 0, "price")
              .when(~F.col("status").isin(*PLAN_STATUSES), "status"))
    r = r.withColumn("_r", reason)
    r = _others_hold(t.plans, "name", "plan_id", F.col("name"), F.col("plan_id"), r, "_name_held")
    cand = first_claims(r.filter(F.col("_r").isNull()), ["name"], "plan_id",
                        static_conflict={"name": F.col("_name_held")})
    decided = (cand.withColumn("_r", F.when(~F.col("claim_ok"), "name"))
               .unionByName(r.filter(F.col("_r").isNotNull()), allowMissingColumns=True))
    verdicts = decided.select("seq", *_verdict(F.col("_r")), "plan_id", "name", "duration_months", "price",
                              "status").orderBy("seq")
    plans = _latest_wins(t.plans, decided.filter(F.col("_r").isNull()), "plan_id", fields)
    return JobResult(verdicts, t, changed={"plans": plans})


def create_trainers(t: Tables, as_of: dt.date = AS_OF) -> JobResult:
    """Add Active trainers hired on ``as_of``; a phone or email (trimmed, blank
    as NULL) held by a trainer or an earlier accepted request is refused."""
    r = requests_of(t, "create_trainer").withColumns({"phone": blank_to_null("phone"), "email": blank_to_null("email"),
                                                      "full_name": trim_unicode("full_name")})
    r = (r.join(_flag(t.trainers.select("phone"), "phone", "_p"), "phone", "left")
         .join(_flag(t.trainers.select("email"), "email", "_e"), "email", "left")
         .withColumn("_r", F.when(~F.col("valid"), "invalid")))
    cand = first_claims(r.filter(F.col("_r").isNull()), ["phone", "email"], "seq",
                        static_conflict={"phone": F.col("_p").isNotNull(), "email": F.col("_e").isNotNull()})
    decided = materialize(cand.withColumn("_r", F.col("claim_key"))
               .unionByName(r.filter(F.col("_r").isNotNull()), allowMissingColumns=True))
    mt = max_id(t.trainers, "trainer_id")
    acc = (global_positions(decided.filter(F.col("_r").isNull()), ["seq"], "_rank")
           .withColumns({"trainer_id": F.col("_rank") + mt, "hire_date": F.lit(as_of)}))
    verdicts = (decided.filter(F.col("_r").isNotNull()).select("seq", *_verdict(F.col("_r")))
                .unionByName(acc.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                                        "trainer_id", "hire_date"), allowMissingColumns=True)
                .select("seq", "accepted", "reason", "trainer_id", "hire_date").orderBy("seq"))
    trainers = acc.select("trainer_id", "full_name", "phone", "email", "specialization", "hire_date",
                          F.lit("Active").alias("status"), stamp_ntz().alias("created_at"))
    return JobResult(verdicts, t, added={"trainers": trainers})


def update_trainers(t: Tables) -> JobResult:
    """Overwrite trainers (text trimmed, blank as NULL); refuse unknown
    trainers, missing name or status, a status outside the set, and a phone
    or email held by another trainer or set by an earlier accepted update of
    another trainer. Subscriptions keep their trainer."""
    fields = ["full_name", "phone", "email", "specialization", "status"]
    r = requests_of(t, "update_trainer").withColumns({f: blank_to_null(f) for f in fields})
    r = r.join(_flag(t.trainers, "trainer_id", "_known"), "trainer_id", "left")
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown_trainer")
              .when(F.col("full_name").isNull() | F.col("status").isNull(), "required")
              .when(~F.col("status").isin(*TRAINER_STATUSES), "status"))
    r = r.withColumn("_r", reason)
    r = _others_hold(t.trainers, "phone", "trainer_id", F.col("phone"), F.col("trainer_id"), r, "_phone_held")
    r = _others_hold(t.trainers, "email", "trainer_id", F.col("email"), F.col("trainer_id"), r, "_email_held")
    cand = first_claims(r.filter(F.col("_r").isNull()), ["phone", "email"], "trainer_id",
                        static_conflict={"phone": F.col("_phone_held"), "email": F.col("_email_held")})
    decided = (cand.withColumn("_r", F.when(~F.col("claim_ok"), "duplicate"))
               .unionByName(r.filter(F.col("_r").isNotNull()), allowMissingColumns=True))
    verdicts = decided.select("seq", *_verdict(F.col("_r")), "trainer_id", *fields).orderBy("seq")
    trainers = _latest_wins(t.trainers, decided.filter(F.col("_r").isNull()), "trainer_id", fields)
    return JobResult(verdicts, t, changed={"trainers": trainers})


# --------------------------------------------------------------------------
# Sign-ups
# --------------------------------------------------------------------------

DEFAULT_DOMAINS = ("gmail.com", "yahoo.com")
#: Mail domains whose owners may get an account.
ACCOUNT_DOMAINS = (*DEFAULT_DOMAINS, "mail.example", "inbox.test", "post.example", "webmail.test", "letters.example")


def completed_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``; a 29 February birthday is
    completed on 1 March in common years."""
    def ymd(d):
        return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)

    return F.floor((ymd(F.lit(as_of)) - ymd(birth)) / 10000)


def signup_errors(r: DataFrame, as_of: dt.date, domains=DEFAULT_DOMAINS) -> DataFrame:
    """Add ``errors`` (codes in check order), ``first_error`` and ``form_ok``."""
    name, phone, nid, email, dob = (trim_unicode(c) for c in
                                    ("full_name", "phone", "national_id", "email", "date_of_birth"))
    mail = F.lower(email)
    domain_ok = F.lit(False)
    for d in domains:
        domain_ok = domain_ok | F.coalesce(mail.endswith("@" + d.lower()), F.lit(False))
    born = birth_date(dob)
    checks = [
        ("name", F.coalesce(name == "", F.lit(True))),
        ("phone", ~F.coalesce(phone.rlike(r"^[0-9]{11}\z"), F.lit(False))),
        ("national_id", ~F.coalesce(nid.rlike(r"^[0-9]{14}\z"), F.lit(False))),
        ("email", ~domain_ok),
        ("age", born.isNull() | F.coalesce(completed_years(born, as_of) < 16, F.lit(True))),
    ]
    errors = F.array_compact(F.array(*[F.when(bad, F.lit(code)) for code, bad in checks]))
    return (r.withColumn("errors", errors)
            .withColumn("first_error", F.get(F.col("errors"), 0))
            .withColumn("form_ok", F.size("errors") == 0))


def validate_signups(t: Tables, as_of: dt.date = AS_OF, domains=DEFAULT_DOMAINS) -> DataFrame:
    """Field-by-field sign-up checks as the sign-up form makes them."""
    r = requests_of(t, "signup").filter(F.col("reason").isNull() | (F.col("reason") != "malformed"))
    return (signup_errors(r, as_of, domains)
            .select("seq", "errors", "first_error", F.col("form_ok").alias("valid")).orderBy("seq"))


def onboard_signups(t: Tables, as_of: dt.date = AS_OF, domains=ACCOUNT_DOMAINS) -> JobResult:
    """Turn valid sign-ups into accounts, and by role into Active members with
    a 30-day plan-1 subscription or into trainers; a phone, national id or
    email held by an account or an earlier accepted sign-up is refused."""
    r = signup_errors(requests_of(t, "signup"), as_of, domains)
    r = r.withColumns({"phone": trim_unicode("phone"), "national_id": trim_unicode("national_id"),
                       "email": trim_unicode("email"), "full_name": trim_unicode("full_name"),
                       "role": F.coalesce(trim_unicode("role"), F.lit("Member"))})
    acc_tbl = t.accounts
    r = (r.join(_flag(acc_tbl.select("phone"), "phone", "_p"), "phone", "left")
         .join(_flag(acc_tbl.select("national_id"), "national_id", "_n"), "national_id", "left")
         .join(_flag(acc_tbl.select("email"), "email", "_e"), "email", "left"))
    r = r.withColumn("_r", F.when(~F.col("valid") | ~F.col("form_ok"), "invalid")
                     .when(~F.col("role").isin(*ROLES), "role"))
    cand = first_claims(r.filter(F.col("_r").isNull()), ["phone", "national_id", "email"], "seq",
                        static_conflict={"phone": F.col("_p").isNotNull(), "national_id": F.col("_n").isNotNull(),
                                         "email": F.col("_e").isNotNull()})
    decided = materialize(cand.withColumn("_r", F.col("claim_key"))
               .unionByName(r.filter(F.col("_r").isNotNull()), allowMissingColumns=True))
    ok = decided.filter(F.col("_r").isNull())
    mu, mm, mt, ms = (max_id(t.accounts, "user_id"), max_id(t.members, "member_id"),
                      max_id(t.trainers, "trainer_id"), max_id(t.subscriptions, "subscription_id"))
    ok = global_positions(ok, ["seq"], "_u").withColumn("user_id", F.col("_u") + mu)
    new_m = (global_positions(ok.filter(F.col("role") == "Member"), ["seq"], "_m")
             .withColumns({"member_id": F.col("_m") + mm, "subscription_id": F.col("_m") + ms}))
    new_t = global_positions(ok.filter(F.col("role") == "Trainer"), ["seq"], "_t").withColumn("trainer_id",
                                                                                               F.col("_t") + mt)
    refs = (new_m.select("seq", F.col("member_id").alias("reference_id"))
            .unionByName(new_t.select("seq", F.col("trainer_id").alias("reference_id"))))
    ok = ok.join(refs, "seq", "left")
    verdicts = (decided.filter(F.col("_r").isNotNull()).select("seq", *_verdict(F.col("_r")), "role")
                .unionByName(ok.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                                       "user_id", "role", "reference_id"), allowMissingColumns=True)
                .select("seq", "accepted", "reason", "user_id", "role", "reference_id").orderBy("seq"))
    accounts = ok.select("user_id", "email", "role", "reference_id", "phone", "national_id",
                         stamp_ntz().alias("created_at"))
    members = new_m.select("member_id", "full_name", "phone", "email", "date_of_birth", "gender",
                           F.lit(as_of).alias("registration_date"), F.lit("Active").alias("membership_status"),
                           stamp_ntz().alias("created_at"))
    subs = new_m.select("subscription_id", "member_id", F.lit(1).cast("bigint").alias("plan_id"),
                        F.lit(as_of).alias("start_date"), F.date_add(F.lit(as_of), 30).alias("end_date"),
                        F.lit("Active").alias("status"), stamp_ntz().alias("created_at"))
    trainers = new_t.select("trainer_id", "full_name", "phone", "email",
                            F.lit("General Fitness").alias("specialization"), F.lit(as_of).alias("hire_date"),
                            F.lit("Active").alias("status"), stamp_ntz().alias("created_at"))
    return JobResult(verdicts, t, added={"accounts": accounts, "members": members, "subscriptions": subs, "trainers": trainers})
