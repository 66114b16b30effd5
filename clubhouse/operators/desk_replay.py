"""The front desk's requests of all kinds, each judged on what earlier ones left.

Check-ins, check-outs, status changes and renewals of a member depend on one
another in arrival order: a renewal lets a refused member in, and a check-out
makes room for the next check-in. No request is replayed on its own, though.
A member's check-outs cut their requests into stretches, and within a stretch
only the first check-in that is not refused can open a visit. So it is enough
to know each request's latest earlier check-out and status change, which
``latest_before`` finds without gathering a member's requests in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.functions.ranking import global_positions, latest_before
from clubhouse.operators import front_desk
from clubhouse.operators.lifecycle import JobResult, max_id
from clubhouse.session import materialize
from clubhouse.sources.requests import parsed_once
from clubhouse.tables import Tables

KINDS = ("check_in", "check_out", "set_member_status", "renew")
_NEVER = (1 << 63) - 1


def work_through(t: Tables, as_of: dt.date = AS_OF) -> JobResult:
    """Apply all requests of the four kinds as if one at a time by ``seq``.

    Validity, reasons and effects are those of ``check_in``, ``check_out``,
    ``set_member_status`` and ``renew_subscriptions``, except that a check-in
    sees earlier check-outs, status changes and renewals, and a member's
    check-out also closes visits opened by earlier requests. A check-out by
    ``attendance_id`` can only name a visit of the given table. Verdicts have
    one row a request with the visits it opened or closed, ascending."""
    if t.parsed_requests is None:
        t = t.with_parsed_requests(parsed_once(t.change_requests.filter(F.col("kind").isin(*KINDS))))
    renewed, restated = front_desk.renew_subscriptions(t, as_of), front_desk.set_member_status(t)
    renewals, statuses = materialize(renewed.verdicts), materialize(restated.verdicts)
    changes = (statuses.filter("accepted").select("member_id", "seq", "status")
               .unionByName(renewals.filter("accepted").select("member_id", "seq", F.lit("Active").alias("status"))))

    ins, outs = front_desk.requests_of(t, "check_in"), front_desk.requests_of(t, "check_out")
    by_member = outs.filter("valid and attendance_id is null").select("member_id", "seq")
    events = (changes.withColumn("kind", F.lit("status"))
              .unionByName(by_member.withColumn("kind", F.lit("out")), allowMissingColumns=True)
              .unionByName(ins.filter("valid").select("member_id", "seq", F.lit("in").alias("kind")), allowMissingColumns=True))
    known = latest_before(events, "member_id", "seq", {
        "last_out": F.when(F.col("kind") == "out", F.col("seq")), "last_status": F.col("status")})
    known = materialize(known.withColumn("last_out", F.coalesce("last_out", F.lit(-1))))

    # Visits of the given table: each is closed by the first request that means it.
    visits = t.attendance.filter(F.col("status") == "Checked In").select("attendance_id", "member_id", F.col("check_out_time").isNull().alias("is_open"))
    named = outs.filter("valid and attendance_id is not null").groupBy("attendance_id").agg(F.min("seq").alias("by_id"))
    first_out = by_member.groupBy("member_id").agg(F.min("seq").alias("by_member"))
    visits = materialize(visits.join(named, "attendance_id", "left").join(first_out, "member_id", "left")
                         .select("attendance_id", "member_id", "is_open", F.least("by_id", F.when(F.col("is_open"), F.col("by_member"))).alias("seq")))
    inside = visits.filter("is_open").groupBy("member_id").agg(F.max(F.coalesce("seq", F.lit(_NEVER))).alias("inside_until"))

    people = t.members.select("member_id", "membership_status").withColumn("exists", F.lit(True))
    judged = (known.filter("kind = 'in'").join(people, "member_id", "left").join(inside, "member_id", "left")
              .select("seq", "member_id", "last_out", F.col("seq") > F.coalesce("inside_until", F.lit(-1)),
                      F.when(F.col("exists").isNull(), "unknown_member")
                      .when(F.coalesce("last_status", "membership_status").isin("Expired", "Inactive"), "blocked").alias("reason"))
              .toDF("seq", "member_id", "last_out", "is_out", "reason"))
    first = judged.filter("reason is null and is_out").groupBy("member_id", "last_out").agg(F.min("seq").alias("seq"))
    opened = materialize(global_positions(first, ["seq"], "attendance_id", start=max_id(t.attendance, "attendance_id")))
    leaving = known.filter("kind = 'out'").select("member_id", "last_out", F.col("seq").alias("out_seq"))
    stays = opened.join(leaving, ["member_id", "last_out"], "left")

    closed = visits.filter("seq is not null").select("seq", "attendance_id").unionByName(
        stays.filter("out_seq is not null").select(F.col("out_seq").alias("seq"), "attendance_id"))
    done = (closed.unionByName(opened.select("seq", "attendance_id")).groupBy("seq")
            .agg(F.sort_array(F.collect_list("attendance_id")).alias("attendance_ids")))
    refused = (judged.select("seq", F.coalesce("reason", F.lit("already_inside")).alias("reason"))
               .unionByName(ins.unionByName(outs).filter("not valid").select("seq", F.lit("invalid").alias("reason"))))
    none = F.array().cast("array<bigint>")
    desk = (ins.select("seq", "kind").unionByName(outs.select("seq", "kind")).join(done, "seq", "left").join(refused, "seq", "left")
            .select("seq", "kind", F.col("attendance_ids").isNotNull().alias("accepted"),
                    F.when(F.col("attendance_ids").isNull(), F.coalesce("reason", F.lit("no_match"))).alias("reason"),
                    F.coalesce("attendance_ids", none).alias("attendance_ids")))
    others = [v.select("seq", F.lit(kind).alias("kind"), "accepted", "reason", none.alias("attendance_ids"))
              for kind, v in (("renew", renewals), ("set_member_status", statuses))]

    stamp = ins.unionByName(outs).select("seq", front_desk.stamp_date().alias("date"), front_desk.stamp_time().alias("time"),
                                         front_desk.stamp_ntz().alias("created_at"))
    arrival = stamp.select("seq", F.col("date").alias("check_in_date"), F.col("time").alias("check_in_time"), "created_at")
    departure = stamp.select(F.col("seq").alias("out_seq"), F.col("date").alias("check_out_date"), F.col("time").alias("check_out_time"))
    new = (stays.join(arrival, "seq").join(departure, "out_seq", "left")
           .withColumn("status", F.when(F.col("out_seq").isNull(), "Checked In").otherwise("Checked Out")))
    ended = visits.filter("seq is not null").select("attendance_id", F.col("seq").alias("out_seq")).distinct().join(departure, "out_seq")
    old = (t.attendance.filter(F.col("status") == "Checked In").drop("check_out_date", "check_out_time").join(ended, "attendance_id")
           .withColumn("status", F.lit("Checked Out")))
    latest = changes.groupBy("member_id").agg(F.max_by("status", "seq").alias("membership_status"))
    members = t.members.drop("membership_status").join(latest, "member_id")
    return JobResult(desk.unionByName(others[0]).unionByName(others[1]), t, added=renewed.added | {"attendance": new},
                     changed=renewed.changed | {"attendance": old, "members": members})
