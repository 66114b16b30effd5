"""The front desk's mixed requests against a version that takes them one at a time."""

import datetime as dt
import json
import random

import pytest

from clubhouse.functions.ranking import latest_before
from clubhouse.operators import desk_replay
from clubhouse.tables import SCHEMAS, Tables
from pyspark.sql import functions as F

NOON = dt.datetime(2026, 8, 13, 12, tzinfo=dt.timezone.utc)


def tables(spark, members, visits, requests):
    """``members``: id and status; ``visits``: id, member, whether a time out is stored; ``requests``: kind and body."""
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    then = dt.datetime(2026, 1, 1)
    return Tables.of(
        spark, members=frame("members", [(m, "A", str(m), None, None, None, None, then.date(), s, then) for m, s in members]),
        plans=frame("plans", [(1, "Monthly", 1, 10.0, None, "Active", then)]),
        subscriptions=frame("subscriptions", [(m, m, 1, None, dt.date(2026, 6, 1), dt.date(2026, 6, 28), "Expired", then) for m, _ in members]),
        attendance=frame("attendance", [(v, m, then.date(), "08:00:00", None, "09:00:00" if timed else None, "Checked In", then) for v, m, timed in visits]),
        change_requests=frame("change_requests", [(i + 1, kind, NOON + dt.timedelta(minutes=i), json.dumps(body)) for i, (kind, body) in enumerate(requests)]))


def one_by_one(members, visits, requests):
    status, known = dict(members), {m for m, _ in members}
    open_visits = {v: (m, timed) for v, m, timed in visits}
    given, top, out = set(open_visits), max((v for v, *_ in visits), default=0), []
    for kind, body in requests:
        who, reason, ids = body.get("member_id"), None, []
        if kind == "check_in":
            if who is None:
                reason = "invalid"
            elif who not in known:
                reason = "unknown_member"
            elif status[who] in ("Expired", "Inactive"):
                reason = "blocked"
            elif any(m == who and not timed for m, timed in open_visits.values()):
                reason = "already_inside"
            else:
                top += 1
                ids, open_visits[top] = [top], (who, False)
        elif kind == "check_out":
            if "attendance_id" in body:
                ids = [v for v in open_visits if v == body["attendance_id"] and v in given]
            elif who is None:
                reason = "invalid"
            else:
                ids = sorted(v for v, (m, timed) in open_visits.items() if m == who and not timed)
            for v in ids:
                del open_visits[v]
            reason = reason or (None if ids else "no_match")
        elif kind == "set_member_status" and who in known:
            status[who] = body["status"]
        elif kind == "renew" and who in known:
            status[who] = "Active"
        out.append((kind, reason, ids))
    return out, status, open_visits


def replayed(spark, members, visits, requests):
    result = desk_replay.work_through(tables(spark, members, visits, requests))
    rows = {r.seq: (r.kind, r.reason, r.attendance_ids) for r in result.verdicts.collect()}
    return result, rows


def test_member_leaves_and_comes_back(spark):
    requests = [("check_in", {"member_id": 1}), ("check_out", {"member_id": 1}), ("check_in", {"member_id": 1}),
                ("check_in", {"member_id": 2}), ("renew", {"member_id": 2}), ("check_in", {"member_id": 2})]
    result, rows = replayed(spark, [(1, "Active"), (2, "Expired")], [(10, 2, True)], requests)
    assert rows == {1: ("check_in", None, [11]), 2: ("check_out", None, [11]), 3: ("check_in", None, [12]),
                    4: ("check_in", "blocked", []), 5: ("renew", None, []), 6: ("check_in", None, [13])}
    visits = {r.attendance_id: (r.status, r.check_in_time, r.check_out_time) for r in result.tables["attendance"].collect()}
    assert visits == {10: ("Checked In", "08:00:00", "09:00:00"), 11: ("Checked Out", "12:00:00", "12:01:00"),
                      12: ("Checked In", "12:02:00", None), 13: ("Checked In", "12:05:00", None)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_one_request_at_a_time(spark, seed):
    rnd = random.Random(seed)
    members = [(m, rnd.choice(["Active", "Expired", "Inactive", "Expiring Soon"])) for m in range(1, 9)]
    visits = [(v, rnd.randint(1, 8), rnd.random() < .2) for v in range(1, 15)]

    def request():
        who = rnd.choice([1, 1, 1, *range(1, 10)])
        kind = rnd.choice(["check_in"] * 4 + ["check_out"] * 3 + ["by_id", "set_member_status", "renew"])
        if kind == "by_id":
            return "check_out", {"attendance_id": rnd.randint(1, 20)}
        if rnd.random() < .05:
            return kind, {}
        return kind, {"member_id": who} | ({"status": rnd.choice(["Active", "Expired", "Inactive"])} if kind == "set_member_status" else {})

    requests = [request() for _ in range(250)]
    expected, status, still_open = one_by_one(members, visits, requests)
    result, rows = replayed(spark, members, visits, requests)
    desk = ("check_in", "check_out")
    assert {s: r for s, r in rows.items() if r[0] in desk} == {i + 1: r for i, r in enumerate(expected) if r[0] in desk}
    assert {r.member_id: r.membership_status for r in result.tables["members"].collect()} == status
    assert {r.attendance_id for r in result.tables["attendance"].filter("status = 'Checked In'").collect()} == set(still_open)


def test_latest_value_crosses_partitions(spark):
    rows = [(g, i, i if i % 5 == 0 else None) for g in (1, 2) for i in range(40)]
    found = latest_before(spark.createDataFrame(rows, "g int, i int, v int"), "g", "i", {"last": F.col("v")}, partitions=7)
    assert {(r.g, r.i): r["last"] for r in found.collect()} == {(g, i): (i - 1) // 5 * 5 if i else None for g, i, _ in rows}
