"""Request jobs on the odd tables against plain sequential simulations that
apply the same rules one request at a time in arrival order."""

import pytest

from clubhouse.defaults import GENDERS
from clubhouse.operators import front_desk as fd
from clubhouse.sources.requests import parse_requests
from clubhouse.tables import Tables
from helpers import data_dir


def trim(v):
    return None if v is None else v.strip().strip("\ufeff").strip()


def blank_to_none(v):
    v = trim(v)
    return v if v else None


@pytest.fixture(scope="module")
def odd(spark):
    t = Tables(spark, data_dir("odd"))
    parsed = sorted(parse_requests(t.change_requests).collect(), key=lambda r: r.seq)
    return t, parsed


def test_register_matches_sequential_rules(odd):
    t, parsed = odd
    members = t.members.collect()
    phones = {m.phone for m in members}
    emails = {m.email for m in members if m.email is not None}
    active = {p.plan_id for p in t.plans.collect() if p.status == "Active"}
    trainers = {r.trainer_id for r in t.trainers.collect()}
    seen_phone, seen_email, expect = set(), set(), {}
    for r in (r for r in parsed if r.kind == "register"):
        if not r.valid:
            expect[r.seq] = "invalid"
            continue
        if r.plan_id not in active:
            expect[r.seq] = "plan"
            continue
        if r.trainer_id is not None and r.trainer_id not in trainers:
            expect[r.seq] = "trainer"
            continue
        phone = trim(r.phone)
        clash = phone in phones or phone in seen_phone
        seen_phone.add(phone)
        if clash:
            expect[r.seq] = "phone"
            continue
        email = blank_to_none(r.email)
        clash = email is not None and (email in emails or email in seen_email)
        if email is not None:
            seen_email.add(email)
        expect[r.seq] = "email" if clash else None
    got = {r.seq: r.reason for r in fd.register_members(t).verdicts.collect()}
    assert got == expect
    accepted = [s for s in sorted(expect) if expect[s] is None]
    ids = {r.seq: r.member_id for r in fd.register_members(t).verdicts.collect() if r.accepted}
    top = max(m.member_id for m in members)
    assert [ids[s] for s in accepted] == list(range(top + 1, top + 1 + len(accepted)))


def test_update_members_matches_sequential_rules(odd):
    t, parsed = odd
    members = t.members.collect()
    known = {m.member_id for m in members}
    start = {"phone": {}, "email": {}}
    for m in members:
        for k in ("phone", "email"):
            if getattr(m, k) is not None:
                start[k].setdefault(getattr(m, k), set()).add(m.member_id)
    claimed = {"phone": {}, "email": {}}
    expect = {}
    for r in (r for r in parsed if r.kind == "update_member"):
        name, phone, email, gender = (blank_to_none(v) for v in (r.full_name, r.phone, r.email, r.gender))
        if not r.valid:
            expect[r.seq] = "invalid"
        elif r.member_id not in known:
            expect[r.seq] = "unknown_member"
        elif name is None or phone is None:
            expect[r.seq] = "required"
        elif gender is not None and gender not in GENDERS:
            expect[r.seq] = "gender"
        else:
            def held(k, v):
                return v is not None and (start[k].get(v, set()) | claimed[k].get(v, set())) - {r.member_id}
            if held("phone", phone) or held("email", email):
                expect[r.seq] = "duplicate"
            else:
                expect[r.seq] = None
                for k, v in (("phone", phone), ("email", email)):
                    if v is not None:
                        claimed[k].setdefault(v, set()).add(r.member_id)
    got = {r.seq: r.reason for r in fd.update_members(t).verdicts.collect()}
    assert got == expect


def test_check_in_matches_sequential_rules(odd):
    t, parsed = odd
    status = {m.member_id: m.membership_status for m in t.members.collect()}
    inside = {a.member_id for a in t.attendance.collect() if a.status == "Checked In" and a.check_out_time is None}
    expect = {}
    for r in (r for r in parsed if r.kind == "check_in"):
        if not r.valid:
            expect[r.seq] = "invalid"
        elif r.member_id not in status:
            expect[r.seq] = "unknown_member"
        elif status[r.member_id] in ("Expired", "Inactive"):
            expect[r.seq] = "blocked"
        elif r.member_id in inside:
            expect[r.seq] = "already_inside"
        else:
            expect[r.seq] = None
            inside.add(r.member_id)
    got = {r.seq: r.reason for r in fd.check_in(t).verdicts.collect()}
    assert got == expect


@pytest.mark.parametrize("at_once", [1000, 1])
def test_renewals_match_sequential_rules(odd, monkeypatch, at_once):
    import datetime as dt

    monkeypatch.setattr(fd, "RENEWALS_AT_ONCE", at_once)
    t, parsed = odd
    as_of = dt.date(2026, 8, 13)
    plans = {p.plan_id: (p.status, p.duration_months) for p in t.plans.collect()}
    trainers = {r.trainer_id for r in t.trainers.collect()}
    latest = {}
    subs = t.subscriptions.collect()
    for s in subs:
        key = (s.start_date, s.subscription_id)
        if s.member_id not in latest or key > latest[s.member_id][0]:
            latest[s.member_id] = (key, s.plan_id, s.trainer_id, s.end_date)
    next_id = max(s.subscription_id for s in subs)

    def add_months(d, n):
        m = d.month - 1 + n
        return dt.date(d.year + m // 12, m % 12 + 1, min(d.day, 28))

    expect = {}
    for r in (r for r in parsed if r.kind == "renew"):
        if not r.valid:
            expect[r.seq] = ("invalid", None, None, None, None)
            continue
        prior = latest.get(r.member_id)
        if prior is None:
            expect[r.seq] = ("no_subscription", None, None, None, None)
            continue
        plan = r.plan_id if r.plan_id is not None else prior[1]
        if plans.get(plan, (None, None))[0] != "Active":
            expect[r.seq] = ("plan", prior[0][1], None, None, None)
            continue
        if r.trainer_id is not None and r.trainer_id not in trainers:
            expect[r.seq] = ("trainer", prior[0][1], None, None, None)
            continue
        start = max(prior[3] + dt.timedelta(days=1), as_of)
        end = add_months(start, plans[plan][1])
        next_id += 1
        expect[r.seq] = (None, prior[0][1], next_id, start, end)
        if (start, next_id) > prior[0]:
            latest[r.member_id] = ((start, next_id), plan, r.trainer_id if r.trainer_id is not None else prior[2], end)
    got = {r.seq: (r.reason, r.prior_subscription_id, r.subscription_id, r.start_date, r.end_date)
           for r in fd.renew_subscriptions(t, as_of).verdicts.collect()}
    assert got == expect


def test_check_out_matches_sequential_rules(odd):
    t, parsed = odd
    visits = t.attendance.collect()
    checked_in = {a.attendance_id for a in visits if a.status == "Checked In"}
    open_by_member = {}
    for a in visits:
        if a.status == "Checked In" and a.check_out_time is None:
            open_by_member.setdefault(a.member_id, set()).add(a.attendance_id)
    closed, expect = set(), set()
    for r in (r for r in parsed if r.kind == "check_out"):
        if not r.valid:
            expect.add((r.seq, False, "invalid", None))
            continue
        if r.attendance_id is not None:
            targets = {r.attendance_id} & checked_in - closed
        else:
            targets = open_by_member.get(r.member_id, set()) - closed
        if not targets:
            expect.add((r.seq, False, "no_match", None))
        for a in targets:
            expect.add((r.seq, True, None, a))
        closed |= targets
    got = {(r.seq, r.accepted, r.reason, r.attendance_id) for r in fd.check_out(t).verdicts.collect()}
    assert got == expect
