"""Hand-overs against a one-by-one version, the analysts' copy against Python's
HMAC, and status histories against sweeps run day by day. All people are made up."""

import datetime as dt
import hashlib
import hmac
import random

import pytest

from clubhouse.operators import handover, lifecycle
from clubhouse.sources.analyst_copy import analyst_copy, anonymous_members
from clubhouse.tables import SCHEMAS, Tables
from helpers import data_dir

D = dt.date
THEN = dt.datetime(2026, 8, 1)


def one_by_one(trainers, subs):
    """Who gets each subscription, found by the rule itself."""
    live = [s for s in subs if s[6] in ("Active", "Expiring Soon")]
    load = {t[0]: sum(s[3] == t[0] for s in live) for t in trainers}
    by_id = {t[0]: t for t in trainers}
    moved = {}
    for s in sorted(live):
        if s[3] in by_id and by_id[s[3]][6] == "Inactive":
            free = [t[0] for t in trainers if t[6] == "Active" and t[4] == by_id[s[3]][4]]
            moved[s[0]] = min(free, key=lambda i: (load[i], i)) if free else None
            if free:
                load[moved[s[0]]] += 1
    return moved


@pytest.mark.parametrize("seed", range(3))
def test_clients_go_to_the_least_busy_colleague(spark, seed):
    rng = random.Random(seed)
    trainers = [(i, f"T{i}", None, None, rng.choice(["Yoga", "yoga", None, "Boxing"]), D(2020, 1, 1), rng.choice(["Active", "Active", "Inactive", "inactive"]), THEN)
                for i in range(1, 25)]
    subs = [(i, rng.randrange(50), 1, rng.choice([None, 99, *range(1, 25), *[rng.randrange(1, 5)] * 12]), D(2026, 1, 1), D(2026, 9, 1),
             rng.choice(["Active", "Expiring Soon", "Expired"]), THEN) for i in range(1, 400)]
    t = Tables.of(spark, trainers=spark.createDataFrame(trainers, SCHEMAS["trainers"]), subscriptions=spark.createDataFrame(subs, SCHEMAS["subscriptions"]))
    result = handover.reassign_clients(t)
    assert {r.subscription_id: r.new_trainer_id for r in result.verdicts.collect()} == one_by_one(trainers, subs)
    after = result.apply_to(t)
    assert after.subscriptions.count() == len(subs)
    assert handover.reassign_clients(after).verdicts.isEmpty()


def test_nobody_to_hand_over(spark):
    assert handover.reassign_clients(Tables.of(spark)).verdicts.isEmpty()


def test_copy_names_nobody_and_still_joins(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    secret = "only for this test"
    copy = analyst_copy(t, str(tmp_path / "copy"), secret)
    given = {r.member_id: r for r in t.members.dropDuplicates(["member_id"]).collect()}
    for row in copy.dropDuplicates(["member_id"]).collect():
        phone = given[row.member_id].phone
        assert row.phone_token == (None if phone is None else hmac.new(secret.encode(), phone.encode(), hashlib.sha256).hexdigest())
    columns = {name: spark.read.parquet(str(tmp_path / "copy" / name)).columns for name in ("trainers", "accounts", "progress", "members")}
    assert columns["members"] == ["member_id", "phone_token", "email_token", "birth_decade", "gender", "registration_year", "membership_status"]
    assert not {"full_name", "phone", "email", "national_id", "notes", "address"} & {c for some in columns.values() for c in some}
    for name in ("trainers", "accounts", "progress", "members", "attendance"):
        assert spark.read.parquet(str(tmp_path / "copy" / name)).count() == t.get(name).count()


def test_rare_traits_are_left_out(spark):
    people = [(1, "1987-05-01", "Male"), (2, "1980-01-01", "Male"), (3, " 1989-12-31", "Male"), (4, "1990-01-01", "Male"), (5, "soon", None), (6, None, None)]
    members = spark.createDataFrame([(i, "N", str(i), None, born, gender, None, D(2026, 1, i), "Active", THEN) for i, born, gender in people], SCHEMAS["members"])
    t = Tables.of(spark, members=members)

    def traits(k):
        return {r.member_id: (r.birth_decade, r.gender, r.registration_year) for r in anonymous_members(t, "s" * 100, k).collect()}

    gone = (None, None, None)
    assert traits(3) == {1: (1980, "Male", 2026), 2: (1980, "Male", 2026), 3: (1980, "Male", 2026), 4: gone, 5: gone, 6: gone}
    assert traits(2)[5] == traits(2)[6] == (None, None, 2026)


def test_history_equals_sweeps_run_day_by_day(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    start, end = D(2026, 8, 10), D(2026, 8, 13)
    lifecycle.status_history(t, str(tmp_path / "work"), start, D(2026, 8, 11))
    for _ in range(2):                                    # two days are added; then there is nothing to add
        rows = lifecycle.status_history(t, str(tmp_path / "work"), start, end).collect()
    versions = {}
    for r in sorted(rows, key=lambda r: r.version):
        versions.setdefault((r.table_name, r.row_key), []).append(r)
    for found in versions.values():
        assert [r.version for r in found] == list(range(1, len(found) + 1))
        assert found[0].valid_from is None and found[-1].valid_to is None
        assert all(a.valid_to + dt.timedelta(days=1) == b.valid_from and a.status != b.status for a, b in zip(found, found[1:]))
    now = t
    for day in (None, *(start + dt.timedelta(days=i) for i in range(4))):
        if day:
            result = lifecycle.expiry_sweep(now, day)
            lifecycle.commit(result, str(tmp_path / str(day)))
            now = lifecycle.committed(result, str(tmp_path / str(day))).apply_to(now)
        date = day or start - dt.timedelta(days=1)
        held = {key: next(r.status for r in found if (r.valid_from or D.min) <= date <= (r.valid_to or D.max)) for key, found in versions.items()}
        stored = {("members", r.member_id): r.membership_status for r in now.members.collect()}
        stored |= {("subscriptions", r.subscription_id): r.status for r in now.subscriptions.collect()}
        assert held == stored
