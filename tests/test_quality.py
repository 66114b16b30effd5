"""Quality checks against their SQL statements, and identity resolution
against a union-find over the same links."""

import pytest
from pyspark.sql import Row

from clubhouse.operators import quality as q
from clubhouse.reference_sql import reference_sql
from clubhouse.tables import Tables
from helpers import assert_same, data_dir

CASES = {
    "check_constraints": q.check_constraints,
    "find_duplicates": q.find_duplicates,
    "find_orphans": q.find_orphans,
    "duplicate_open_visits": q.duplicate_open_visits,
    "visit_anomalies": q.visit_anomalies,
    "subscription_overlaps": q.subscription_overlaps,
    "dangling_accounts": q.dangling_accounts,
    "duplicate_alerts": q.duplicate_alerts,
    "alert_member_mismatch": q.alert_member_mismatch,
    "table_counts": q.table_counts,
    "scope_rows": q.scope_rows,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(CASES[name](Tables(spark, root)), root, reference_sql(name))


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for m, k in links:
        find(m)
        if k in by_key:
            a, b = find(m), find(by_key[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = m
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identities_match_union_find(spark, folder):
    t = Tables(spark, data_dir(folder))
    links = [(r.member_id, r.key) for r in q.identity_keys(t).collect()]
    expect = _union_find(links)
    got = {r.member_id: (r.person_id, r.group_size) for r in q.resolve_member_identities(t).collect()}
    assert got == expect


def test_identity_keys_and_chains(spark):
    # Made-up members: 1-2 by phone, 2-3 by email, 4 by phone with a country code.
    members = spark.createDataFrame([
        Row(member_id=1, phone="010 1234 5678", email=None),
        Row(member_id=2, phone="01012345678", email=" Mix@Example.COM "),
        Row(member_id=3, phone="019", email="mix@example.com"),
        Row(member_id=4, phone="+201012345678", email=""),
        Row(member_id=5, phone="", email="   "),
    ])
    t = Tables.of(spark, members=members)
    got = sorted(tuple(r) for r in q.resolve_member_identities(t).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4)]
