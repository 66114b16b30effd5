"""Directory operators against their SQL statements, plus filter edge cases."""

import pytest
from pyspark.sql import Row

from clubhouse.operators import directory as d
from clubhouse.reference_sql import reference_sql
from clubhouse.tables import Tables
from helpers import assert_same, data_dir, rows_of

CASES = {
    "search_members": d.search_members,
    "trainer_clients": d.trainer_clients,
    "visit_history": d.visit_history,
    "progress_history": d.progress_history,
    "plan_catalog": d.plan_catalog,
    "trainer_load": d.trainer_load,
    "latest_subscription": d.latest_subscription,
    "expiring_subscriptions": d.expiring_subscriptions,
    "alert_inbox": d.alert_inbox,
    "member_profiles": d.member_profiles,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_directory_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(CASES[name](Tables(spark, root)), root, reference_sql(name))


def ids(df):
    return sorted(r.member_id for r in df.collect())


def _people(spark):
    # Made-up members for the test.
    members = spark.createDataFrame([
        Row(member_id=1, full_name="Ana Maria", phone="0100", email="ANA@x.example", membership_status="Active"),
        Row(member_id=2, full_name="Élodie 100%", phone="0200", email=None, membership_status="Expired"),
        Row(member_id=3, full_name="back\\slash_x", phone="0300", email="b@y", membership_status="Active"),
    ])
    return Tables.of(spark, members=members)


def test_directory_like_semantics(spark):
    t = _people(spark)
    assert ids(d.member_directory(t, query="ana")) == [1]          # ASCII case folds
    assert ids(d.member_directory(t, query="élodie")) == []         # non-ASCII does not fold
    assert ids(d.member_directory(t, query="e 1_0")) == [2]         # "_" is any one character
    assert ids(d.member_directory(t, query="a%x")) == [1, 3]        # '%' is any run
    assert ids(d.member_directory(t, query="k\\s")) == [3]          # backslash is literal
    assert ids(d.member_directory(t, status="Expired")) == [2]
    assert ids(d.member_directory(t, plan_id=1)) == []              # no live subscription drops out


def test_browser_search_is_literal_and_spans_fields(spark):
    t = _people(spark)
    assert ids(d.search_members(t, text="maria ana@")) == [1]       # spans name and email
    assert ids(d.search_members(t, text="ÉLODIE")) == [2]           # full Unicode case folding
    assert ids(d.search_members(t, text="a%x")) == []               # '%' is an ordinary character
    assert ids(d.search_members(t, text="")) == [1, 2, 3]
    assert ids(d.search_members(t, text="", status="Active")) == [1, 3]


def test_alert_positions_are_consecutive_in_order(spark):
    root = data_dir("sf0.001")
    got = rows_of(d.alert_inbox(Tables(spark, root)))
    assert [r[1] for r in got] == list(range(1, len(got) + 1))
    keys = [(r[9], r[6], -r[0]) for r in got]
    assert keys == sorted(keys)
