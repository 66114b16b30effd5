"""Loading under the schema's rules, against a version that takes one row at a time."""

import datetime as dt

import pytest

from clubhouse.operators import quality
from clubhouse.sources.schema_load import enforce_schema
from clubhouse.tables import DOMAIN_TABLES, KEYS, SCHEMAS, Tables
from helpers import data_dir

THEN = dt.datetime(2026, 8, 1)


def one_by_one(t):
    broken = {(r.table_name, r.row_key) for r in quality.check_constraints(t).collect()}
    loaded, refused = {name: set() for name in DOMAIN_TABLES}, set()
    for table in DOMAIN_TABLES:
        unique = {c: set() for c in quality.UNIQUE_COLUMNS[table]}
        for row in t.get(table).orderBy(KEYS[table]).collect():
            values = {c: row[c] for c in unique if row[c] is not None}
            key = row[KEYS[table]]
            if (table, key) in broken:
                reason = "constraint"
            elif any(v in unique[c] for c, v in values.items()):
                reason = "duplicate"
            elif any(row[c] is not None and row[c] not in loaded[parent] for child, c, parent in quality.REFERENCES if child == table):
                reason = "orphan"
            else:
                loaded[table].add(key)
                for c, v in values.items():
                    unique[c].add(v)
                continue
            refused.add((table, key, reason))
    return loaded, refused


def without_blanks(t):
    def clean(df):
        rows = [tuple(None if c in ("phone", "email") and v is not None and not v.strip() else v for c, v in zip(df.columns, r)) for r in df.collect()]
        return t.spark.createDataFrame(rows, df.schema)

    return t.with_tables(**{name: clean(t.get(name)) for name in ("trainers", "members", "accounts")})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_rows_as_one_by_one(spark, tmp_path, folder):
    t = Tables(spark, data_dir(folder))
    refused = [tuple(r) for r in enforce_schema(t, str(tmp_path / "out")).collect()]
    loaded, wanted = one_by_one(without_blanks(t))
    assert sorted(refused) == sorted(wanted)
    after = Tables.of(spark, **{name: spark.read.parquet(str(tmp_path / "out" / name)) for name in DOMAIN_TABLES})
    for name in DOMAIN_TABLES:
        assert {r[0] for r in after.get(name).select(KEYS[name]).collect()} == loaded[name]
    for check in (quality.check_constraints, quality.find_duplicates, quality.find_orphans):
        assert check(after).count() == 0


def test_values_of_refused_rows_stay_free(spark, tmp_path):
    """Made-up members: 2 repeats the phone of 1, so its email is free for 3; 4 has no phone left."""
    def member(key, phone, email):
        return key, f"Member {key}", phone, email, None, None, None, dt.date(2026, 1, 1), "Active", THEN

    members = [member(1, "100", "a@x"), member(2, "100", "b@x"), member(3, "300", "b@x"), member(4, "  ", "d@x"), member(5, "500", " "), member(6, "600", "")]
    logs = [(1, 2, dt.date(2026, 1, 5), 80.0, 20.0, None, THEN), (2, 3, dt.date(2026, 1, 5), 80.0, 20.0, None, THEN)]
    t = Tables.of(spark, members=spark.createDataFrame(members, SCHEMAS["members"]), progress=spark.createDataFrame(logs, SCHEMAS["progress"]))
    refused = enforce_schema(t, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in refused.collect()) == [("members", 2, "duplicate"), ("members", 4, "constraint"), ("progress", 1, "orphan")]
    assert [(r.member_id, r.email, r.reason) for r in spark.read.parquet(str(tmp_path / "out/refused/members")).orderBy("member_id").collect()] == [
        (2, "b@x", "duplicate"), (4, "d@x", "constraint")]
