"""Merging member records that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.operators.lifecycle import JobResult
from clubhouse.operators.quality import resolve_member_identities
from clubhouse.session import materialize
from clubhouse.tables import KEYS, Tables


def merge_member_records(t: Tables) -> JobResult:
    """Keep the smallest member id of each person and remove the others. Rows of other
    tables that refer to a removed member, Member logins included, refer to the
    one kept instead; nothing else in them changes. Verdicts have one row for
    each record removed or moved. A second run finds nobody to merge."""
    people = resolve_member_identities(t).filter("member_id <> person_id").select(F.col("member_id").alias("old_member_id"), F.col("person_id").alias("new_member_id"))
    people = materialize(people)

    def referring(name: str, column: str) -> DataFrame:
        rows = t.get(name).filter("role = 'Member'") if name == "accounts" else t.get(name)
        return rows.join(people, rows[column] == people["old_member_id"]).withColumn(column, F.col("new_member_id"))

    def touched(rows: DataFrame, name: str, action: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_key"), F.lit(action).alias("action"), "old_member_id", "new_member_id")

    verdicts = touched(people.withColumn("member_id", F.col("old_member_id")), "members", "removed")
    moved = {name: referring(name, "member_id") for name in ("subscriptions", "attendance", "alerts", "progress")}
    moved["accounts"] = referring("accounts", "reference_id")
    for name, rows in moved.items():
        verdicts = verdicts.unionByName(touched(rows, name, "moved"))
    return JobResult(verdicts, t, changed=moved, removed={"members": people.select(F.col("old_member_id").alias("member_id"))})
