"""Subscription lifecycle jobs over whole tables: expiry alerts, the daily
expiry sweep and its backfill, the login roster, id assignment, deletes with
the schema's foreign-key actions, and membership spells.

A job that changes tables returns a ``JobResult``: the per-row verdicts plus
the rows it adds and changes. ``commit`` writes these, and not the tables
they belong to, into a new folder; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clubhouse.defaults import ADMIN_EMAIL, AS_OF, LIVE_SUBSCRIPTION
from clubhouse.functions import trim_unicode
from clubhouse.functions.ranking import global_positions
from clubhouse.session import materialize
from clubhouse.tables import KEYS, SCHEMAS, Tables, conform


@dataclass
class JobResult:
    """What a job decided and what it does to the tables of ``before``: rows it adds,
    existing rows as they are after it, keys of rows it removes, and tables that
    it replaces altogether."""

    verdicts: DataFrame
    before: Tables
    added: dict[str, DataFrame] = field(default_factory=dict)
    changed: dict[str, DataFrame] = field(default_factory=dict)
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)

    def _after(self, name: str) -> DataFrame:
        rows = self.before.get(name)
        if name in self.removed:
            rows = rows.join(self.removed[name], KEYS[name], "left_anti").select(*rows.columns)
        if name in self.changed:
            new = self.changed[name]
            rows = rows.join(new.select(KEYS[name]), KEYS[name], "left_anti").select(*rows.columns).unionByName(conform(new, name))
        return rows.unionByName(conform(self.added[name], name)) if name in self.added else rows

    @property
    def tables(self) -> dict[str, DataFrame]:
        """Every table the job touched, whole, as it is after the job."""
        return {name: self._after(name) for name in {**self.changed, **self.added, **self.removed}} | self.replaced

    def apply_to(self, t: Tables) -> Tables:
        return t.with_tables(**self.tables)


def commit(result: JobResult, out_dir: str, verdict_name: str = "verdicts") -> DataFrame:
    """Write a result under ``out_dir`` (a new folder): the verdicts, replaced tables
    under their names, and added and changed rows and the keys of removed ones in
    folders of their own. Returns the verdicts as written."""
    for folder, tables in (("", result.replaced), ("added/", result.added), ("changed/", result.changed)):
        for name, df in tables.items():
            conform(df, name).write.mode("errorifexists").parquet(f"{out_dir}/{folder}{name}")
    for name, keys in result.removed.items():
        keys.write.mode("errorifexists").parquet(f"{out_dir}/removed/{name}")
    result.verdicts.write.mode("errorifexists").parquet(f"{out_dir}/{verdict_name}")
    return result.verdicts.sparkSession.read.parquet(f"{out_dir}/{verdict_name}")


def committed(result: JobResult, out_dir: str) -> JobResult:
    """``result`` read back from the folder it was committed to."""
    read = result.verdicts.sparkSession.read

    def stored(folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: read.parquet(f"{out_dir}/{folder}{name}") for name in tables}

    return JobResult(read.parquet(f"{out_dir}/verdicts"), result.before, stored("added/", result.added),
                     stored("changed/", result.changed), stored("", result.replaced), stored("removed/", result.removed))


def max_id(df: DataFrame, key: str) -> int:
    """Largest id in a table (0 when empty): one scalar to the driver."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def _as_of_col(as_of) -> Column:
    return F.lit(as_of) if isinstance(as_of, dt.date) else as_of


def alert_message(alert_type: Column, member_id: Column, days: Column) -> Column:
    return (F.when(alert_type == "Expired", F.concat(F.lit("Membership for member ID "), member_id.cast("string"),
                                                     F.lit(" has expired.")))
            .otherwise(F.concat(alert_type, F.lit(": Subscription expires in "), days.cast("string"),
                                F.lit(" days."))))


def alerts_for_new_subscriptions(subs: DataFrame, as_of: dt.date | Column = AS_OF) -> DataFrame:
    """At most one alert per subscription from its end date relative to
    ``as_of`` (a date, or a column for a per-row clock), any status."""
    clock = _as_of_col(as_of)
    d = F.datediff("end_date", clock)
    typ = F.when(d < 0, "Expired").when(d <= 3, "Urgent").otherwise("Warning")
    return (subs.filter(d <= 7)
            .select("subscription_id", "member_id", typ.alias("alert_type"), d.cast("int").alias("days_left"),
                    alert_message(typ, F.col("member_id"), d).alias("message"), clock.alias("alert_date"),
                    F.lit(0).alias("is_read")))


def number_alerts(new_alerts: DataFrame, order: list, start: int, as_of) -> DataFrame:
    """Give new alert rows ids start+1, start+2, ... in ``order`` and fill the
    table's remaining columns."""
    ranked = global_positions(new_alerts, order, "alert_id", start=start)
    return conform(ranked.withColumn("created_at", F.to_timestamp_ntz(F.date_format(_as_of_col(as_of),
                                                                                    "yyyy-MM-dd"))), "alerts")


# Passes of the sweep, in the order the last write wins.
EXPIRED_PASS, URGENT_PASS, WARNING_PASS = 1, 2, 3


def expiry_sweep(t: Tables, as_of: dt.date = AS_OF, escalate: bool = False) -> JobResult:
    """Expire lapsed live subscriptions, flag those ending within seven days,
    raise alerts the alerts table lacks, and copy the status to members.

    The three date ranges are disjoint, so one projection classifies every
    subscription; no per-row loop. With ``escalate`` an Expiring Soon row may
    still receive its Urgent alert."""
    subs = t.subscriptions
    d = F.datediff("end_date", F.lit(as_of))
    status = F.col("status")
    urgent_from = status.isin(*LIVE_SUBSCRIPTION) if escalate else (status == "Active")
    pass_no = (F.when(status.isin(*LIVE_SUBSCRIPTION) & (d < 0), EXPIRED_PASS)
               .when(urgent_from & d.between(0, 3), URGENT_PASS)
               .when((status == "Active") & d.between(4, 7), WARNING_PASS))
    moves = (subs.select("subscription_id", "member_id", F.col("status").alias("old_status"),
                         pass_no.alias("pass_no"), d.alias("d"))
             .filter(F.col("pass_no").isNotNull())
             .withColumn("new_status", F.when(F.col("pass_no") == EXPIRED_PASS, "Expired").otherwise("Expiring Soon"))
             .withColumn("alert_type", F.when(F.col("pass_no") == EXPIRED_PASS, "Expired")
                         .when(F.col("pass_no") == URGENT_PASS, "Urgent").otherwise("Warning"))
             .withColumn("days_left", F.when(F.col("pass_no") == EXPIRED_PASS, -1).otherwise(F.col("d")).cast("int")))
    result = _sweep_result(t, moves.withColumn("as_of", F.lit(as_of)))
    return replace(result, verdicts=result.verdicts.drop("as_of"))


def _sweep_result(t: Tables, moves: DataFrame) -> JobResult:
    """What some transitions of subscriptions do to the tables. Where a member or a
    subscription has several, the last one by date and pass counts."""
    held = t.alerts.select("subscription_id", "alert_type").distinct().withColumn("_held", F.lit(True))
    moves = materialize(moves.join(held, ["subscription_id", "alert_type"], "left")
                        .withColumn("alert_created", F.col("_held").isNull()).drop("_held"))
    verdicts = moves.select("as_of", "subscription_id", "member_id", "old_status", "new_status", "alert_type", "days_left", "alert_created")
    order = F.struct("as_of", "pass_no", "subscription_id")
    new_subs = (t.subscriptions.join(moves.groupBy("subscription_id").agg(F.max_by("new_status", order).alias("_ns")), "subscription_id")
                .withColumn("status", F.col("_ns")).drop("_ns"))
    member_status = moves.groupBy("member_id").agg(F.max_by("new_status", order).alias("_ms"))
    new_members = t.members.join(member_status, "member_id").withColumn("membership_status", F.col("_ms")).drop("_ms")
    created = moves.filter("alert_created").select(
        "subscription_id", "member_id", "alert_type", "days_left", "pass_no",
        alert_message(F.col("alert_type"), F.col("member_id"), F.col("days_left")).alias("message"),
        F.col("as_of").alias("alert_date"), F.lit(0).alias("is_read"))
    new_alerts = number_alerts(created, ["alert_date", "pass_no", "subscription_id"], max_id(t.alerts, "alert_id"), F.col("alert_date"))
    return JobResult(verdicts, t, added={"alerts": new_alerts}, changed={"subscriptions": new_subs, "members": new_members})


def _moves_between(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """All transitions that daily sweeps from ``start`` to ``end`` make, in one pass. A
    subscription has two at most: an Active one is flagged on the first day in the
    week before its end, and a live one expires on the day after it."""
    first, last, status = F.lit(start), F.lit(end), F.col("status")
    flag_day = F.greatest(first, F.date_sub("end_date", 7))
    flagged = (status == "Active") & (flag_day <= F.least(last, F.col("end_date")))
    left = F.datediff("end_date", flag_day)
    urgent = left <= 3
    expiry_day = F.greatest(first, F.date_add("end_date", 1))

    def move(when: Column, day: Column, old: Column, new: str, alert: Column, days: Column, pass_no: Column) -> Column:
        return F.when(when, F.struct(day.alias("as_of"), old.alias("old_status"), F.lit(new).alias("new_status"), alert.alias("alert_type"),
                                     days.cast("int").alias("days_left"), pass_no.alias("pass_no")))

    moves = F.array_compact(F.array(
        move(flagged, flag_day, status, "Expiring Soon", F.when(urgent, "Urgent").otherwise("Warning"), left,
             F.when(urgent, URGENT_PASS).otherwise(WARNING_PASS)),
        move(status.isin(*LIVE_SUBSCRIPTION) & (expiry_day <= last), expiry_day, F.when(flagged, "Expiring Soon").otherwise(status), "Expired",
             F.lit("Expired"), F.lit(-1), F.lit(EXPIRED_PASS))))
    return subs.select("subscription_id", "member_id", F.inline(moves))


BACKFILL_LOG = "first date, last date, folder string, layers array<string>"
#: So many layers of changes are merged into one.
LAYERS = 8


def _newest(t: Tables, layers: list[str]) -> dict[str, DataFrame]:
    """The rows that some layers of changes hold, each key's from the latest layer that has it."""
    found = {}
    for name in ("subscriptions", "members", "alerts"):
        held = [t.spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/changed/{name}").withColumn("_layer", F.lit(i)) for i, folder in enumerate(layers)]
        rows = reduce(DataFrame.unionByName, held)
        latest = rows.groupBy(KEYS[name]).agg(F.max("_layer").alias("_layer"))
        found[name] = rows.join(latest, [KEYS[name], "_layer"]) if len(layers) > 1 else rows
    return found


def _layered(t: Tables, layers: list[str]) -> Tables:
    """The tables of ``t`` with all changes of some layers."""
    return t.with_tables(**JobResult(None, t, changed=_newest(t, layers)).tables) if layers else t


def _backfill_log(spark, work_dir: str) -> list[Row]:
    """The finished spans of days of a backfill, in order: the folder of each span's
    verdicts, and the layers of changes that lead from the given tables to those after it."""
    try:
        return sorted(spark.read.schema(BACKFILL_LOG).parquet(f"{work_dir}/days").collect())
    except AnalysisException:  # no day has been finished
        return []


def sweep_backfill(t: Tables, work_dir: str, start: dt.date = dt.date(2026, 8, 1),
                   end: dt.date = AS_OF, days_at_once: int = 31) -> DataFrame:
    """Replay the daily sweep for every date from ``start`` to ``end``, as if each day
    ran on the previous day's output. Returns every day's transitions with its
    ``as_of``; ``backfilled_tables`` gives the tables after the last day.

    Spans of ``days_at_once`` days are worked out in one pass each and write only the
    rows that they add or change. These layers lie over the given tables, and from
    time to time they are merged into one. A span is entered in the log of
    ``work_dir`` once all its output is written. A backfill that was stopped, or is
    given a later ``end``, goes on after the last day of the log and writes to new
    folders, so nothing half-written is read."""
    log = _backfill_log(t.spark, work_dir)
    layers = log[-1].layers if log else []
    next_day = log[-1].last + dt.timedelta(days=1) if log else start
    written = [span.folder for span in log]
    while next_day <= end:
        last = min(end, next_day + dt.timedelta(days=days_at_once - 1))
        folder = f"{work_dir}/{next_day.isoformat()}-{uuid.uuid4().hex}"
        now = _layered(t, layers)
        result = _sweep_result(now, _moves_between(now.subscriptions, next_day, last))
        commit(JobResult(result.verdicts, now, changed=result.changed | result.added), folder)
        layers = [*layers, folder]
        if len(layers) > LAYERS:
            merged = JobResult(result.verdicts.limit(0), now, changed=_newest(t, layers))
            commit(merged, f"{folder}/merged")
            layers = [f"{folder}/merged"]
        t.spark.createDataFrame([(next_day, last, folder, layers)], BACKFILL_LOG).coalesce(1).write.mode("append").parquet(f"{work_dir}/days")
        written.append(folder)
        next_day = last + dt.timedelta(days=1)
    return (t.spark.read.parquet(*[f"{folder}/verdicts" for folder in written]).filter(F.col("as_of").between(F.lit(start), F.lit(end)))
            .select("as_of", "subscription_id", "member_id", "old_status", "new_status", "alert_type", "days_left", "alert_created"))


def backfilled_tables(t: Tables, work_dir: str) -> Tables:
    """The tables as they are after the last finished day of a backfill of ``t``."""
    log = _backfill_log(t.spark, work_dir)
    return _layered(t, log[-1].layers) if log else t


def status_history(t: Tables, work_dir: str, start: dt.date = dt.date(2026, 8, 1), end: dt.date = AS_OF) -> DataFrame:
    """Every status that members and subscriptions held before, during and after the daily
    sweeps from ``start`` to ``end``, with its first and last date (null where it
    began before ``start`` or still holds on ``end``).

    The sweeps' changes are kept in ``work_dir`` as in ``sweep_backfill``: a later
    ``end`` adds its days to them, and days already there are not run again."""
    moves = sweep_backfill(t, work_dir, start, end)
    passes = F.when(F.col("alert_type") == "Expired", EXPIRED_PASS).when(F.col("alert_type") == "Urgent", URGENT_PASS).otherwise(WARNING_PASS)
    last = F.max_by("new_status", F.struct(passes, "subscription_id")).alias("status")  # the day's last write counts

    def statuses(name: str, column: str) -> DataFrame:
        key = F.col(KEYS[name]).alias("row_key")
        given = t.get(name).select(key, F.lit(None).cast("date").alias("valid_from"), F.col(column).alias("status"))
        swept = moves.join(t.get(name).select(KEYS[name]), KEYS[name], "left_semi").groupBy(key, F.col("as_of").alias("valid_from")).agg(last)
        return given.unionByName(swept).withColumn("table_name", F.lit(name))

    held = statuses("members", "membership_status").unionByName(statuses("subscriptions", "status"))
    by_date = Window.partitionBy("table_name", "row_key").orderBy("valid_from")
    new = F.col("valid_from").isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(by_date))
    return (held.withColumn("new", new).filter("new")
            .select("table_name", "row_key", F.row_number().over(by_date).alias("version"), "status", "valid_from",
                    F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to")))


def provision_accounts(t: Tables, admin_email: str = ADMIN_EMAIL) -> DataFrame:
    """Login roster: the admin, then trainers by id, then members by id, each
    with a non-blank email; an email already admitted (compared exactly) is
    skipped. user_id numbers admitted accounts 1, 2, 3, ... in that order."""
    spark = t.spark
    admin = spark.createDataFrame([(0, 0, admin_email, "Admin", None)],
                                  "grp int, id bigint, email string, role string, reference_id bigint")
    trainers = t.trainers.select(F.lit(1).alias("grp"), F.col("trainer_id").alias("id"), "email",
                                 F.lit("Trainer").alias("role"), F.col("trainer_id").alias("reference_id"))
    members = t.members.select(F.lit(2).alias("grp"), F.col("member_id").alias("id"), "email",
                               F.lit("Member").alias("role"), F.col("member_id").alias("reference_id"))
    cands = admin.unionByName(trainers.unionByName(members)
                              .filter(F.col("email").isNotNull() & (trim_unicode("email") != "")))
    first = cands.groupBy("email").agg(F.min(F.struct("grp", "id")).alias("_f"))
    admitted = (cands.join(first, "email")
                .filter((F.col("grp") == F.col("_f.grp")) & (F.col("id") == F.col("_f.id"))).drop("_f"))
    return (global_positions(admitted, ["grp", "id"], "user_id")
            .select("user_id", "email", "role", "reference_id"))


def assign_ids(df: DataFrame, order: list, start: int, name: str = "new_id") -> DataFrame:
    """Consecutive ids start+1, start+2, ... in ``order`` (a total order),
    the same however the input is partitioned or split into files."""
    return global_positions(df, order, name, start=start)


def delete_entities(t: Tables, targets: DataFrame) -> JobResult:
    """Delete members, subscriptions, plans or trainers named by
    ``targets(table_name, id)`` with the schema's delete actions.

    Members cascade to their subscriptions, visits, alerts and progress, and
    to the alerts of those subscriptions; subscriptions cascade to alerts; a
    plan is refused while a remaining subscription references it; a deleted
    trainer's subscriptions keep living with a NULL trainer."""
    def wanted(table):
        return targets.filter(F.col("table_name") == table).select(F.col("id").alias("_id")).distinct()

    members_del = t.members.select("member_id").join(wanted("members").withColumnRenamed("_id", "member_id"),
                                                     "member_id", "left_semi")
    subs = t.subscriptions
    subs_del = (subs.join(members_del, "member_id", "left_semi").select("subscription_id")
                .unionByName(subs.select("subscription_id")
                             .join(wanted("subscriptions").withColumnRenamed("_id", "subscription_id"),
                                   "subscription_id", "left_semi"))
                .distinct())
    att_del = t.attendance.join(members_del, "member_id", "left_semi").select("attendance_id")
    prog_del = t.progress.join(members_del, "member_id", "left_semi").select("progress_id")
    alerts_del = (t.alerts.join(members_del, "member_id", "left_semi").select("alert_id")
                  .unionByName(t.alerts.join(subs_del, "subscription_id", "left_semi").select("alert_id"))
                  .distinct())
    trainers_del = t.trainers.select("trainer_id").join(
        wanted("trainers").withColumnRenamed("_id", "trainer_id"), "trainer_id", "left_semi")
    remaining = subs.join(subs_del, "subscription_id", "left_anti")
    plan_targets = t.plans.select("plan_id").join(wanted("plans").withColumnRenamed("_id", "plan_id"),
                                                  "plan_id", "left_semi")
    plans_refused = plan_targets.join(remaining.select("plan_id"), "plan_id", "left_semi")
    plans_del = plan_targets.join(plans_refused, "plan_id", "left_anti")
    nulled = remaining.join(trainers_del, "trainer_id", "left_semi").select("subscription_id")

    def rows(df, table, key, action):
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit(action).alias("action"))

    verdicts = (rows(members_del, "members", "member_id", "deleted")
                .unionByName(rows(subs_del, "subscriptions", "subscription_id", "deleted"))
                .unionByName(rows(att_del, "attendance", "attendance_id", "deleted"))
                .unionByName(rows(prog_del, "progress", "progress_id", "deleted"))
                .unionByName(rows(alerts_del, "alerts", "alert_id", "deleted"))
                .unionByName(rows(trainers_del, "trainers", "trainer_id", "deleted"))
                .unionByName(rows(plans_del, "plans", "plan_id", "deleted"))
                .unionByName(rows(plans_refused, "plans", "plan_id", "refused"))
                .unionByName(rows(nulled, "subscriptions", "subscription_id", "nulled")))
    new_subs = (remaining.join(trainers_del.withColumn("_gone", F.lit(True)), "trainer_id", "left")
                .withColumn("trainer_id", F.when(F.col("_gone").isNull(), F.col("trainer_id"))).drop("_gone"))
    tables = {
        "members": t.members.join(members_del, "member_id", "left_anti"),
        "subscriptions": conform(new_subs, "subscriptions"),
        "attendance": t.attendance.join(members_del, "member_id", "left_anti"),
        "progress": t.progress.join(members_del, "member_id", "left_anti"),
        "alerts": t.alerts.join(alerts_del, "alert_id", "left_anti"),
        "trainers": t.trainers.join(trainers_del, "trainer_id", "left_anti"),
        "plans": t.plans.join(plans_del, "plan_id", "left_anti"),
    }
    return JobResult(verdicts, t, replaced={k: conform(v, k) for k, v in tables.items()})


def membership_spells(t: Tables, partitions: int | None = None) -> DataFrame:
    """Merge each member's non-cancelled subscriptions into continuous spells:
    a subscription starting at most one day after the latest end seen so far
    extends the spell, otherwise it opens a new one.

    Subscriptions are range-partitioned on (member, start, id), so a member
    with a very long history spreads over several partitions. Inside a
    partition a running maximum and a running count of new spells follow the
    rows in order; what earlier partitions contribute (their latest end and
    their number of spells, per member) comes from one small row per
    (partition, member)."""
    spark = t.spark
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (t.subscriptions.filter((F.col("status") != "Cancelled") & (F.col("start_date") <= F.col("end_date")))
         .select("member_id", "subscription_id", "start_date", "end_date"))
    keys = [F.col("member_id"), F.col("start_date"), F.col("subscription_id")]
    rows = materialize(s.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                       .withColumn("_mid", F.monotonically_increasing_id())
                       .withColumn("_pid", F.shiftright("_mid", 33)))
    local = Window.partitionBy("_pid", "member_id").orderBy("_mid")
    earlier = Window.partitionBy("member_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)

    def carry(df, cols):
        renamed = df.withColumnRenamed("_pid", "_cpid").withColumnRenamed("member_id", "_cmember")
        cond = (F.col("_pid") == F.col("_cpid")) & F.col("member_id").eqNullSafe(F.col("_cmember"))
        return cond, renamed.select("_cpid", "_cmember", *cols)

    ends = rows.groupBy("_pid", "member_id").agg(F.max("end_date").alias("_pmax"))
    ends = ends.select("_pid", "member_id", F.max("_pmax").over(earlier).alias("_carry_end"))
    cond, right = carry(ends, ["_carry_end"])
    x = rows.join(right, cond).drop("_cpid", "_cmember")
    prev_end = F.greatest(F.max("end_date").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry_end"))
    x = materialize(x.withColumn("_new", F.when(prev_end.isNull() | (F.col("start_date") > F.date_add(prev_end, 1)), 1)
                                 .otherwise(0)))
    spells = x.groupBy("_pid", "member_id").agg(F.sum("_new").alias("_pnew"))
    spells = spells.select("_pid", "member_id", F.coalesce(F.sum("_pnew").over(earlier), F.lit(0)).alias("_carry_new"))
    cond, right = carry(spells, ["_carry_new"])
    x = x.join(right, cond).drop("_cpid", "_cmember")
    x = x.withColumn("_spell", F.col("_carry_new") + F.sum("_new").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (x.groupBy("member_id", "_spell")
            .agg(F.min("start_date").alias("spell_start"), F.max("end_date").alias("spell_end"),
                 F.count(F.lit(1)).alias("subscriptions"))
            .select("member_id", "spell_start", "spell_end", "subscriptions",
                    (F.datediff("spell_end", "spell_start") + 1).cast("int").alias("days_covered")))
