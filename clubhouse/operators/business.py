"""Reports for running the business: retention, list-price revenue, trainer workload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.functions import add_months_capped
from clubhouse.operators.reports import week_start
from clubhouse.tables import Tables

RETENTION_MONTHS = (1, 3, 6, 12)


def cohort_retention(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Members by registration month, and the share whose membership still runs
    after 1, 3, 6 and 12 months.

    A member is tested the day after that many months, so a first term that has
    just run out does not count. Members whose test date is yet to come are in
    the cohort but not eligible; cancelled subscriptions retain nobody."""
    tests = (t.members.select("member_id", "registration_date", F.explode(F.array(*map(F.lit, RETENTION_MONTHS))).alias("months"))
             .withColumn("test_date", F.date_add(add_months_capped(F.col("registration_date"), F.col("months")), 1)))
    subs = t.subscriptions.filter(F.col("status") != "Cancelled").select(F.col("member_id").alias("holder"), "start_date", "end_date")
    retained = tests.join(subs, (F.col("member_id") == F.col("holder")) & F.col("test_date").between(F.col("start_date"), F.col("end_date")), "left_semi")
    eligible = F.coalesce(F.col("test_date") <= F.lit(as_of), F.lit(False))
    cohort = F.date_format("registration_date", "yyyy-MM").alias("cohort")

    def count(rows: DataFrame, **totals) -> DataFrame:
        return rows.groupBy(cohort, "months").agg(*[c.alias(name) for name, c in totals.items()])

    kept = count(retained.filter(eligible), retained=F.count(F.lit(1)))
    return (count(tests, members=F.count(F.lit(1)), eligible=F.count_if(eligible)).join(kept, ["cohort", "months"], "left")
            .withColumn("retained", F.coalesce("retained", F.lit(0)))
            .withColumn("retention", F.try_divide(F.col("retained"), F.col("eligible"))).orderBy("cohort", "months"))


def plan_revenue_estimate(t: Tables) -> DataFrame:
    """Subscriptions starting in each month by plan, at the plan's present list
    price. The whole price falls in the starting month, whatever became of the
    subscription; subscriptions of unknown plans are left out."""
    sold = t.subscriptions.groupBy(F.date_format("start_date", "yyyy-MM").alias("month"), "plan_id").agg(F.count(F.lit(1)).alias("subscriptions"))
    plans = t.plans.select("plan_id", F.col("name").alias("plan_name"), F.col("price").alias("list_price"))
    return (sold.join(plans, "plan_id").select("month", "plan_id", "plan_name", "list_price", "subscriptions",
                                               (F.col("subscriptions") * F.col("list_price")).alias("revenue")).orderBy("month", "plan_id"))


def trainer_utilization(t: Tables) -> DataFrame:
    """Visits by each trainer's clients against the number of clients, by week.

    A member is a trainer's client while a subscription of theirs that is not
    cancelled names the trainer. Every trainer has a row for every week in which
    anyone came. Visits are counted by member and date before they meet the
    subscriptions, so a much-used shared account stays small."""
    week = week_start("check_in_date").alias("week_start")
    weeks = sorted(r[0] for r in t.attendance.filter("check_in_date is not null").select(week).distinct().collect())  # one a calendar week
    open_weeks = F.array(*map(F.lit, weeks)).cast("array<date>")
    subs = t.subscriptions.filter((F.col("status") != "Cancelled") & (F.col("start_date") <= F.col("end_date"))).select(
        "trainer_id", "member_id", "start_date", "end_date")
    held = F.filter(open_weeks, lambda w: w.between(week_start("start_date"), week_start("end_date")))
    clients = (subs.select("trainer_id", "member_id", F.explode(held).alias("week_start")).distinct()
               .groupBy("trainer_id", "week_start").agg(F.count(F.lit(1)).alias("clients")))
    came = t.attendance.groupBy(F.col("member_id").alias("visitor"), "check_in_date").agg(F.count(F.lit(1)).alias("n"))
    visits = (came.join(subs, (F.col("visitor") == F.col("member_id")) & F.col("check_in_date").between(F.col("start_date"), F.col("end_date")))
              .select("trainer_id", "visitor", "check_in_date", "n").distinct()
              .groupBy("trainer_id", week).agg(F.sum("n").alias("visits")))
    grid = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"), F.explode(open_weeks).alias("week_start"))
    return (grid.join(clients, ["trainer_id", "week_start"], "left").join(visits, ["trainer_id", "week_start"], "left")
            .select("trainer_id", "week_start", "trainer_name", F.coalesce("clients", F.lit(0)).alias("clients"),
                    F.coalesce("visits", F.lit(0)).alias("visits"))
            .withColumn("visits_per_client", F.try_divide(F.col("visits"), F.col("clients")))
            .orderBy("trainer_id", "week_start"))


def _month_number(date) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def membership_movement(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Members covered at the end of each month, and how many joined, returned and
    lapsed since the end of the month before.

    A subscription covers the ends of a run of months. Its first and the month
    after its last count +1 and -1, added up by member and month, so that a
    renewal without a gap leaves no trace and a member has a row for each month
    with a change at most. Months run from the first cover to the last month
    complete on ``as_of``."""
    first = _month_number(F.col("start_date"))
    beyond = _month_number(F.date_add("end_date", 1))  # the first month whose end is not covered
    subs = t.subscriptions.filter((F.col("status") != "Cancelled") & (F.col("start_date") <= F.col("end_date")))
    ends = F.when(first < beyond, 1).otherwise(0)
    steps = (subs.select("member_id", F.inline(F.array(F.struct(first.alias("month"), ends.alias("step")), F.struct(beyond.alias("month"), (-ends).alias("step")))))
             .groupBy("member_id", "month").agg(F.sum("step").alias("step")))
    by_month = Window.partitionBy("member_id").orderBy("month")
    covers = F.sum("step").over(by_month)
    moves = (steps.select("month", "step", covers.alias("after"), (F.row_number().over(by_month) == 1).alias("is_first"))
             .groupBy("month").agg(*[F.count_if(c).alias(name) for name, c in {
                 "joined": (F.col("after") > 0) & (F.col("after") == F.col("step")) & F.col("is_first"),
                 "returned": (F.col("after") > 0) & (F.col("after") == F.col("step")) & ~F.col("is_first"),
                 "lapsed": (F.col("after") == 0) & (F.col("step") < 0)}.items()]))
    complete = _month_number(F.date_add(F.lit(as_of), 1)) - 1
    months = (subs.agg(F.min(first).alias("start")).filter(F.col("start") <= complete)
              .select(F.explode(F.sequence("start", complete)).alias("month")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "returned", "lapsed")]
    closing = F.sum(F.col("joined") + F.col("returned") - F.col("lapsed")).over(Window.orderBy("month"))  # one row a month
    return (months.join(moves, "month", "left").select("month", *counts).withColumn("closing", closing)
            .select(F.format_string("%04d-%02d", F.expr("month div 12"), F.expr("month % 12 + 1")).alias("month"),
                    (F.col("closing") - F.col("joined") - F.col("returned") + F.col("lapsed")).alias("opening"), "joined", "returned", "lapsed", "closing"))


def alert_response(t: Tables, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Expiry alerts by month and type, how many were followed by another subscription of
    the member within ``days``, and how soon.

    A new subscription answers the last alert before it. Alerts count once those days
    have passed. Subscriptions are reduced to the dates on which each member
    took one, and meet the alerts in periods of ``days``, so that a member with
    very many of both doesn't pair them all."""
    subs = t.subscriptions.select("subscription_id", "member_id", F.to_date("created_at").alias("taken"))
    dates = t.alerts.groupBy("subscription_id", "alert_date").agg(F.lit(1).alias("one")).drop("one")
    next_date = F.lead("alert_date").over(Window.partitionBy("subscription_id").orderBy("alert_date"))
    last = F.least(F.date_add("alert_date", days), F.date_sub(next_date, 1))
    asked = dates.withColumn("last", last).filter(F.col("alert_date") <= F.date_sub(F.lit(as_of), days)).join(subs.drop("taken"), "subscription_id")

    def period(date) -> Column:
        return F.floor(F.unix_date(date) / (days + 1))

    taken = (subs.groupBy("member_id", "taken").agg(F.min("subscription_id").alias("low"), F.max("subscription_id").alias("high"))
             .withColumn("period", period(F.col("taken"))))
    other = (F.col("low") != F.col("subscription_id")) | (F.col("high") != F.col("subscription_id"))
    answers = (asked.withColumn("period", F.explode(F.array_distinct(F.array(period(F.col("alert_date")), period(F.col("last"))))))
               .join(taken, ["member_id", "period"]).filter(F.col("taken").between(F.col("alert_date"), F.col("last")) & other)
               .groupBy("subscription_id", "alert_date").agg(F.min("taken").alias("answer")))
    on = ["subscription_id", "alert_date"]
    alerts = t.alerts.select(*on, "alert_type").join(asked.select(*on), on).join(answers, on, "left")
    return (alerts.groupBy(F.date_format("alert_date", "yyyy-MM").alias("month"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count("answer").alias("answered"), F.avg(F.datediff("answer", "alert_date")).alias("mean_days"))
            .select("month", "alert_type", "alerts", "answered", (F.col("answered") / F.col("alerts")).alias("answer_rate"), "mean_days"))


def trainer_results(t: Tables) -> DataFrame:
    """How weight and body fat changed for each trainer's clients while they trained with
    them, and for members who train alone (no trainer).

    Compares a client's first and last measurement within subscriptions with that
    trainer; clients measured on one date only don't count. Measurements are
    reduced to one row a day and meet the subscriptions month by month."""
    values = F.array(F.struct(F.lit("weight_kg").alias("measure"), F.when((F.col("weight_kg") > 0) & (F.col("weight_kg") < float("inf")), F.col("weight_kg")).alias("value")),
                     F.struct(F.lit("body_fat_pct").alias("measure"), F.when(F.col("body_fat_pct").between(0, 100), F.col("body_fat_pct")).alias("value")))
    daily = (t.progress.select("member_id", "recorded_date", "progress_id", F.inline(values)).filter("value is not null")
             .groupBy("member_id", "measure", "recorded_date").agg(F.min_by("value", "progress_id").alias("first"), F.max_by("value", "progress_id").alias("last"))
             .withColumn("month", _month_number(F.col("recorded_date"))))
    terms = (t.subscriptions.filter((F.col("status") != "Cancelled") & (F.col("start_date") <= F.col("end_date"))).select("trainer_id", "member_id", "start_date", "end_date").distinct()
             .withColumn("month", F.explode(F.sequence(_month_number(F.col("start_date")), _month_number(F.col("end_date"))))))
    change = F.max_by("last", "recorded_date") - F.min_by("first", "recorded_date")
    clients = (daily.join(terms, ["member_id", "month"]).filter(F.col("recorded_date").between(F.col("start_date"), F.col("end_date")))
               .groupBy("trainer_id", "measure", "member_id").agg(change.alias("change"), (F.min("recorded_date") < F.max("recorded_date")).alias("measured_twice"))
               .filter("measured_twice"))
    totals = clients.groupBy("trainer_id", "measure").agg(F.count(F.lit(1)).alias("clients"), F.round(F.sum("change"), 1).alias("total_change"))
    trainers = t.trainers.select("trainer_id", F.col("full_name").alias("trainer_name"), F.lit(True).alias("known"))
    return (totals.join(trainers, "trainer_id", "left").filter("known or trainer_id is null")
            .select("trainer_id", "measure", "trainer_name", "clients", "total_change", (F.col("total_change") / F.col("clients")).alias("mean_change")))
