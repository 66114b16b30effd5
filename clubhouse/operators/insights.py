"""Estimates and models over attendance: sketched monthly uniques, visit
length quantiles, heavy visitors, a churn model and a daily check-in
forecast."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.functions import time_slot, wall_seconds
from clubhouse.session import materialize
from clubhouse.tables import Tables


def approx_monthly_unique_members(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Visits per month with a HyperLogLog++ estimate of distinct members
    (relative standard deviation ``rsd``): a fixed-size sketch per month
    and task, merged after the shuffle."""
    return (t.attendance.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_visits"),
                 F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_unique_members"))
            .orderBy(F.desc("month")))


def visit_duration_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed-visit minutes per
    time slot (Greenwald-Khanna summaries, merged across tasks)."""
    secs = (wall_seconds("check_out_date", "check_out_time") - wall_seconds("check_in_date", "check_in_time"))
    v = (t.attendance.filter(F.col("check_out_time").isNotNull())
         .select(time_slot("check_in_time").alias("time_slot"), (secs / 60.0).alias("m"))
         .filter(F.col("m").isNotNull()))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return (v.groupBy("time_slot").agg(F.count(F.lit(1)).alias("visits"), q.alias("q"))
            .select("time_slot", "visits", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes")))


def frequent_visitors(t: Tables, as_of: dt.date = AS_OF, days: int = 30, phi: float = 0.001) -> DataFrame:
    """Members holding at least a ``phi`` share of the visits dated from
    ``as_of - days`` to ``as_of``. Counting per member with map-side
    combining moves one partial count per member and task, so the counts are
    exact (a sketch would save nothing here) and the threshold is exact."""
    recent = t.attendance.filter(F.col("check_in_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    total = recent.count()
    per = recent.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.filter(F.col("n") >= F.lit(phi * total))
            .select("member_id", F.col("n").cast("double").alias("est_visits"),
                    (F.col("n") / F.lit(float(total) if total else float("nan"))).alias("share")))


# --------------------------------------------------------------------------
# Churn model
# --------------------------------------------------------------------------

FEATURES = ["visits_30", "visits_90", "days_since_visit", "prior_subs", "tenure_days", "term_days",
            "has_trainer", "late_renewals"]


def _member_days(subs: DataFrame, visits: DataFrame) -> DataFrame:
    """What is known of each member on each day that counts for them, from the days before
    and the month after. Rows are counted by member and day first, so a member has
    at most one row a day, however many subscriptions and visits they have."""
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    marks = [(start, "starts"), (F.greatest(start, end + 1), "ended"), (end, None)]
    counts = ("starts", "ended", "visits")

    def marked(rows: DataFrame, day: Column, what: str | None) -> DataFrame:
        return rows.select("member_id", day.alias("day"), *[F.lit(int(c == what)).alias(c) for c in counts])

    rows = reduce(DataFrame.unionByName, [marked(subs, day, what) for day, what in marks] + [marked(visits, F.unix_date("check_in_date"), "visits")])
    daily = rows.filter("day is not null").groupBy("member_id", "day").agg(*[F.sum(c).alias(c) for c in counts])
    by_day = Window.partitionBy("member_id").orderBy("day")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "member_id", F.date_from_unix_date("day").alias("end_date"),
        F.sum("starts").over(by_day.rangeBetween(1, 30)).alias("next_starts"),
        F.sum("starts").over(so_far).alias("starts"),
        F.min(F.when(F.col("starts") > 0, F.col("day"))).over(so_far).alias("first_start"),
        F.sum("ended").over(so_far).alias("ended"),
        F.sum("visits").over(by_day.rangeBetween(-29, 0)).alias("visits_30"),
        F.sum("visits").over(by_day.rangeBetween(-89, 0)).alias("visits_90"),
        F.max(F.when(F.col("visits") > 0, F.col("day"))).over(so_far).alias("last_visit"))


def churn_examples(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per non-cancelled subscription with its label (no other
    non-cancelled subscription of the member starts within 30 days after its
    end) and features that use only rows dated on or before its end."""
    subs = (t.subscriptions.filter(F.col("status") != "Cancelled")
            .select("subscription_id", "member_id", "trainer_id", "start_date", "end_date"))
    known = subs.join(_member_days(subs, t.attendance), ["member_id", "end_date"], "left")
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    others_next = F.col("next_starts") - start.between(end + 1, end + 30).cast("int")

    def number(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("double")

    return known.select(
        "subscription_id", "member_id", "end_date",
        (1 - F.coalesce(others_next > 0, F.lit(False)).cast("int")).cast("double").alias("label"),
        number(F.col("visits_30")).alias("visits_30"), number(F.col("visits_90")).alias("visits_90"),
        F.least(F.coalesce(end - F.col("last_visit"), F.lit(365)), F.lit(365)).cast("double").alias("days_since_visit"),
        number(F.col("starts") - (start <= end).cast("int")).alias("prior_subs"),
        number(end - F.least("first_start", start)).alias("tenure_days"),
        (end - start).cast("double").alias("term_days"),
        F.col("trainer_id").isNotNull().cast("double").alias("has_trainer"),
        number(F.col("ended")).alias("late_renewals"))


def churn_risk_model(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Train a logistic regression on subscriptions that ended 365 to 121 days
    before ``as_of``, and score those that ended 120 to 31 days before it
    with the probability that the member lapses."""
    ex = materialize(churn_examples(t, as_of))
    d = F.datediff(F.lit(as_of), F.col("end_date"))
    train = ex.filter(d.between(121, 365))
    held = ex.filter(d.between(31, 120))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    return (model.transform(held.drop("label"))
            .select("subscription_id", "member_id", vector_to_array("probability")[1].alias("churn_score")))


# --------------------------------------------------------------------------
# Daily check-in forecast
# --------------------------------------------------------------------------

def daily_counts(t: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """c(d) for every date from ``first`` to ``last``, zero when no visit."""
    spark = t.spark
    counts = (t.attendance.filter(F.col("check_in_date").between(F.lit(first), F.lit(last)))
              .groupBy(F.col("check_in_date").alias("date")).agg(F.count(F.lit(1)).alias("c")))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return dates.join(counts, "date", "left").select("date", F.coalesce("c", F.lit(0)).alias("c"))


def _weekday_shares(days: DataFrame) -> Column:
    """The mean count of a date's weekday in ``days``, relative to the mean over all weekdays."""
    means = {r.day: r.c for r in days.groupBy(F.weekday("date").alias("day")).agg(F.avg("c").alias("c")).collect()}
    overall = sum(means.values()) / 7
    if len(means) < 7 or not overall:
        return F.lit(1.0)
    return F.get(F.array(*[F.lit(means[day] / overall) for day in range(7)]), F.weekday("date"))


def occupancy_forecast(t: Tables, as_of: dt.date = AS_OF, horizon: int = 28, trend_window: int = 182) -> DataFrame:
    """Forecast daily check-ins for the ``horizon`` dates up to ``as_of`` from
    the counts before them, next to the actual counts.

    The level is the mean of the last ``horizon`` days of history. A linear
    trend fitted over the last ``trend_window`` days moves it forward, but
    only when the trend's drift over the horizon exceeds the day-to-day
    noise; the slope is shrunk by its signal-to-noise ratio, so a weak trend
    barely moves the level. Weekdays get their usual share of the level if the shares
    learned from the days before the last ``horizon`` fit those clearly better than
    their plain mean does. The daily series is small (one row per date), so
    its few summary numbers are computed by Spark aggregates and combined on
    the driver."""
    cutoff = as_of - dt.timedelta(days=horizon)
    first = cutoff - dt.timedelta(days=trend_window - 1)
    series = materialize(daily_counts(t, first, as_of))
    hist = series.filter(F.col("date") <= F.lit(cutoff)).withColumn("x", F.datediff("date", F.lit(first)))
    recent = F.col("date") > F.lit(cutoff - dt.timedelta(days=horizon))
    s = hist.agg(F.regr_slope("c", "x").alias("b"), F.regr_intercept("c", "x").alias("a"),
                 F.regr_sxx("c", "x").alias("sxx"), F.avg(F.when(recent, F.col("c"))).alias("level"),
                 F.stddev(F.when(recent, F.col("c"))).alias("noise")).first()
    level, slope, noise = float(s.level or 0.0), float(s.b or 0.0), float(s.noise or 0.0)
    resid = (hist.select((F.col("c") - (F.lit(s.a or 0.0) + F.lit(slope) * F.col("x"))).alias("r"))
             .agg(F.stddev("r")).first()[0] or 0.0)
    se = resid / (s.sxx ** 0.5) if s.sxx else float("inf")
    tstat = slope / se if se and se != float("inf") else 0.0
    damp = tstat * tstat / (tstat * tstat + 25.0)
    use_trend = abs(slope) * horizon > noise
    step = damp * slope if use_trend else 0.0
    shares = _weekday_shares(hist.filter(~recent))
    plain, shared = hist.filter(recent).agg(F.avg(F.abs(F.col("c") - level)), F.avg(F.abs(F.col("c") - level * shares))).first()
    if plain is None or shared > 0.9 * plain:
        shares = F.lit(1.0)
    centre = (horizon - 1) / 2.0
    ahead = F.datediff("date", F.lit(cutoff)) + F.lit(centre)
    forecast = F.greatest((F.lit(level) + F.lit(step) * ahead) * shares, F.lit(0.0))
    return (series.filter(F.col("date") > F.lit(cutoff))
            .select("date", forecast.cast("double").alias("forecast"), F.col("c").cast("bigint").alias("actual"))
            .orderBy("date"))
