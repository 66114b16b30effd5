"""Estimates and models against exact answers and their quality bars."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clubhouse.functions import time_slot, wall_seconds
from clubhouse.operators import insights as I
from clubhouse.tables import Tables
from helpers import data_dir


def test_monthly_uniques_within_five_percent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    exact = {r.m: r.n for r in t.attendance.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("member_id").alias("n")).collect()}
    got = {r.month: r.approx_unique_members for r in I.approx_monthly_unique_members(t).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, m


def test_quantiles_within_five_percent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    secs = wall_seconds("check_out_date", "check_out_time") - wall_seconds("check_in_date", "check_in_time")
    rows = (t.attendance.filter(F.col("check_out_time").isNotNull())
            .select(time_slot("check_in_time").alias("s"), (secs / 60.0).alias("m")).filter("m IS NOT NULL").collect())
    by = {}
    for r in rows:
        by.setdefault(r.s, []).append(r.m)
    for r in I.visit_duration_quantiles(t).collect():
        v = sorted(by[r.time_slot])
        assert r.visits == len(v)
        for q, est in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            exact = next(x for i, x in enumerate(v) if (i + 1) >= q * len(v))
            assert abs(est - exact) <= 0.05 * abs(exact), (r.time_slot, q)


def test_frequent_visitors_thresholds(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = {r.member_id: r.est_visits for r in I.frequent_visitors(t).collect()}
    recent = t.attendance.filter(F.col("check_in_date").between(dt.date(2026, 7, 14), dt.date(2026, 8, 13)))
    n = recent.count()
    counts = {r.member_id: r["count"] for r in recent.groupBy("member_id").count().collect()}
    for m, c in counts.items():
        if c >= 0.001 * n:
            assert m in got and abs(got[m] - c) <= 0.02 * c
        if c < 0.0009 * n:
            assert m not in got
    assert 7 in got  # the shared walk-in account


def test_churn_model_beats_bar(spark):
    t = Tables(spark, data_dir("sf0.01"))
    scores = I.churn_risk_model(t)
    labels = I.churn_examples(t).select("subscription_id", "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(
        scores.join(labels, "subscription_id"))
    assert auc >= 0.62
    assert scores.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_forecast_no_worse_than_recent_mean(spark):
    for folder in ("sf0.001", "sf0.01"):
        t = Tables(spark, data_dir(folder))
        fc = I.occupancy_forecast(t).collect()
        assert len(fc) == 28 and all(r.forecast >= 0 for r in fc)
        series = {r.date: r.c for r in I.daily_counts(t, dt.date(2026, 6, 1), dt.date(2026, 8, 13)).collect()}
        base = sum(series[dt.date(2026, 7, 16) - dt.timedelta(days=i)] for i in range(28)) / 28
        mae = sum(abs(r.forecast - r.actual) for r in fc) / 28
        assert mae <= sum(abs(base - r.actual) for r in fc) / 28 + 1e-9
        assert [r.actual for r in fc] == [series[r.date] for r in fc]


def test_forecast_follows_the_weekdays(spark):
    """Made-up club: 30 visits on weekdays and 6 at weekends, so no flat forecast comes close."""
    day = F.explode(F.sequence(F.lit(dt.date(2026, 1, 1)), F.lit(dt.date(2026, 8, 13))))
    visits = (spark.range(1).select(day.alias("check_in_date"))
              .withColumn("member_id", F.explode(F.sequence(F.lit(1), F.when(F.weekday("check_in_date") < 5, 30).otherwise(6)))))
    fc = I.occupancy_forecast(Tables.of(spark, attendance=visits)).collect()
    assert [r.actual for r in fc] == [30 if r.date.weekday() < 5 else 6 for r in fc]
    assert all(abs(r.forecast - r.actual) < 1 for r in fc)
