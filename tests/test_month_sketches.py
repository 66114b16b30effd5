"""Stored month sketches against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from clubhouse.sources import month_sketches
from clubhouse.tables import Tables
from helpers import data_dir


def test_estimates_stay_close_and_visits_exact(spark, tmp_path):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, data_dir(folder))
        exact = {r.m: (r.v, r.n) for r in t.attendance.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("m"))
                 .agg(F.count(F.lit(1)).alias("v"), F.count_distinct("member_id").alias("n")).collect()}
        got = {r.month: (r.total_visits, r.approx_unique_members) for r in month_sketches.monthly_unique_members(t, str(tmp_path / folder)).collect()}
        assert got.keys() == exact.keys()
        for month, (visits, members) in exact.items():
            assert got[month][0] == visits and abs(got[month][1] - members) <= 0.05 * members


def test_repeated_delivery_changes_nothing(spark, tmp_path):
    """Member 1 comes in two deliveries and counts once."""
    path, day = str(tmp_path / "sketches"), dt.date(2026, 8, 1)

    def visits(delivery, *members):
        return spark.createDataFrame([(m, day, delivery) for m in members], "member_id long, check_in_date date, delivery date")

    month_sketches.add_visits(visits(None, 1, 2), path, first=True)
    for _ in range(2):
        month_sketches.add_visits(visits(day, 1, 3, None), path)
    assert [tuple(r) for r in month_sketches.read_months(spark, path).collect()] == [("2026-08", 5, 3.0)]
