"""Distinct members by month, kept up to date from new visits alone.

For each month and delivery of visits a table keeps their number and a
HyperLogLog sketch of their members, a few kilobytes whatever the number of
visits. Sketches of one month merge without counting anybody twice, so a
refresh reads the new visits and never the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.tables import Tables

SCHEMA = "month string, delivery date, total_visits bigint, members binary"
#: 2^14 registers give a standard error of 0.8%.
LOG_REGISTERS = 14


def add_visits(visits: DataFrame, path: str, first: bool = False) -> None:
    """Add visits to the sketches at ``path``, which ``first`` creates. ``visits`` has the columns of
    ``attendance`` and ``delivery``, the date they were delivered. A month's visits of
    a delivery that the table already holds are left out, so repeating a delivery
    changes nothing and one that was stopped goes on where it was."""
    new = (visits.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("month"), "delivery")
           .agg(F.count(F.lit(1)).alias("total_visits"), F.hll_sketch_agg("member_id", LOG_REGISTERS).alias("members")))
    if not first:
        held = visits.sparkSession.read.schema(SCHEMA).parquet(path).select(F.col("month").alias("m"), F.col("delivery").alias("d"))
        new = new.join(held, F.col("month").eqNullSafe(F.col("m")) & F.col("delivery").eqNullSafe(F.col("d")), "left_anti")
    new.write.mode("errorifexists" if first else "append").parquet(path)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Visits and estimated distinct members of each month, newest first."""
    return (spark.read.schema(SCHEMA).parquet(path).groupBy("month")
            .agg(F.sum("total_visits").alias("total_visits"),
                 F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double").alias("approx_unique_members"))
            .orderBy(F.desc("month")))


def monthly_unique_members(t: Tables, path: str, since: dt.date = AS_OF - dt.timedelta(days=6)) -> DataFrame:
    """Sketch the visits recorded before ``since`` as the history, then add those of each later day."""
    recorded = F.to_date("created_at")
    later = F.coalesce(recorded >= F.lit(since), F.lit(False))
    add_visits(t.attendance.filter(~later).withColumn("delivery", F.lit(None).cast("date")), path, first=True)
    add_visits(t.attendance.filter(later).withColumn("delivery", recorded), path)
    return read_months(t.spark, path)
