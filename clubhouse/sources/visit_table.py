"""The visits table as it grows: monthly partitions to which deliveries are added.

Files lie in ``month=yyyy-MM/delivery=yyyy-MM-dd`` folders. A delivery only
writes files of its own, so the history is never rewritten, and the folders
tell what each delivery added; no log beside them can disagree with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubhouse.defaults import AS_OF
from clubhouse.session import fresh_dir
from clubhouse.tables import SCHEMAS, Tables, conform

#: The ids of a delivery of up to so many visits are sent to the files of the table; those of a larger one meet the table's ids in a shuffle.
SENT_IDS = 4_000_000


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['attendance']}, month string, delivery date").parquet(path)


def _append(visits: DataFrame, path: str, delivery: dt.date | None) -> None:
    (conform(visits, "attendance").withColumns({"month": F.date_format("check_in_date", "yyyy-MM"), "delivery": F.lit(delivery).cast("date")})
     .write.mode("append").partitionBy("month", "delivery").parquet(path))


def create_visits(visits: DataFrame, path: str) -> None:
    """A new visits table with the visits recorded so far."""
    _append(visits, path, None)


def repeated_ids(visits: DataFrame, path: str) -> DataFrame:
    """The ``attendance_id`` of ``visits`` that the table holds already. The history is
    searched where it lies: only these ids leave its files, whatever the order of the ids."""
    low, high, n = visits.agg(F.min("attendance_id"), F.max("attendance_id"), F.count("attendance_id")).first()
    held = _stored(visits.sparkSession, path).filter(F.col("attendance_id").between(low, high)).select("attendance_id")
    ids = visits.select("attendance_id")
    return held.join(F.broadcast(ids) if n <= SENT_IDS else ids, "attendance_id", "left_semi")


def add_visits(visits: DataFrame, path: str, delivery: dt.date) -> None:
    """Add the visits of one delivery that the table doesn't hold yet, by ``attendance_id``.
    Repeating a delivery adds nothing, and one that was stopped goes on where it was."""
    if visits.filter("attendance_id is not null").isEmpty():
        return
    _append(visits.dropDuplicates(["attendance_id"]).join(repeated_ids(visits, path), "attendance_id", "left_anti"), path, delivery)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """All visits, with the columns of ``attendance``."""
    return conform(_stored(spark, path), "attendance")


def deliveries(spark: SparkSession, path: str) -> DataFrame:
    """For each delivery and month with new rows: how many, and how many rows the month
    had afterwards."""
    counts = _stored(spark, path).groupBy("month", "delivery").agg(F.count(F.lit(1)).alias("rows_added"))
    so_far = F.sum("rows_added").over(Window.partitionBy("month").orderBy("delivery"))  # a row for each delivery
    return (counts.withColumn("rows_after", so_far).filter("delivery is not null")
            .select(F.col("delivery").alias("delivery_date"), "month", "rows_added", "rows_after"))


def load_new_visits(t: Tables, path: str, start: dt.date = AS_OF - dt.timedelta(days=6)) -> DataFrame:
    """Build a visits table at ``path`` from the visits recorded before ``start``, then add
    each later day's as a delivery, in order. Returns what each delivery added.
    The later visits are first set apart by day, so that a delivery reads only its own."""
    recorded = F.to_date("created_at")
    create_visits(t.attendance.filter(recorded < F.lit(start)), path)
    apart = fresh_dir(t.spark, "deliveries")
    (t.attendance.filter(recorded >= F.lit(start)).withColumn("day", recorded).hint("rebalance", "day")
     .write.partitionBy("day").parquet(apart))
    new = t.spark.read.schema(f"{SCHEMAS['attendance']}, day date").parquet(apart)
    for day, in new.select("day").distinct().orderBy("day").collect():
        add_visits(new.filter(F.col("day") == F.lit(day)).drop("day"), path, day)
    return deliveries(t.spark, path)
