"""Loading, snapshotting and exporting the membership tables.

* ``typed_tables`` / ``load_tables``: read the raw tables with fixed types,
  convert text birth dates, and record every value that fails conversion.
* ``write_snapshot`` / ``read_snapshot``: copy the tables into a new folder,
  visits partitioned by check-in month, never overwriting the input.
* ``export_json``: members as JSON lines with NULL fields kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import trim_unicode
from clubhouse.tables import DOMAIN_TABLES, KEYS, Tables

REJECT_COLUMNS = "table_name string, row_key bigint, column_name string, raw_value string"
SNAPSHOT_PARTITION = "check_in_month"


def birth_date(raw) -> F.Column:
    """A birth date text as a date when, trimmed, it is yyyy-MM-dd naming a real
    calendar day; else NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    s = trim_unicode(raw)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))


def typed_members(t: Tables) -> DataFrame:
    return t.members.withColumn("date_of_birth", birth_date("date_of_birth"))


def conversion_rejects(t: Tables) -> DataFrame:
    """One row per value that failed conversion (a non-NULL birth date that is
    not a real yyyy-MM-dd date)."""
    m = t.members
    failed = m.filter(F.col("date_of_birth").isNotNull() & birth_date("date_of_birth").isNull())
    return failed.select(F.lit("members").alias("table_name"), F.col("member_id").alias("row_key"),
                         F.lit("date_of_birth").alias("column_name"), F.col("date_of_birth").alias("raw_value"))


def typed_tables(t: Tables) -> dict[str, DataFrame]:
    out = {name: t.get(name) for name in DOMAIN_TABLES}
    out["members"] = typed_members(t)
    return out


def load_tables(t: Tables, out_dir: str) -> DataFrame:
    """Write the eight typed tables and the rejects table under ``out_dir``
    (which must be new) and return the rejects as written."""
    for name, df in typed_tables(t).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    conversion_rejects(t).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return t.spark.read.parquet(f"{out_dir}/rejects")


def write_snapshot(t: Tables, out_dir: str) -> DataFrame:
    """Copy the eight domain tables into ``out_dir``, a folder no earlier run
    used; visits are partitioned by check-in month. Returns the rows written
    per table, counted from the written files."""
    spark = t.spark
    for name in DOMAIN_TABLES:
        df = t.get(name)
        writer = df.write.mode("errorifexists")
        if name == "attendance":
            df = df.withColumn(SNAPSHOT_PARTITION, F.date_format("check_in_date", "yyyy-MM"))
            writer = df.hint("rebalance", F.col(SNAPSHOT_PARTITION)).write.mode("errorifexists").partitionBy(SNAPSHOT_PARTITION)
        writer.parquet(f"{out_dir}/{name}")
    written = read_snapshot(spark, out_dir)
    counts = [(name, written.get(name).count()) for name in DOMAIN_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_snapshot(spark, snapshot_dir: str) -> Tables:
    """The tables of a snapshot folder, in their original layout."""
    frames = {}
    for name in DOMAIN_TABLES:
        df = spark.read.parquet(f"{snapshot_dir}/{name}")
        if SNAPSHOT_PARTITION in df.columns:
            df = df.drop(SNAPSHOT_PARTITION)
        frames[name] = df
    return Tables.of(spark, **frames)


def export_json(t: Tables, out_dir: str, table: str = "members") -> DataFrame:
    """Write a table as JSON lines (NULL fields kept, dates as yyyy-MM-dd,
    timestamps as ISO-8601 without zone) into ``out_dir`` and return
    (key, json) for every line written."""
    key = KEYS[table]
    (t.get(table).write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(out_dir))
    lines = t.spark.read.text(out_dir)
    return lines.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key),
                        F.col("value").alias("json"))
