"""The membership tables: fixed schemas and a lazy bundle of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw table layouts as they land from the branch databases and feeds.
SCHEMAS: dict[str, str] = {
    "plans": "plan_id bigint, name string, duration_months int, price double, description string, "
             "status string, created_at timestamp_ntz",
    "trainers": "trainer_id bigint, full_name string, phone string, email string, specialization string, "
                "hire_date date, status string, created_at timestamp_ntz",
    "members": "member_id bigint, full_name string, phone string, email string, date_of_birth string, "
               "gender string, address string, registration_date date, membership_status string, "
               "created_at timestamp_ntz",
    "subscriptions": "subscription_id bigint, member_id bigint, plan_id bigint, trainer_id bigint, "
                     "start_date date, end_date date, status string, created_at timestamp_ntz",
    "attendance": "attendance_id bigint, member_id bigint, check_in_date date, check_in_time string, "
                  "check_out_date date, check_out_time string, status string, created_at timestamp_ntz",
    "alerts": "alert_id bigint, member_id bigint, subscription_id bigint, alert_type string, days_left int, "
              "message string, alert_date date, is_read int, created_at timestamp_ntz",
    "progress": "progress_id bigint, member_id bigint, recorded_date date, weight_kg double, "
                "body_fat_pct double, notes string, created_at timestamp_ntz",
    "accounts": "user_id bigint, email string, role string, reference_id bigint, phone string, "
                "national_id string, created_at timestamp_ntz",
    "door_events": "event_id bigint, member_id bigint, event_type string, ts timestamp, gate string, "
                   "received_at timestamp",
    "change_requests": "seq bigint, kind string, received_at timestamp, body string",
}

DOMAIN_TABLES = ("plans", "trainers", "members", "subscriptions", "attendance", "alerts", "progress",
                 "accounts")

KEYS = {"plans": "plan_id", "trainers": "trainer_id", "members": "member_id",
        "subscriptions": "subscription_id", "attendance": "attendance_id", "alerts": "alert_id",
        "progress": "progress_id", "accounts": "user_id", "door_events": "event_id",
        "change_requests": "seq"}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a DataFrame onto a table's fixed layout: columns in order, each
    cast to its type; an absent column becomes NULL."""
    present = set(df.columns)
    cols = []
    for field in schema_of(name).fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazily loaded membership tables of one data folder.

    ``Tables(spark, root)`` reads ``{root}/{name}.parquet`` on first use.
    ``Tables.of(spark, members=df, ...)`` wraps DataFrames already at hand; any
    table not given is empty. Replaced tables come from ``with_tables``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, parsed_requests: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        # Change requests already parsed by a caller that runs several
        # request jobs over the same feed; None means parse on demand.
        self.parsed_requests = parsed_requests

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames={k: conform(v, k) for k, v in frames.items()})

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update({k: conform(v, k) for k, v in frames.items()})
        parsed = None if "change_requests" in frames else self.parsed_requests
        return Tables(self.spark, self.root, self.fmt, merged, parsed)

    def with_parsed_requests(self, parsed: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, self.fmt, dict(self._frames), parsed)

    def path(self, name: str) -> str:
        suffix = "" if self.fmt != "parquet" else ".parquet"
        return f"{self.root}/{name}{suffix}"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                df = self.spark.createDataFrame([], schema_of(name))
            else:
                df = conform(self.spark.read.format(self.fmt).load(self.path(name)), name)
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
