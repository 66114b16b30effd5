"""Results must not depend on the session time zone: instants are read as
UTC and visit times as wall-clock text."""

from clubhouse import jobs
from helpers import data_dir, rows_of

JOBS = ["check_in", "gate_traffic_hourly", "land_door_events", "stream_expiry_alerts", "crowd_level",
        "current_occupancy", "live_occupancy"]


def test_same_results_in_two_time_zones(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out[tz] = {name: sorted(rows_of(getattr(jobs, name)(spark, root)), key=str) for name in JOBS}
        for name in JOBS:
            assert out["UTC"][name] == out["America/New_York"][name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
