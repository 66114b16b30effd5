"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from clubhouse.functions.clock import (
    add_months_capped, day_seconds, hour_of, time_slot, valid_time, wall_seconds, utc_date, utc_day_seconds,
    hms, SLOT_LABELS,
)
from clubhouse.functions.numbers import round_ratio
from clubhouse.functions.labels import crowd_level, crowd_color
from clubhouse.functions.text import blank_to_null, trim_unicode, ascii_lower

__all__ = [
    "add_months_capped", "day_seconds", "hour_of", "time_slot", "valid_time", "wall_seconds", "utc_date",
    "utc_day_seconds", "hms", "SLOT_LABELS", "round_ratio", "crowd_level", "crowd_color",
    "blank_to_null", "trim_unicode", "ascii_lower",
]
