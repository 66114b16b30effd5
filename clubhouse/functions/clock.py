"""Dates, times of day and instants.

Visit times are stored as text next to a date. An instant is handled as
"wall seconds": days since 1970-01-01 times 86,400 plus the seconds into the
day. That is exact integer arithmetic and does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HH:mm or HH:mm:ss, hour 00-23, minute and second 00-59; \z so a trailing
# newline does not pass.
TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"

# Peak-hour slot labels, in the order of the day; the last one also takes
# every other hour and every unreadable time.
SLOT_LABELS = ("08:00 - 10:00", "10:00 - 12:00", "12:00 - 15:00", "15:00 - 17:00", "17:00 - 19:00",
               "19:00 - 21:00", "21:00 - 23:59")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time(t) -> Column:
    """True when the text is a valid HH:mm or HH:mm:ss time of day (NULL gives false)."""
    t = _c(t)
    return F.coalesce(t.rlike(TIME_PATTERN), F.lit(False))


def day_seconds(t) -> Column:
    """Seconds into the day of a valid time text, else NULL."""
    t = _c(t)
    hh = F.substring(t, 1, 2).cast("int")
    mm = F.substring(t, 4, 2).cast("int")
    ss = F.when(F.length(t) == 8, F.substring(t, 7, 2).cast("int")).otherwise(F.lit(0))
    return F.when(valid_time(t), hh * 3600 + mm * 60 + ss)


def hour_of(t) -> Column:
    """Hour of a valid time text, else NULL."""
    t = _c(t)
    return F.when(valid_time(t), F.substring(t, 1, 2).cast("int"))


def wall_seconds(d, t) -> Column:
    """Date plus time-of-day text as whole seconds since 1970-01-01 00:00 on
    the same wall clock; NULL when either part is missing or the time invalid."""
    return F.unix_date(_c(d)).cast("bigint") * F.lit(86400) + day_seconds(t)


def time_slot(t) -> Column:
    """The peak-hours slot of a check-in time."""
    h = hour_of(t)
    return (F.when(h.between(8, 9), SLOT_LABELS[0])
            .when(h.between(10, 11), SLOT_LABELS[1])
            .when(h.between(12, 14), SLOT_LABELS[2])
            .when(h.between(15, 16), SLOT_LABELS[3])
            .when(h.between(17, 18), SLOT_LABELS[4])
            .when(h.between(19, 20), SLOT_LABELS[5])
            .otherwise(SLOT_LABELS[6]))


def add_months_capped(d, months) -> Column:
    """Add whole months keeping the day of month but never past the 28th, so
    every month has the day (31 January + 2 months is 28 March)."""
    d = _c(d)
    months = _c(months) if not isinstance(months, int) else F.lit(months)
    return F.date_add(F.add_months(F.trunc(d, "MM"), months), F.least(F.dayofmonth(d), F.lit(28)) - 1)


def utc_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_seconds(ts) -> Column:
    """Whole seconds into the UTC day of an instant (fractions truncated)."""
    secs = F.floor(utc_micros(ts) / F.lit(1_000_000))
    return F.pmod(secs, F.lit(86400)).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    hour_us = F.floor(utc_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(hour_us.cast("bigint"))


def hms(seconds) -> Column:
    """Seconds into the day as HH:mm:ss text."""
    s = _c(seconds)
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"),
                           (s % 60).cast("int"))
