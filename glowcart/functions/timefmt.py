"""Time labels that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload times of business events: ISO-8601 without offset, fraction optional.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Click-log event times.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


# Midnight 1970-01-01 as a wall-clock time, the origin for epoch arithmetic.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ).

    Epoch arithmetic, so no session time zone is involved.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_instant(wall: Column) -> Column:
    """The instant (TIMESTAMP) of a UTC wall-clock time (TIMESTAMP_NTZ), the reverse of :func:`utc_wall_clock`."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), wall))


def hour_label(wall: Column) -> Column:
    """``yyyyMMddHH`` of a wall-clock time (TIMESTAMP_NTZ).

    Built from the date and hour fields: formatting a wall-clock time with
    ``date_format`` would pass it through the session time zone, which
    shifts times that fall in a daylight-saving gap.
    """
    day = F.to_date(wall)
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lpad(F.hour(wall).cast("string"), 2, "0"),
    )


def utc_hour_label(ts: Column) -> Column:
    """``yyyyMMddHH`` of an instant in UTC, e.g. the raw zone's ingest hour."""
    return hour_label(utc_wall_clock(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def iso_local_time(text: Column) -> Column:
    """ISO-8601 text without offset, read as UTC wall clock; null when it does not read."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


def log_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a click log; null unless it has that form and is valid."""
    return F.when(text.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


# Day label for event times that do not read as a date.
UNKNOWN_DAY = "unknown"


def event_day(event_time: Column) -> Column:
    """The date part (``yyyy-MM-dd``) of an ISO event-time text, else ``unknown``."""
    return F.coalesce(
        F.when(event_time.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(event_time, 1, 10)),
        F.lit(UNKNOWN_DAY),
    )
