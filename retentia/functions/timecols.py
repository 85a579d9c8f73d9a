"""Time arithmetic on UTC instants, exact to the microsecond."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time: yyyy-MM-dd, T or space, HH:mm, optional seconds with a
# fraction, optional Z or offset: hours alone, or with minutes with or without a colon.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# The end of such a time whose offset has no colon.
PLAIN_OFFSET = r"([T ][0-9:.]+[+-][0-9]{2})([0-9]{2})$"
# The end of one whose offset has hours alone.
HOUR_OFFSET = r"([+-][0-9]{2})$"
# Compact basic form yyyyMMddTHHmmss, read as UTC.
COMPACT_DATETIME = r"^[0-9]{8}T[0-9]{6}$"


def instant(value: str | datetime) -> Column:
    """A literal UTC instant from ISO text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc).isoformat()).cast("timestamp")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def elapsed_micros(start: Column, end: Column) -> Column:
    return micros(end) - micros(start)


def whole_days(start: Column, end: Column) -> Column:
    """floor((end - start) / 24 h) as a long, rounding down for negative spans."""
    d = elapsed_micros(start, end)
    return ((d - F.pmod(d, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def fractional_minutes(start: Column, end: Column) -> Column:
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def fractional_hours(start: Column, end: Column) -> Column:
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def hour_bucket(ts: Column, hours: int = 1) -> Column:
    """Coarse time bucket used to split one key's ordered rows into pieces."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_HOUR * hours)).cast("long")


def parse_event_time(text: Column) -> Column:
    """ISO-8601 date-time text (zone honoured, none meaning UTC) or the compact form.

    Anything else, including time-only text and impossible dates, gives null.
    Assumes the session time zone is UTC.
    """
    return (
        F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(
            F.regexp_replace(F.regexp_replace(F.upper(text), PLAIN_OFFSET, "$1:$2"), HOUR_OFFSET, "$1:00")
        ))
        .when(text.rlike(COMPACT_DATETIME), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss")))
    )
