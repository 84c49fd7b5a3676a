"""Date and time arithmetic in UTC, independent of the session and system time zones."""

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    rpad,
    substring,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# RFC 3339: date, time, optional fraction, and Z or a numeric offset.
_RFC3339 = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)"
    r"(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def month_end(dt: datetime) -> datetime:
    """Return the last day of the month, preserving the time of day."""
    return dt.replace(day=calendar.monthrange(dt.year, dt.month)[1])


def months_before(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time and day. The day is clamped to the end of a shorter month."""
    dt = as_utc(dt)
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = month_end(dt.replace(year=year, month=month + 1, day=1))
    return last_day.replace(day=min(dt.day, last_day.day))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = unix_micros(timestamp)
    day_micros = lit(MICROS_PER_DAY)
    return date_from_unix_date(
        call_function("div", micros - pmod(micros, day_micros), day_micros).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a string, such as ``2017-03``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days of 86,400 seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncating to microseconds. Return null for invalid input.

    The value is computed field by field because a cast accepts many other formats and rejects offsets over 18 hours.
    """

    def parse_field(position: int) -> Column:
        return substring(text, position, 2).try_cast("bigint")

    sign = substring(text, -6, 1)
    abs_offset = parse_field(-5) * 60 + parse_field(-2)
    offset_minutes = (
        when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    )
    days = unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint")
    seconds = (
        (days * 24 + parse_field(12)) * 60 + parse_field(15) - offset_minutes
    ) * 60 + parse_field(18)
    fraction = rpad(regexp_extract(text, r"\.([0-9]+)", 1), 6, "0").cast("bigint")
    return when(text.rlike(_RFC3339), timestamp_micros(seconds * 1_000_000 + fraction))
