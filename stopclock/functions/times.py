"""Conversions between instants, wall-clock times (``TIMESTAMP_NTZ``) and epoch values.

All are independent of the session time zone. ``date_trunc``, ``date_format`` and casts are avoided
because they interpret a wall-clock time in the session time zone, where it may fall in a DST gap.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    convert_timezone,
    date_sub,
    explode,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    pmod,
    second,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch() -> Column:
    """Return the Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def date_literals(dates: Iterable[date]) -> list[Column]:
    """Build date literals. ``lit`` fails on years below 1000, which a faulty feed can contain."""
    return [expr(f"DATE '{day.isoformat()}'") for day in dates]


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode each input row into one row per date."""
    return explode(array(*date_literals(dates)).cast("array<date>"))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_micros(time: Column | str) -> Column:
    """Convert a wall-clock time to epoch microseconds."""
    return timestamp_diff("MICROSECOND", epoch(), time)


def to_seconds(time: Column | str) -> Column:
    """Convert a wall-clock time to epoch seconds, rounding down."""
    # Measure from year 1 so that timestamps before 1970 also round down rather than toward zero.
    min_timestamp = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return timestamp_diff("SECOND", min_timestamp, time) + MIN_EPOCH_SECONDS


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two wall-clock times in fractional seconds."""
    return timestamp_diff("MICROSECOND", start, end) / MICROS_PER_SECOND


def midnight_epoch_seconds(day: Column | str) -> Column:
    """Return the epoch seconds at the start of a date."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def is_in_timestamp_range(seconds: Column) -> Column:
    """Return whether epoch seconds fall within the years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_micros(micros: Column, zone: str = "UTC") -> Column:
    """Convert epoch microseconds to a wall-clock time in ``zone``."""
    utc_time = timestamp_add("MICROSECOND", micros, epoch())
    return (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )


def from_seconds(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a wall-clock time in ``zone``, or null if out of range."""
    return from_micros(
        when(
            is_in_timestamp_range(seconds), seconds.cast("bigint") * MICROS_PER_SECOND
        ),
        zone,
    )


def to_local_time(instant: Column | str, zone: str = "UTC") -> Column:
    """Convert an instant to a wall-clock time in ``zone``."""
    return from_micros(unix_micros(instant), zone)


def to_instant(time: Column, zone: str = "UTC") -> Column:
    """Convert a wall-clock time in ``zone`` to an instant, using the earlier one if ambiguous."""
    return timestamp_micros(to_micros(convert_timezone(lit(zone), lit("UTC"), time)))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, F.weekday(day))


def day_type(day: Column | str) -> Column:
    """Classify a date by its usual timetable type: weekday, saturday or sunday."""
    weekday = F.weekday(day)
    return (
        when(weekday == 5, "saturday").when(weekday == 6, "sunday").otherwise("weekday")
    )


def format_yyyymmdd(time: Column | str) -> Column:
    """Format a date or wall-clock time as YYYYMMDD."""
    return format_string("%04d%02d%02d", year(time), month(time), F.day(time))


def time_stamp(time: Column | str) -> Column:
    """Format a wall-clock time as YYYYMMDD_HHMMSS."""
    return format_string(
        "%s_%02d%02d%02d", format_yyyymmdd(time), hour(time), minute(time), second(time)
    )
