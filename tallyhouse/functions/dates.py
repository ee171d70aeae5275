"""Helpers for dates and timezone-naive timestamps. All are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

MS_PER_HOUR = 3_600_000
MICROS_PER_SECOND = 1_000_000
_EPOCH = date(1970, 1, 1)
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600}


def utc_now() -> datetime:
    """Return the current naive UTC time, for audit timestamps and logs. Models take dates as arguments instead."""
    return datetime.now(UTC).replace(tzinfo=None)


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date. 29 February falls back to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def close_of_day(day: date) -> datetime:
    """Return the cutoff time (23:00) at which a business day's checks are evaluated."""
    return datetime.combine(day, time(23))


def instant(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(
    timestamp: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is within an inclusive date range. ``None`` leaves that side unbounded."""
    timestamp = as_column(timestamp)
    start_condition = timestamp >= instant(start_date) if start_date else F.lit(True)
    return (
        start_condition & (timestamp < instant(end_date + timedelta(days=1)))
        if end_date
        else start_condition
    )


def to_time_units(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds, minutes or hours from ``date.min`` to ``timestamp``."""
    seconds = (as_column(timestamp) - instant(date.min)).cast("bigint")
    return F.call_function("div", seconds, F.lit(_SECONDS_PER_UNIT[unit]))


def count_time_boundaries(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second, minute or hour boundaries crossed. For example, 10:59 to 11:01 counts as one hour."""
    return to_time_units(unit, end) - to_time_units(unit, start)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to microseconds since the Unix epoch."""
    return (
        (as_column(timestamp) - instant(_EPOCH)).cast("decimal(19,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: ColumnOrName) -> Column:
    return instant(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def floor_to_multiple(micros: ColumnOrName, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return as_column(micros) - F.pmod(as_column(micros), F.lit(step))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def age_in_years(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return as_of.year - F.year(start_date)


def weekday_from_sunday(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1
