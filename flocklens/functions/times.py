"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flocklens.functions.columns import ColumnOrName, as_column

DateLike = str | date
"""A timestamp argument: an ISO string, a date or a naive datetime."""

EPOCH = "1970-01-01"


def moment(value: DateLike) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def days(num_days: int | Column) -> Column:
    """Create an interval of ``num_days`` whole days."""
    return F.make_dt_interval(F.lit(num_days))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def follows_within(later: ColumnOrName, earlier: ColumnOrName, max_days: int) -> Column:
    """Check whether ``later`` is strictly after ``earlier``, by at most ``max_days`` days."""
    later = as_column(later)
    earlier = as_column(earlier)
    return (later > earlier) & (later <= earlier + days(max_days))


def to_local(utc_time: ColumnOrName, tz: str) -> Column:
    """Convert a UTC timestamp to local time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_time)


def from_epoch(seconds: ColumnOrName, tz: str) -> Column:
    """Convert epoch seconds to local time in ``tz``."""
    return to_local(F.timestamp_add("SECOND", seconds, moment(EPOCH)), tz)


def to_epoch(local_time: ColumnOrName, tz: str) -> Column:
    """Convert local time in ``tz`` to epoch seconds."""
    utc_time = F.convert_timezone(F.lit(tz), F.lit("UTC"), local_time)
    return (utc_time - moment(EPOCH)).cast("bigint")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return F.trunc(F.to_date(time), "week")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-mm-dd format; null if the format or the date is invalid."""
    return F.regexp_extract(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")
