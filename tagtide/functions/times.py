"""Calendar and epoch arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Nothing here depends on the session's time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)

# Epoch seconds of the first and the last second of the years 1 to 9999.
FIRST_EPOCH_SECOND = -62135596800
LAST_EPOCH_SECOND = 253402300799


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def created_since(start_date: date) -> Column:
    """Check whether ``creation_date`` is on or after ``start_date``."""
    return F.col("creation_date") >= midnight(start_date)


def created_between(start_date: date, end_date: date) -> Column:
    """Check whether ``creation_date`` is on or after ``start_date`` and before ``end_date``."""
    return created_since(start_date) & (F.col("creation_date") < midnight(end_date))


def created_in_year(year: int) -> Column:
    """Check whether ``creation_date`` falls in the calendar year ``year``."""
    return created_between(date(year, 1, 1), date(year + 1, 1, 1))


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def month_index(moment: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(moment) * 12 + F.month(moment) - 1


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; return null outside the years 1 to 9999."""
    in_range = seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    return F.when(in_range, midnight(EPOCH) + seconds.cast("interval second"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounded down."""
    return whole_seconds_between(midnight(EPOCH), moment)
