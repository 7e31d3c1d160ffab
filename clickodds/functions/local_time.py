"""Local time from epoch seconds at a fixed UTC offset, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    try_add,
    when,
)

from clickodds.presets import UTC_OFFSET_HOURS

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _to_local_seconds(epoch: Column | str, utc_offset_hours: float) -> Column:
    return try_add(epoch, lit(int(utc_offset_hours * SECONDS_PER_HOUR)))


def local_timestamp(
    epoch: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the local wall-clock time as a TIMESTAMP_NTZ."""
    unix_epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add(
        "SECOND", _to_local_seconds(epoch, utc_offset_hours), unix_epoch
    )


def local_date(
    epoch: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the local calendar date, or null if the timestamp is out of range."""
    days = floor(_to_local_seconds(epoch, utc_offset_hours) / SECONDS_PER_DAY)
    return date_from_unix_date(days.try_cast("int"))


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def within_dates(
    epoch_col: str,
    start_day: int,
    end_day: int,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> Column:
    """True for local dates from `start_day` to `end_day` inclusive, both `epoch_day` values.

    The raw column is compared with literals, which allows predicate pushdown and file skipping.
    """
    offset = int(utc_offset_hours * SECONDS_PER_HOUR)
    return col(epoch_col).between(
        start_day * SECONDS_PER_DAY - offset,
        (end_day + 1) * SECONDS_PER_DAY - offset - 1,
    )


def local_day(
    epoch: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the local day of the month, 1 to 31."""
    return dayofmonth(local_date(epoch, utc_offset_hours))


def local_hour(
    epoch: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the local hour, 0 to 23."""
    seconds_of_day = pmod(
        _to_local_seconds(epoch, utc_offset_hours), lit(SECONDS_PER_DAY)
    )
    return floor(seconds_of_day / SECONDS_PER_HOUR).cast("int")


def day_number(day_of_month: Column) -> Column:
    """Map day 31 to 0, so that day numbers increase in a log that starts on the 31st.

    For longer logs, use `unix_date(local_date(...))` instead.
    """
    return when(day_of_month == 31, 0).otherwise(day_of_month)
