"""Time-of-day and calendar expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    get,
    lit,
    lpad,
    month,
    overlay,
    trunc,
    unix_seconds,
    when,
    year,
)

SLOT_HOURS = 2
TIME_SLOTS = tuple(f"{hour}-{hour + SLOT_HOURS}" for hour in range(0, 24, SLOT_HOURS))

# 24-hour HHMM time; leading zeros are optional.
_HHMM_PATTERN = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9]\z"
_SECONDS_PER_DAY = 86_400


def is_valid_time(hhmm: Column) -> Column:
    """Check whether a string is an HHMM time such as ``5``, ``930`` or ``2359``. False for null."""
    return hhmm.isNotNull() & hhmm.rlike(_HHMM_PATTERN)


def format_hhmm(hhmm: Column) -> Column:
    """Format a time as ``HH:mm``, or return null if it is invalid."""
    return when(is_valid_time(hhmm), overlay(lpad(hhmm, 4, "0"), lit(":"), 3, 0))


def minute_of_day(hhmm: Column) -> Column:
    """Return the minutes since midnight, or null for an invalid time."""
    hhmm_int = hhmm.try_cast("int")
    return when(is_valid_time(hhmm), (hhmm_int / 100).cast("int") * 60 + hhmm_int % 100)


def hour_of_day(hhmm: Column) -> Column:
    """Return the hour from 0 to 23, or null for an invalid time."""
    return (minute_of_day(hhmm) / 60).cast("int")


def time_slot_index(hhmm: Column, lead_minutes: int = 0) -> Column:
    """Return the zero-based time slot index, with slots starting ``lead_minutes`` early."""
    return ((minute_of_day(hhmm) + lead_minutes) / (SLOT_HOURS * 60)).cast("int")


def time_slot_label(slot_index: Column) -> Column:
    """Return a label such as ``2-4``. If slots start early, the last one extends to midnight."""
    return get(lit([*TIME_SLOTS, TIME_SLOTS[-1]]), slot_index)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, for computing calendar months between two dates."""
    return year(date_col) * 12 + month(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def report_delay_days(
    reported_col: str = "date_rptd", occurred_col: str = "date_occ"
) -> Column:
    """Return the days from occurrence to report; negative if the report date is earlier."""
    return datediff(reported_col, occurred_col)
