"""Dates, reporting periods and Excel serial dates, independent of the system clock and session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    floor,
    length,
    lit,
    make_dt_interval,
    next_day,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    trunc,
    weekday,
    when,
)

from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    fully_matches,
    parsed_or_raise,
)

DateOrColumn = date | ColumnOrName

ISO_DATE = "yyyy-MM-dd"
ISO_DATETIME = "yyyy-MM-ddTHH:mm:ss"
US_DATE = "M/d/yyyy"
US_DATETIME = "M/d/yyyy H:mm:ss"

_YEAR = "(?!0000)[0-9]{4}"
_FORMAT_PATTERNS = {
    ISO_DATE: _YEAR + "-[0-9]{2}-[0-9]{2}",
    ISO_DATETIME: _YEAR + "-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
    US_DATE: "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
    US_DATETIME: "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR + " [0-9]{1,2}:[0-9]{2}:[0-9]{2}",
}

# Excel counts days from 1899-12-30, but assigns serial 60 to the nonexistent date 1900-02-29.
_SERIAL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
_EXCEL_FAKE_LEAP_DAY = 60
_MAX_SERIAL = 2958465.99999


def _as_date_column(value: DateOrColumn) -> Column:
    return (lit(value) if isinstance(value, date) else as_column(value)).cast("date")


def try_datetime(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse text that exactly matches one of ``formats`` as ``timestamp_ntz``; null if malformed or invalid."""
    matched_text = when(
        fully_matches(text, "|".join(_FORMAT_PATTERNS[fmt] for fmt in formats)),
        as_column(text),
    )
    return regexp_replace(
        matched_text, r"\A([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2"
    ).try_cast("timestamp_ntz")


def try_us_date(text: ColumnOrName) -> Column:
    """Parse an ``M/d/yyyy`` date, returning null if it is invalid."""
    return try_datetime(text, [US_DATE]).cast("date")


def parse_us_datetime(text: ColumnOrName, with_time: bool = False) -> Column:
    """Parse a month/day/year date, or a timestamp if ``with_time`` is set. Invalid non-null input fails the job."""
    return parsed_or_raise(
        text,
        try_datetime(text, [US_DATETIME]) if with_time else try_us_date(text),
        "date",
    )


def serial_to_timestamp(serial: ColumnOrName) -> Column:
    """Convert an Excel serial (1900 date system) to ``timestamp_ntz``, to the nearest second; null if out of range."""
    serial = as_column(serial)
    days = when((serial >= 1) & (serial < _EXCEL_FAKE_LEAP_DAY), serial + 1).otherwise(
        serial
    )
    seconds = when(serial.between(0, _MAX_SERIAL), floor(days * 86400 + 0.5))
    return expr(_SERIAL_EPOCH) + make_dt_interval(secs=seconds)


def datetime_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, this is not shifted by DST gaps."""
    return substring(as_column(timestamp).cast("string"), 1, 19)


def us_date_text(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``MM/dd/yyyy``."""
    return date_format(_as_date_column(value), "MM/dd/yyyy")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time as ``HH:mm:ss``, with six decimal places if it has fractional seconds."""
    time_text = substring_index(as_column(timestamp).cast("string"), " ", -1)
    return when(length(time_text) > 8, rpad(time_text, 15, "0")).otherwise(time_text)


def age_days(since: ColumnOrName, as_of: DateOrColumn) -> Column:
    """Return the number of calendar days from ``since`` to ``as_of``, ignoring the time of day."""
    return datediff(_as_date_column(as_of), _as_date_column(since))


def week_ending(day: ColumnOrName) -> Column:
    """Return the first Sunday on or after ``day``."""
    return next_day(date_sub(day, 1), "Sunday")


def reporting_window(as_of: DateOrColumn) -> tuple[Column, Column]:
    """Return the start and end dates of the semi-monthly, quarter-to-date window for a run on ``as_of``.

    The window ends on the latest 15th or month end before ``as_of`` and starts on the first day of that quarter.
    """
    run_date = _as_date_column(as_of)
    end_date = date_add(
        trunc(run_date, "month"), when(dayofmonth(run_date) > 15, 14).otherwise(-1)
    )
    return trunc(end_date, "quarter"), end_date


def route_by_weekday(
    as_of: DateOrColumn, usual: ColumnOrName, alternate: ColumnOrName, day: int = 2
) -> Column:
    """Return ``alternate`` if ``as_of`` falls on weekday ``day`` (0 is Monday, 2 Wednesday), otherwise ``usual``."""
    return when(weekday(_as_date_column(as_of)) == day, as_column(alternate)).otherwise(
        as_column(usual)
    )
