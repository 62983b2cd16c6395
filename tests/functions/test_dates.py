from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct

from ledgerloom import functions as fn
from tests.support import assert_column_mapping, evaluate_column_function, settings

parse_any_format = partial(
    fn.try_datetime, formats=[fn.ISO_DATE, fn.ISO_DATETIME, fn.US_DATE, fn.US_DATETIME]
)


def test_parses_dates_in_listed_formats(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1/5/2021": datetime(2021, 1, 5),
        "01/05/2021 7:04:09": datetime(2021, 1, 5, 7, 4, 9),
    }
    assert_column_mapping(spark, parse_any_format, cases)
    assert_column_mapping(
        spark,
        fn.try_us_date,
        {"1/5/2021": date(2021, 1, 5), "2021-01-05": None, "1/5/2021 0:00:00": None},
    )


def test_invalid_and_malformed_dates_parse_to_null(spark):
    invalid_values = [
        "2023-02-29",
        "13/1/2021",
        "1/5/21",
        "1/5/0000",
        "2024-2-9",
        " 1/5/2021",
        "1/5/2021\n",
        "2024",
        "",
        None,
    ]
    invalid_values += [
        "1/5/2021 24:00:00",
        "1/5/2021 1:00:60",
        "1/5/2021 1:2:3",
        "2024-01-01T00:00:00Z",
        "2024-01-01 00:00:00",
    ]
    assert_column_mapping(spark, parse_any_format, dict.fromkeys(invalid_values))


def test_strict_parsing_raises_on_invalid_date(spark):
    assert_column_mapping(
        spark, fn.parse_us_datetime, {"1/5/2021": date(2021, 1, 5), None: None}
    )
    parse_with_time = partial(fn.parse_us_datetime, with_time=True)
    assert_column_mapping(
        spark, parse_with_time, {"1/5/2021 3:04:05": datetime(2021, 1, 5, 3, 4, 5)}
    )
    with pytest.raises(PySparkException, match="Not a valid date: 2/30/2021"):
        evaluate_column_function(spark, fn.parse_us_datetime, ["2/30/2021"])


def test_reporting_windows(spark):
    windows = {
        "2021-01-02": ("2020-10-01", "2020-12-31"),
        "2021-01-15": ("2020-10-01", "2020-12-31"),
        "2021-01-16": ("2021-01-01", "2021-01-15"),
        "2021-02-01": ("2021-01-01", "2021-01-31"),
        "2020-03-10": ("2020-01-01", "2020-02-29"),
        "2021-04-15": ("2021-01-01", "2021-03-31"),
        "2021-04-16": ("2021-04-01", "2021-04-15"),
        "2021-12-31": ("2021-10-01", "2021-12-15"),
    }
    cases = {
        day: tuple(map(date.fromisoformat, window)) for day, window in windows.items()
    }
    assert_column_mapping(spark, lambda day: struct(*fn.reporting_window(day)), cases)


def test_excel_serials_handle_1900_leap_year_bug_and_round_to_seconds(spark):
    cases = {
        1.0: datetime(1900, 1, 1),
        59.0: datetime(1900, 2, 28),
        61.0: datetime(1900, 3, 1),
        45419.5: datetime(2024, 5, 7, 12),
        45419.999999: datetime(2024, 5, 8),
        2958465.0: datetime(9999, 12, 31),
    }
    assert_column_mapping(
        spark,
        fn.serial_to_timestamp,
        cases | dict.fromkeys([-1.0, 1e300, float("inf"), None]),
        "double",
    )


def test_time_of_day_includes_fractional_seconds_only_when_nonzero(spark):
    timestamp = datetime(2021, 3, 5, 7, 4, 9)
    cases = {
        timestamp: "07:04:09",
        timestamp.replace(microsecond=5000): "07:04:09.005000",
        None: None,
    }
    assert_column_mapping(spark, fn.time_of_day, cases, "timestamp_ntz")


def test_age_counts_calendar_days(spark):
    cases = {
        datetime(2021, 3, 4, 23, 59): 1,
        datetime(2021, 3, 5): 0,
        datetime(2021, 3, 7): -2,
    }
    assert_column_mapping(
        spark, partial(fn.age_days, as_of=date(2021, 3, 5)), cases, "timestamp_ntz"
    )


def test_weeks_end_on_sunday(spark):
    sunday = date(2024, 11, 24)
    assert_column_mapping(
        spark, fn.week_ending, {date(2024, 11, 18): sunday, sunday: sunday}, "date"
    )


def test_route_by_weekday_uses_alternate_on_wednesday(spark):
    route = partial(fn.route_by_weekday, usual=lit("usual"), alternate=lit(None))
    assert_column_mapping(
        spark, route, {date(2021, 3, 3): None, date(2021, 3, 4): "usual"}, "date"
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted_datetimes = evaluate_column_function(
            spark,
            lambda text: fn.datetime_text(parse_any_format(text)),
            ["3/10/2024 2:30:00"],
        )
        formatted_times = evaluate_column_function(
            spark,
            lambda serial: fn.time_of_day(fn.serial_to_timestamp(serial)),
            [45361.1],
            "double",
        )
    assert formatted_datetimes + formatted_times == ["2024-03-10 02:30:00", "02:24:00"]
