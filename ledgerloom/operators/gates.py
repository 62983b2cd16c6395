"""Calendar-based scheduling: determine which fiscal period, if any, is due for reporting on a given date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add

from ledgerloom.operators.filters import filter_by_params
from ledgerloom.operators.ordering import first_row


def month_close_days(calendar: DataFrame, days_after_close: int = 1) -> DataFrame:
    """Return each loaded month (``period``) and the ``run_date`` falling ``days_after_close`` after its close starts."""
    loaded = calendar.filter("load_flag = 'Y' AND close_day_1 IS NOT NULL")
    run_date = date_add("close_day_1", days_after_close).alias("run_date")
    schedule = loaded.groupBy(run_date).agg(F.min("month_id").alias("period"))
    return schedule.join(
        calendar.selectExpr("calendar_date AS run_date"), "run_date", "left_semi"
    )


def first_fridays(calendar: DataFrame) -> DataFrame:
    """Return the Friday of each fiscal month's first week as ``run_date``, with its fiscal year as ``period``."""
    fridays = calendar.filter("day_name = 'Friday' AND fiscal_week_of_month = 1")
    return fridays.selectExpr("calendar_date AS run_date", "fiscal_year AS period")


def _select_due(
    facts: DataFrame, column: str, schedule: DataFrame, as_of: date
) -> tuple:
    due_row = first_row(filter_by_params(schedule, {"run_date": as_of}), ["period"])
    period = due_row.period if due_row else None
    return period, filter_by_params(facts, {column: period})


def select_due_month(
    facts: DataFrame,
    calendar: DataFrame,
    as_of: date,
    column: str = "period_name",
    days_after_close: int = 1,
) -> tuple[str | None, DataFrame]:
    """Return the month due on ``as_of`` and its facts, or ``None`` and an empty DataFrame. The filter is pushed down."""
    return _select_due(
        facts, column, month_close_days(calendar, days_after_close), as_of
    )


def select_due_fiscal_year(
    facts: DataFrame,
    calendar: DataFrame,
    as_of: date,
    column: str = "fiscal_year",
) -> tuple[int | None, DataFrame]:
    """Return the fiscal year due on ``as_of`` and its facts, or ``None`` and an empty DataFrame."""
    return _select_due(facts, column, first_fridays(calendar), as_of)
