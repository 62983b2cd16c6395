"""Semi-monthly, quarter-to-date expense report and its notifications."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, isnotnull, lit

from ledgerloom.functions import (
    datetime_text,
    is_unreadable,
    report_name,
    reporting_window,
)
from ledgerloom.operators import (
    POSITION,
    coerce_date_columns,
    flag_presence,
    in_date_range,
    select_layout,
    summarize,
)
from ledgerloom.plans.expenses.lines import REPORT_FIELDS, approved_usd, expense_lines
from ledgerloom.plans.publishing import write_sorted, list_watched_files
from ledgerloom.plans.run import Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    Message,
    Sheet,
    WorkbookStyle,
    build_outbox,
    replacing_period,
    write_workbook,
)
from ledgerloom.sources import PAGE_KEY, load_table, run_dates, unreadable_pages
from ledgerloom.sources.rowsets import DATE_FORMATS
from ledgerloom.storage import materialize

TITLE = "Expenses"
RUN_DATE = date(2024, 10, 2)

LINE_KEY = (*PAGE_KEY, "row_no")

# Report-level fields, shared by all lines of an expense report.
SUMMARY_KEYS = (
    "er_number",
    "business_unit",
    "division_name",
    "employee_department",
    "manager_name",
    "fa_name",
    "employee_name",
    "employee_title",
    "employee_country",
    "employee_number",
    "submit_date",
    "total_authorized_amount",
    "total_authorized_currency",
    "exported_date",
)

STYLE = WorkbookStyle(
    font="Calibri",
    font_size=11,
    centred_heading=False,
    frozen_heading=False,
    body_borders=False,
    width_pad=1,
    date_format="yyyy-mm-dd",
    timestamp_format="yyyy-mm-dd",
    numeric_text=True,
)


class ExpenseWindow(NamedTuple):
    """A report's date range and file name stem."""

    start: date
    end: date
    file_stem: str


class ExpenseReport(NamedTuple):
    """The detail table, summary table and workbook files of a published report."""

    detail: DataFrame
    summary: DataFrame
    files: DataFrame


def _file_name(start: Column, end: Column, extension: str = ".xlsx") -> Column:
    return report_name(TITLE, start, end, sep=" to ", extension=extension)


def get_expense_window(spark: SparkSession, run_date: date) -> ExpenseWindow:
    """Return the reporting window for ``run_date``, using the same expression as the notification and the schedule."""
    start, end = reporting_window(run_date)
    return ExpenseWindow(
        *spark.sql("VALUES (1)").select(start, end, _file_name(start, end, "")).first()
    )


def expense_summary(detail: DataFrame) -> DataFrame:
    """Sum the approved amount for each expense report in ``detail``."""
    formatted = detail.withColumns(
        {name: datetime_text(name) for name in ("submit_date", "exported_date")}
    )
    return summarize(formatted, SUMMARY_KEYS, "approved_amount_usd")


def expense_report(run: Run, pages: DataFrame) -> ExpenseReport:
    """Publish the detail and summary as two tables and as a two-sheet workbook.

    Overwrites earlier reports for the same quarter, which lack the most recent and late-arriving lines.
    """
    window = get_expense_window(run.spark, run.run_ts.date())
    lines = coerce_date_columns(expense_lines(pages, *REPORT_FIELDS), DATE_FORMATS)
    in_window_or_error = in_date_range(
        "submit_date", window.start, window.end
    ) | isnotnull("problem")
    lines = materialize(lines.filter(in_window_or_error), "expense-lines")
    invalid_amounts = lines.filter(is_unreadable("approved_amount_usd", approved_usd()))
    parsed = lines.filter("problem IS NULL").withColumn(
        "approved_amount_usd", approved_usd()
    )

    with replacing_period(
        run.spark, run.path("report"), "window_start", window.start
    ) as folder:
        detail, summary, _, _ = run.side_by_side(
            lambda: write_sorted(
                select_layout(parsed, [*LINE_KEY, *REPORT_FIELDS]),
                LINE_KEY,
                f"{folder}/detail",
            ),
            lambda: write_sorted(
                expense_summary(parsed), SUMMARY_KEYS, f"{folder}/summary"
            ),
            lambda: run.quarantine(unreadable_pages(lines), "pages"),
            lambda: run.quarantine(
                invalid_amounts.select(*LINE_KEY, "er_number", "approved_amount_usd"),
                "amounts",
            ),
        )
        summary_fields = {
            name: REPORT_FIELDS[name] for name in (*SUMMARY_KEYS, "approved_amount_usd")
        }
        sheets = [
            Sheet("Detail Report", detail, REPORT_FIELDS),
            Sheet("Summary Report", summary, summary_fields),
        ]
        files = write_workbook(window.file_stem, sheets, f"{folder}/workbooks", STYLE)
    run.side_by_side(
        lambda: run.publish(
            files, f"{folder}/workbooks", run.settings.reports_folder, str(window.start)
        ),
        lambda: run.tell_support(
            f"{TITLE} Generated Successfully",
            f"{window.file_stem} is in {run.path('report')}.",
        ),
    )
    return ExpenseReport(detail.drop(POSITION), summary.drop(POSITION), files)


def _run_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    out_dir: str | None,
    settings: Settings,
) -> ExpenseReport:
    run = Run.start(spark, "expense_report", out_dir, run_date, settings)
    with run.alerting(TITLE):
        return expense_report(run, load_table(spark, data_dir, "expense_pages"))


def expense_detail_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the quarter-to-date expense report and return its detail lines."""
    return _run_report(spark, data_dir, run_date, out_dir, settings).detail


def expense_summary_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the quarter-to-date expense report and return the approved total of each expense report."""
    return _run_report(spark, data_dir, run_date, out_dir, settings).summary


def queue_expense_notices(run: Run, dates: DataFrame, files: DataFrame) -> DataFrame:
    """Queue a success or failure notification per ``run_date``, based on whether its report is in ``files``."""
    start, end = reporting_window("run_date")
    expected = dates.withColumns(
        {"window_start": start, "window_end": end, "file_name": _file_name(start, end)}
    )
    intro = expr(
        "concat(file_name, ' holds the expenses submitted from ', window_start, ' to ', window_end, '.')"
    )
    body = concat(intro, lit(run.settings.link_sentence))
    success = Message(
        run.settings.expenses_addr, f"New version of {TITLE} is available", body
    )
    failure = Message(
        run.settings.support_addr,
        f"Action Required: Report Generation Failed - {TITLE}",
        expr("'File Not Found: ' || file_name"),
    )
    notices = build_outbox(
        flag_presence(expected, files, "file_name", "found"),
        success,
        col("found"),
        failure,
    )
    run.queue(notices, "run_date", "found")
    return notices


def expense_report_notice(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Notify recipients if the expense report is on the shared drive, or alert support if it is missing.

    If ``run_date`` is omitted, every date in the calendar is checked.
    """
    run = Run.start(spark, "expense_report_notice", out_dir, run_date, settings)
    files = list_watched_files(run, data_dir, settings.reports_folder)
    notices = queue_expense_notices(run, run_dates(spark, data_dir, run_date), files)
    return notices.select(
        "run_date",
        "window_start",
        "window_end",
        "file_name",
        "found",
        "to_addr",
        "subject",
        "body",
    )
