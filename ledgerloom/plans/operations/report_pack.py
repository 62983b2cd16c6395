"""Publish all five reports concurrently, each with its own workbook style."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from ledgerloom.operators import append_pages
from ledgerloom.plans.counterparties import report as counterparties
from ledgerloom.plans.expenses import report as expenses
from ledgerloom.plans.ledger import report as ledger
from ledgerloom.plans.operations.schedule import get_due_reports
from ledgerloom.plans.reconciliation import report as reconciliation
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards import burst as timecards
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import WorkbookStyle
from ledgerloom.sources import load_table


class Report(NamedTuple):
    """A report definition: job name, publish function, input tables and workbook style."""

    job: str
    publish: Callable
    tables: list[str]
    style: WorkbookStyle

    def make(self, run: Run, data_dir: str, title: str) -> DataFrame | None:
        """Publish the report and return the workbooks written, if any. On failure, alert support and re-raise."""
        with run.alerting(title):
            return self.publish(
                run, *(load_table(run.spark, data_dir, table) for table in self.tables)
            ).files


REPORTS = {
    "expenses": Report(
        "expense_report", expenses.expense_report, ["expense_pages"], expenses.STYLE
    ),
    "reconciliation": Report(
        "reconciliation_report",
        reconciliation.publish_reconciliations,
        ["recon_export", "fiscal_calendar"],
        reconciliation.REPORT.style,
    ),
    "sales_ledger": Report(
        "sales_ledger_report",
        ledger.publish_sales_ledger,
        ["ledger_export", "fiscal_calendar"],
        ledger.REPORT.style,
    ),
    "new_companies": Report(
        "counterparty_report",
        counterparties.counterparty_report,
        ["counterparties"],
        counterparties.STYLE,
    ),
    "timecards": Report(
        "timecard_burst",
        timecards.publish_timecards,
        ["timecard_export", "subleader_export", "burst_lists"],
        timecards.STYLE,
    ),
}

_STYLE_COLUMNS = (
    "font",
    "font_size",
    "heading_fill",
    "frozen_heading",
    "body_borders",
    "date_format",
)


def styled_workbook_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each report for its latest due date up to ``run_date``, and return every sheet written with its style."""
    parent_run = Run.start(spark, "styled_workbook_export", out_dir)
    due_df = get_due_reports(load_table(spark, data_dir, "fiscal_calendar")).filter(
        col("run_date") <= lit(run_date)
    )
    last_due_dates = dict(due_df.groupBy("job_name").agg(F.max("run_date")).collect())

    def publish_and_list_sheets(name: str) -> DataFrame | None:
        report = REPORTS[name]
        run = Run.start(
            spark,
            report.job,
            parent_run.out_dir,
            last_due_dates.get(name, run_date),
            settings,
        )
        files = report.make(run, data_dir, name)
        if files is None:
            return None
        style_columns = (
            lit(getattr(report.style, column)).alias(column)
            for column in _STYLE_COLUMNS
        )
        return files.select(
            lit(name).alias("report"), "file_name", inline("sheets"), *style_columns
        )

    listings = parent_run.side_by_side(
        *(partial(publish_and_list_sheets, name) for name in REPORTS)
    )
    return append_pages(*(listing for listing in listings if listing is not None))
