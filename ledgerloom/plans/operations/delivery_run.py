"""End-to-end daily delivery: publish reports to the watched folders, then queue their notifications."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from ledgerloom.operators import append_pages, lookup_join
from ledgerloom.plans.counterparties.report import queue_counterparty_notices
from ledgerloom.plans.expenses.report import queue_expense_notices
from ledgerloom.plans.operations.report_pack import REPORTS
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards.leaders import LIST_NAME
from ledgerloom.plans.timecards.mail import queue_weekly_emails
from ledgerloom.settings import Settings
from ledgerloom.sinks import book_of
from ledgerloom.sources import list_entries, open_drive, run_dates, tally_workbooks
from ledgerloom.storage import materialize

log = logging.getLogger(__name__)

OPERATIONS_SETTINGS = Settings(
    support_addr="desk@ops.example",
    expenses_addr="travel@ops.example",
    compliance_addr="review@ops.example",
    reports_link="https://files.example/reports",
)

_DAILY_REPORTS = ("expenses", "new_companies", "timecards")


def _try_run_report(run: Run, data_dir: str, name: str) -> bool:
    report = REPORTS[name]
    try:
        report.make(replace(run, job=report.job), data_dir, name)
    except Exception:
        log.exception("The %s report failed; the others go on", name)
        return False
    return True


def _count_data_rows(run: Run, *listings: tuple[DataFrame, str]) -> DataFrame:
    """Count the non-header rows of each published workbook, across all its sheets and continuation files."""
    sheets = append_pages(
        *(
            tally_workbooks(files, f"{run.out_dir}/{folder}")
            for files, folder in listings
        )
    )
    base_file_name = concat(book_of("file_name"), lit(".xlsx")).alias("file_name")
    row_counts = sheets.groupBy(base_file_name).agg(
        F.sum("data_rows").alias("data_rows")
    )
    return materialize(row_counts, "data-rows")


def report_delivery_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = OPERATIONS_SETTINGS,
) -> DataFrame:
    """Publish the day's expense, new-company and timecard workbooks, queue their emails, and return the outcomes.

    Outcomes and row counts come from the published files; only the leaders' PDF summaries come from the drive.
    A failed report alerts support without blocking the others. Reruns overwrite the files and queue no duplicates.
    """
    run = Run.start(spark, "report_delivery_run", out_dir, run_date, settings)
    *_, has_timecards = run.side_by_side(
        *(partial(_try_run_report, run, data_dir, name) for name in _DAILY_REPORTS)
    )

    dates = run_dates(spark, data_dir, run_date)
    reports = run.published(settings.reports_folder)
    # Timecard file names carry no date, so exclude them after a failure to avoid resending last week's workbooks.
    timecards = run.published(settings.timecards_folder).filter(lit(has_timecards))
    summaries = open_drive(spark, data_dir, settings.timecards_folder).filter(
        col("file_name").endswith(".pdf")
    )
    leaders = list_entries(spark, data_dir, LIST_NAME)
    attachments = append_pages(timecards, summaries)
    expense_notices, company_notices, weekly_emails, row_counts = run.side_by_side(
        lambda: queue_expense_notices(
            replace(run, job="expense_report_notice"), dates, reports
        ),
        lambda: queue_counterparty_notices(
            replace(run, job="counterparty_report_notice"), dates, reports
        ),
        lambda: queue_weekly_emails(
            replace(run, job="timecard_mail_burst"), leaders, attachments
        ),
        lambda: _count_data_rows(
            run,
            (reports, settings.reports_folder),
            (timecards, settings.timecards_folder),
        ),
    )

    notice_exprs = [
        "0L AS entry_id",
        "if(found, 'ready', 'missing') AS outcome",
        "file_name",
    ]
    email_columns = ["to_addr", "subject", "body"]
    outcomes = append_pages(
        expense_notices.selectExpr(
            "'expenses' AS report", *notice_exprs, *email_columns
        ),
        company_notices.selectExpr(
            "'new_companies' AS report", *notice_exprs, *email_columns
        ),
        weekly_emails.selectExpr(
            "'timecard' AS report",
            "entry_id",
            "outcome",
            "slug || '.xlsx' AS file_name",
            *email_columns,
        ),
    )
    result_df = outcomes.withColumn(
        "file_name", expr("if(outcome = 'ready', file_name, NULL)")
    )
    output_columns = [
        "report",
        "entry_id",
        "outcome",
        "to_addr",
        "subject",
        "file_name",
        "data_rows",
        "body",
    ]
    return run.store(
        lookup_join(result_df, row_counts, "file_name", "left").select(output_columns),
        "outcomes",
    )
