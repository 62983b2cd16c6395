"""The monthly reconciliation detail report and its history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from ledgerloom.functions import (
    US_DATE,
    US_DATETIME,
    first_token,
    is_unreadable,
    report_name,
    try_datetime,
    try_whole_number,
)
from ledgerloom.operators import (
    Measure,
    lookup_join,
    month_close_days,
    pivot_measures,
    select_due_month,
    select_layout,
)
from ledgerloom.plans.publishing import PeriodReport, PublishedReport
from ledgerloom.plans.run import SCHEDULED_TIME, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import WorkbookStyle, append_history, run_stamp_column
from ledgerloom.sources import RECONCILIATION_DIMENSIONS, load_table

RUN_DATE = date(2024, 11, 26)

BALANCE = Measure("Balance Amount", "balance_amount")
REJECTS = Measure("Rejects", "rejects", try_whole_number)

# Maps the report's column names to their headers, in output order.
HEADINGS = {
    "period_name": "Period Name",
    "status": "Status",
    "timeliness": "Timeliness",
    "format_name": "Format Name",
    "reconciliation_id": "Reconciliation ID",
    "reconciliation_name": "Reconciliation Name",
    "end_date": "End Date",
    "actual_end_date": "Actual End Date",
    "balance_buckets": "Balance Buckets",
    "balance_amount": "Balance Amount",
    "preparer": "Preparer",
    "reviewer": "Reviewer",
    "auto_reconciled": "Auto Reconciled",
    "user_region": "User Region",
    "reviewer_region": "User Region (Reviewer)",
    "legal_entity": "Legal Entity",
    "bu_name": "BU Name",
    "account": "Account",
    "department": "Department",
    "reviewer_department": "Department (Reviewer)",
    "reconciliation_account_id": "Reconciliation Account ID",
    "gpo_leader": "GPO Leader",
    "reviewer_gpo_leader": "GPO Leader (Reviewer)",
    "auto_closed": "Auto Closed",
    "rejects": "Rejects",
}

REPORT = PeriodReport(
    title="Reconciliation Detail Report",
    to_addr=lambda settings: settings.reconciliations_addr,
    headings=HEADINGS,
    order=("reconciliation_id", "reconciliation_name"),
    style=WorkbookStyle(width_pad=0.5),
)


def _select_long_format(export: DataFrame) -> DataFrame:
    return select_layout(
        export, [*RECONCILIATION_DIMENSIONS, "measure_name", "measure_value"]
    )


def pivot_reconciliations(export: DataFrame) -> DataFrame:
    """Pivot to one typed row per reconciliation, setting ``problem`` for duplicate measures or unparseable values."""
    parsed = {
        "period_name": try_whole_number("period_name"),
        "reconciliation_id": try_whole_number("reconciliation_id"),
        "end_date": try_datetime("end_date", [US_DATE, US_DATETIME]),
        "actual_end_date": try_datetime("actual_end_date", [US_DATE, US_DATETIME]),
    }
    parse_errors = [
        when(is_unreadable(name, col), f"unreadable {HEADINGS[name]}")
        for name, col in parsed.items()
    ]
    derived = {
        "bu_name": first_token("reconciliation_name"),
        "problem": coalesce("problem", *parse_errors),
    }
    return pivot_measures(
        _select_long_format(export), [BALANCE, REJECTS], on_duplicate="flag"
    ).withColumns(parsed | derived)


def publish_reconciliations(
    run: Run, export: DataFrame, calendar: DataFrame
) -> PublishedReport:
    """Publish the report for the month due on the run date, if any."""
    month, month_df = select_due_month(export, calendar, run.run_ts.date())
    return REPORT.publish(
        run,
        pivot_reconciliations(month_df),
        month,
        stem=f"Reconciliations_{month}",
        sheet=month,
    )


def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deliver and archive a month's reconciliations, one row each, on the day after its close starts."""
    run = Run.start(spark, "reconciliation_report", out_dir, run_date, settings)
    with run.alerting(REPORT.title):
        export, calendar = (
            load_table(spark, data_dir, name)
            for name in ("recon_export", "fiscal_calendar")
        )
        return publish_reconciliations(run, export, calendar).rows


def reconciliation_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the balance history for every scheduled month, keyed by run timestamp.

    All months are written in one pass. The latest run, whose data may still change, is then reprocessed
    and overwrites only its own rows. Returns the full history.
    """
    path = Run.start(spark, "reconciliation_history", out_dir).path("history")
    due_df = month_close_days(load_table(spark, data_dir, "fiscal_calendar"))
    # Safe to collect: the calendar has only one close per month.
    runs = sorted(
        (datetime.combine(day, SCHEDULED_TIME), month)
        for day, month in due_df.collect()
    )
    run_ts = expr(f"CAST(run_date || ' {SCHEDULED_TIME}' AS TIMESTAMP_NTZ)")

    def build_history_rows(export: DataFrame) -> DataFrame:
        pivoted_df = pivot_measures(
            _select_long_format(export), [BALANCE], on_duplicate="flag"
        )
        return lookup_join(
            pivoted_df, due_df.withColumnRenamed("period", "period_name"), "period_name"
        ).select(
            run_ts.alias("run_ts"),
            F.col("period_name").alias("month_id"),
            report_name(
                "Reconciliations", "period_name", run_stamp_column(run_ts)
            ).alias("archive_name"),
            "reconciliation_id",
            "reconciliation_name",
            "status",
            expr("if(problem IS NULL, balance_amount, NULL) AS balance_amount"),
        )

    export = load_table(spark, data_dir, "recon_export")
    for batch in (runs, runs[-1:]):
        batch_df = build_history_rows(
            export.filter(F.col("period_name").isin([month for _, month in batch]))
        )
        history = append_history(batch_df, path, *(timestamp for timestamp, _ in batch))
    return history
