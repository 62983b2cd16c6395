"""Schedule calendar-driven reports and track the status of their runs."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, datediff, lit
from pyspark.sql.types import StructType

from ledgerloom.functions import reporting_window
from ledgerloom.operators import (
    append_pages,
    first_fridays,
    latest_per_key,
    month_close_days,
)
from ledgerloom.plans.expenses.report import expense_summary_report
from ledgerloom.plans.ledger.report import sales_ledger_report
from ledgerloom.plans.reconciliation.report import reconciliation_report
from ledgerloom.plans.run import Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import UpsertTable
from ledgerloom.sources import load_table

log = logging.getLogger(__name__)

REPORTS = {
    "expenses": expense_summary_report,
    "reconciliation": reconciliation_report,
    "sales_ledger": sales_ledger_report,
}

_RUN_KEY = ["run_date", "job_name"]
_RUNS_SCHEMA = (
    "run_date date, job_name string, period_value string, status string, attempts int"
)


def get_due_reports(calendar: DataFrame) -> DataFrame:
    """Return the ``run_date``, ``job_name`` and ``period_value`` of every run scheduled by the calendar."""
    dates = calendar.selectExpr("calendar_date AS run_date")
    start, end = reporting_window("run_date")
    window_label = concat_ws(" to ", start.cast("string"), end.cast("string"))
    schedules = {
        "expenses": dates.filter(datediff("run_date", end) == 1).withColumn(
            "period", window_label
        ),
        "reconciliation": month_close_days(calendar),
        "sales_ledger": first_fridays(calendar),
    }
    return append_pages(
        *(
            due_df.selectExpr(
                "run_date", f"'{job}' AS job_name", "string(period) AS period_value"
            )
            for job, due_df in schedules.items()
        )
    )


def get_run_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table of scheduled runs, each with a ``status`` of ``pending``, ``done`` or ``failed``."""
    path = Run.start(spark, "daily_report_schedule", out_dir).path("runs")
    deduplicate = partial(latest_per_key, keys=_RUN_KEY, order=["attempts"])
    return UpsertTable(spark, path, StructType.fromDDL(_RUNS_SCHEMA), deduplicate)


def _execute_pending_runs(
    runs: UpsertTable,
    due_df: DataFrame,
    data_dir: str,
    out_dir: str,
    settings: Settings,
) -> None:
    spark = runs.spark
    # Safe to collect: there is at most one run per report per day, regardless of data volume.
    incomplete_runs = (
        runs.read()
        .filter("status != 'done'")
        .join(due_df, _RUN_KEY, "left_semi")
        .collect()
    )
    failures = []
    for run_date, job, period, _, attempts in sorted(incomplete_runs):
        status = "done"
        try:
            REPORTS[job](spark, data_dir, run_date, out_dir, settings=settings)
        except Exception:
            log.exception("The %s run of %s failed", job, run_date)
            status = "failed"
            failures.append(f"{job} on {run_date}")
        status_df = spark.createDataFrame(
            [(run_date, job, period, status, attempts + 1)], runs.schema
        )
        runs.upsert(status_df, f"{job}_{run_date}")
    if failures:
        raise RuntimeError(
            f"These runs failed and will be tried again next time: {', '.join(failures)}"
        )


def daily_report_schedule(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    out_dir: str | None = None,
    execute: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Schedule the report runs due on ``first_day``, from ``first_day`` to ``last_day``, or across the whole calendar.

    New runs are inserted into the run table as pending. With ``execute``, pending and failed runs are executed in
    date order; a failure doesn't block the others, and a restart skips the runs already completed.
    """
    out_dir = Run.start(spark, "daily_report_schedule", out_dir).out_dir
    due_df = get_due_reports(load_table(spark, data_dir, "fiscal_calendar"))
    if first_day:
        due_df = due_df.filter(col("run_date") >= lit(first_day))
    if last_day or first_day:
        due_df = due_df.filter(col("run_date") <= lit(last_day or first_day))
    runs = get_run_table(spark, out_dir)
    new_runs = due_df.join(runs.read(), _RUN_KEY, "left_anti")
    runs.upsert(
        new_runs.selectExpr("*", "'pending' AS status", "0 AS attempts"),
        "planned",
        one_per_key=True,
    )
    if execute:
        _execute_pending_runs(runs, due_df, data_dir, out_dir, settings)
    return due_df
