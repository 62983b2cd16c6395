"""Load and parse timecard exports from the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ledgerloom.functions import amount_or_zero, try_us_date, week_ending
from ledgerloom.operators import drop_trailer_rows
from ledgerloom.plans.run import Run
from ledgerloom.sources import ingest_export_files, load_table, open_drive
from ledgerloom.storage import materialize

# Each export ends with one grand total row.
TRAILER_ROWS = 1

# Export columns mapped to their CSV headers.
EXPORT_FIELDS = {
    "leader_l1": "Leader L1",
    "leader_l2": "Leader L2",
    "leader_l3": "Leader L3",
    "supervisor_name": "Supervisor Name",
    "employee_num": "Employee Num",
    "employee_name": "Name",
    "email_addr": "Email Addr",
    "month_id": "Month ID",
    "time_card_dt": "Time Card Dt",
    "adj_time_card_date": "Adj Time Card Date",
    "task_category": "Task Category",
    "task_sub_category": "Task Sub Category",
    "tasks": "Tasks",
    "time_card_cd": "Time Card Cd",
    "chg_dept": "Chg Dept",
    "home_dept": "Home Dept",
    "project": "Project",
    "measure_value": "Measure Values",
}


def load_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timecard exports and drop their trailer rows."""
    return drop_trailer_rows(
        load_table(spark, data_dir, "timecard_export"), TRAILER_ROWS
    )


def with_week_and_hours(timecards: DataFrame) -> DataFrame:
    """Add ``week_ending`` and ``hours`` (0 if unparseable), and drop rows without a valid date."""
    derived_cols = {
        "week_ending": week_ending(try_us_date("time_card_dt")),
        "hours": amount_or_zero("measure_value"),
    }
    return timecards.withColumns(derived_cols).filter(isnotnull("week_ending"))


def export_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str = "exports",
    out_dir: str | None = None,
) -> DataFrame:
    """Load raw timecard CSV files as strings, keeping each record's position in its file.

    Empty files, files with invalid headers and records with the wrong field count are quarantined with a reason.
    """
    records = materialize(
        ingest_export_files(open_drive(spark, data_dir, folder), EXPORT_FIELDS),
        "export-records",
    )
    rejected_df = records.filter("problem IS NOT NULL").select(
        "file_name", "row_ord", "problem", "record"
    )
    Run.start(spark, "export_csv_ingest", out_dir).quarantine(rejected_df, "records")
    return records.filter("problem IS NULL").drop("problem", "record")
