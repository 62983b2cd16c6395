"""Write one timecard detail workbook per listed leader."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from ledgerloom.functions import alpha_slug, code_as_text, try_amount, unique_file_stem
from ledgerloom.operators import (
    POSITION,
    append_pages,
    drop_trailer_rows,
    flag_collisions,
    number_rows,
    recipients_without_data,
    rename_columns,
    salted_join,
)
from ledgerloom.plans.publishing import PublishedReport
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards.cards import TRAILER_ROWS
from ledgerloom.plans.timecards.leaders import (
    FILE_ORDER,
    get_listed_leaders,
    not_generated_message,
)
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    Sheet,
    WorkbookStyle,
    build_outbox,
    delivery_failure,
    write_workbooks,
)
from ledgerloom.sources import load_table

STYLE = WorkbookStyle()

# Workbook columns in output order, mapped to their headers.
HEADERS = {
    "leader_l1": "Leader L1",
    "leader_l2": "Leader L2",
    "leader_l3": "Leader L3",
    "supervisor_name": "Supervisor Name",
    "employee_num": "Employee Num",
    "full_name": "Full Name",
    "email_addr": "Email Addr",
    "month_id": "Month Id",
    "time_card_dt": "Time Card Dt",
    "adj_time_card_dt": "Adj Time Card Dt",
    "task_category": "Task Category",
    "task_sub_category": "Task Sub Category",
    "tasks": "Tasks",
    "time_card_cd": "Time Card Cd",
    "chg_dept": "Chg Dept",
    "home_dept": "Home Dept",
    "project": "Project",
    "hours": "Hours",
}
DEPARTMENT_COLUMNS = ("chg_dept", "home_dept")

# File names are limited to 255 bytes; reserve 12 for a continuation suffix such as " (9999).xlsx".
_MAX_STEM_LENGTH = 243


def _with_workbook_names(leaders: DataFrame) -> DataFrame:
    """Add ``book``, the workbook name. Use a unique file stem if the leader's slug collides, is empty or is too long."""
    flagged_df = flag_collisions(
        leaders.withColumn("slug", alpha_slug("leader")), "leader"
    )
    needs_unique_name = expr(
        f"collides OR slug = '' OR octet_length(slug) > {_MAX_STEM_LENGTH}"
    )
    return flagged_df.withColumn(
        "book",
        when(needs_unique_name, unique_file_stem("leader")).otherwise(col("slug")),
    )


def _build_detail_lines(timecards: DataFrame, leaders: DataFrame) -> DataFrame:
    """Number each leader's timecards. Rows carry ``book`` and ``period_label`` to avoid a second join."""
    joined_df = salted_join(
        timecards.withColumn("leader", col("leader_l2")), leaders, "leader"
    )
    renamed_df = rename_columns(
        joined_df,
        {"employee_name": "full_name", "adj_time_card_date": "adj_time_card_dt"},
    )
    department_codes = {name: code_as_text(name) for name in DEPARTMENT_COLUMNS}
    typed_df = renamed_df.withColumns(
        {"hours": try_amount("measure_value"), **department_codes}
    )
    lines = typed_df.select("leader", "book", "period_label", *HEADERS, *FILE_ORDER)
    sort_cols = ["task_category", "leader_l3", "full_name", *FILE_ORDER]
    return number_rows(lines, sort_cols, descending=["task_category"], by=["leader"])


def _build_support_messages(
    leaders: DataFrame, lines: DataFrame, support_addr: str
) -> DataFrame:
    rename_notice = expr(
        "concat('The file name is ', if(collides, 'shared', 'unusable'), '; this one is now ', book)"
    )
    issues_df = append_pages(
        recipients_without_data(leaders, lines, "leader").withColumn(
            "trouble", not_generated_message()
        ),
        leaders.filter("book != slug").withColumn("trouble", rename_notice),
    )
    return build_outbox(
        issues_df, delivery_failure("leader", col("trouble"), support_addr)
    )


def publish_timecards(
    run: Run, export: DataFrame, teams: DataFrame, lists: DataFrame
) -> PublishedReport:
    """Write a workbook for each listed leader with teams and timecards, and report the others to support.

    The returned rows show each leader's default file name. The ``leaders`` table records the ``book`` actually
    written, and support is notified when the two differ.
    """
    leaders = run.store(
        _with_workbook_names(get_listed_leaders(lists, teams)), "leaders"
    )
    lines = _build_detail_lines(
        drop_trailer_rows(export, TRAILER_ROWS), leaders.filter("team_count > 0")
    )
    sheet = Sheet(
        "Hours", lines, HEADERS, DEPARTMENT_COLUMNS, title_column="period_label"
    )
    with run.output("workbooks") as folder:
        files, _ = run.side_by_side(
            lambda: write_workbooks([sheet], folder, STYLE),
            lambda: run.queue(
                _build_support_messages(leaders, lines, run.settings.support_addr),
                "leader",
                "trouble",
            ),
        )
    run.publish(files, folder, run.settings.timecards_folder, "latest")
    file_name = concat(alpha_slug("leader"), lit(".xlsx")).alias("file_name")
    return PublishedReport(
        lines.select(file_name, col(POSITION).alias("line_no"), *HEADERS), files
    )


def timecard_burst(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the timecards into one sorted workbook per listed leader, and return the workbook rows."""
    run = Run.start(spark, "timecard_burst", out_dir, run_date, settings)
    with run.alerting("Weekly Hours"):
        tables = (
            load_table(spark, data_dir, name)
            for name in ("timecard_export", "subleader_export", "burst_lists")
        )
        return publish_timecards(run, *tables).rows
