"""Labor summaries, missing timecard digests and timecard validation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from ledgerloom.functions import (
    HtmlList,
    full_name,
    money_sum,
    money_sum_if,
    try_amount,
    try_us_date,
)
from ledgerloom.operators import (
    broken_rules,
    fill_dashes,
    filter_date_range,
    group_digest_html,
    join_parts,
    recipients_without_data,
)
from ledgerloom.plans.run import Run
from ledgerloom.plans.timecards.cards import with_week_and_hours, load_timecards
from ledgerloom.sinks import Message, build_outbox
from ledgerloom.sources import load_table

WEEK_ENDING = date(2024, 11, 24)
TASK_CATEGORIES = ("Run", "Project", "Admin", "Absence")

_NAME_LIST = HtmlList("name")


def timecard_labor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly hours per leader and sub-leader, by task category and cross-charged to other departments."""
    category = col("task_category")
    timecards = fill_dashes(
        with_week_and_hours(load_timecards(spark, data_dir)),
        "leader_l2",
        "leader_l3",
        "task_category",
    )
    return timecards.groupBy("leader_l2", "leader_l3", "week_ending").agg(
        count_distinct("employee_num").alias("employee_count"),
        *(
            money_sum_if(category == name, "hours").alias(f"{name.lower()}_hours")
            for name in TASK_CATEGORIES
        ),
        money_sum_if(~category.isin(*TASK_CATEGORIES), "hours").alias("other_hours"),
        money_sum("hours").alias("total_hours"),
        money_sum_if(expr("chg_dept != home_dept"), "hours").alias(
            "cross_charged_hours"
        ),
    )


def timecard_missing_digest(
    spark: SparkSession,
    data_dir: str,
    week_ending: date = WEEK_ENDING,
    out_dir: str | None = None,
) -> DataFrame:
    """Queue a digest for each supervisor listing their direct reports with no timecard for the week.

    Messages are addressed by name; the mailer resolves names to email addresses.
    """
    employees = (
        load_table(spark, data_dir, "employees")
        .withColumn("name", full_name())
        .drop("first_name", "last_name")
    )
    week_start = week_ending - timedelta(days=6)
    timecards = filter_date_range(
        load_timecards(spark, data_dir),
        try_us_date("time_card_dt"),
        week_start,
        week_ending,
    )
    missing_df = recipients_without_data(
        employees.filter("supervisor_num IS NOT NULL"), timecards, "employee_num"
    )
    supervisors = employees.selectExpr(
        "employee_num AS supervisor_num", "name AS supervisor_name"
    )
    digest_parts = group_digest_html(
        missing_df, ["supervisor_num"], _NAME_LIST, ["name"]
    ).join(supervisors, "supervisor_num")

    subject = f"Missing time cards for the week ending {week_ending}"
    message = Message(
        col("supervisor_name"), subject, col("html"), content_type="text/html"
    )
    run = Run.start(spark, "timecard_missing_digest", out_dir, week_ending)
    run.queue(build_outbox(digest_parts, message), "supervisor_num")
    digests = join_parts(digest_parts, supervisors.columns, "html")
    return digests.selectExpr(
        "supervisor_num",
        "supervisor_name",
        "line_count AS missing_count",
        "html AS list_html",
    )


def timecard_exceptions(
    spark: SparkSession, data_dir: str, most_hours: int = 12
) -> DataFrame:
    """Validate timecards per employee and day, listing each ``problem`` to correct before the weekly burst."""
    timecards = load_timecards(spark, data_dir).withColumn(
        "hours", try_amount("measure_value")
    )
    daily_totals = timecards.groupBy(
        "employee_num", try_us_date("time_card_dt").alias("worked_on")
    ).agg(
        count("*").alias("card_count"),
        count("hours").alias("readable"),
        money_sum("hours").alias("hours"),
    )
    rules = {
        "no employee": "employee_num IS NULL",
        "unreadable day": "worked_on IS NULL",
        "unreadable hours": "readable < card_count",
        "negative day": "hours < 0",
        "overlong day": f"hours > {most_hours} AND employee_num IS NOT NULL AND worked_on IS NOT NULL",
    }
    return broken_rules(daily_totals, rules).drop("readable")
