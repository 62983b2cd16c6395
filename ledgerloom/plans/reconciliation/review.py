"""Month-end close review: timeliness, balance movements, overdue items and control exceptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lag,
    when,
)

from ledgerloom.functions import (
    MONEY_TOTAL,
    US_DATE,
    US_DATETIME,
    HtmlTable,
    age_days,
    fully_matches,
    try_amount,
    try_datetime,
    try_us_date,
)
from ledgerloom.operators import (
    broken_rules,
    fill_dashes,
    group_digest_html,
    join_parts,
)
from ledgerloom.plans.reconciliation.report import BALANCE, REJECTS
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import Message, build_outbox
from ledgerloom.sources import RECONCILIATION_DIMENSIONS, load_table
from ledgerloom.storage import materialize

MAX_URGENCY = 4

_OVERDUE_TABLE = HtmlTable(
    {
        "reconciliation_id": "ID",
        "reconciliation_name": "Name",
        "preparer": "Preparer",
        "age": "Days",
    }
)


def reconciliation_close_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, open, auto-reconciled and rejected reconciliations per month and process owner."""
    was_rejected = (col("measure_name") == REJECTS.name) & fully_matches(
        "measure_value", "0*[1-9][0-9]*"
    )
    export = load_table(spark, data_dir, "recon_export")
    reconciliations = export.groupBy(*RECONCILIATION_DIMENSIONS).agg(
        bool_or(was_rejected).alias("rejected")
    )
    by_owner = fill_dashes(reconciliations, "period_name", "gpo_leader").groupBy(
        "period_name", "gpo_leader"
    )
    return by_owner.agg(
        expr("count(*) AS reconciliation_count"),
        expr("count_if(timeliness = 'Late') AS late_count"),
        expr("count_if(status IS DISTINCT FROM 'Closed') AS open_count"),
        expr("count_if(auto_reconciled = 'Yes') AS auto_count"),
        expr("count_if(rejected) AS rejected_count"),
    ).withColumn("late_share", expr("late_count / reconciliation_count"))


def reconciliation_balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's balance with its previously reported one, excluding months with conflicting balances."""
    balances = (
        load_table(spark, data_dir, "recon_export")
        .filter(col("measure_name") == BALANCE.name)
        .filter(
            isnotnull("reconciliation_account_id")
            & fully_matches("period_name", "[0-9]{6}")
        )
        .withColumn("amount", try_amount("measure_value"))
        .groupBy("reconciliation_account_id", "period_name")
        .agg(F.min("amount").alias("balance_amount"), F.max("amount").alias("highest"))
        .filter("balance_amount = highest")
        .drop("highest")
    )
    # After aggregation each account has one row per month, so the window partitions are small.
    account_window = Window.partitionBy("reconciliation_account_id").orderBy(
        "period_name"
    )
    lagged_df = balances.withColumns(
        {
            "previous_period": lag("period_name").over(account_window),
            "previous_balance": lag("balance_amount").over(account_window),
        }
    )
    movements = lagged_df.withColumn(
        "movement", expr("balance_amount - previous_balance").cast(MONEY_TOTAL)
    )
    return movements.withColumn(
        "movement_ratio",
        expr("try_divide(double(movement), abs(double(previous_balance)))"),
    )


def reconciliation_reviewer_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Queue an email digest for each reviewer listing their overdue open reconciliations, oldest first.

    The export has names rather than addresses, so the mailer resolves them. Unassigned items go to support.
    """
    detail_columns = ("reconciliation_id", "reconciliation_name", "preparer")
    overdue_df = (
        load_table(spark, data_dir, "recon_export")
        .filter("status != 'Closed'")
        .select("reviewer", *detail_columns, "end_date")
        .distinct()
        .withColumn("age", age_days(try_us_date("end_date"), run_date))
        .filter("age > 0")
    )
    items = materialize(fill_dashes(overdue_df, "reviewer"), "overdue")
    urgency_tiers = items.groupBy("reviewer").agg(
        expr(f"least(max(age), {MAX_URGENCY}) AS urgency_tier")
    )
    html_parts = group_digest_html(
        items,
        ["reviewer"],
        _OVERDUE_TABLE,
        ["age", *detail_columns],
        descending=["age"],
    )
    message = Message(
        when(col("reviewer") == "-", settings.support_addr).otherwise(col("reviewer")),
        format_string(
            "Action Required: Overdue Reconciliations (urgency %d)", "urgency_tier"
        ),
        col("html"),
        content_type="text/html",
    )
    run = Run.start(spark, "reconciliation_reviewer_digest", out_dir, run_date)
    run.queue(
        build_outbox(html_parts.join(urgency_tiers, "reviewer"), message), "reviewer"
    )
    digests = join_parts(html_parts, ["reviewer"], "html").join(
        urgency_tiers, "reviewer"
    )
    return digests.selectExpr(
        "reviewer", "line_count AS item_count", "urgency_tier", "html AS table_html"
    )


def reconciliation_control_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation of the sign-off audit controls, described in ``problem``.

    Auto-reconciled items need no reviewer, and only closed items count as signed off.
    """
    output_columns = ("period_name", "reconciliation_id", "preparer", "reviewer")
    status_columns = (
        "status",
        "timeliness",
        "auto_reconciled",
        "end_date",
        "actual_end_date",
    )
    reconciliations = (
        load_table(spark, data_dir, "recon_export")
        .select(*output_columns, *status_columns)
        .distinct()
    )
    closed_date = try_datetime("actual_end_date", [US_DATE, US_DATETIME]).cast("date")
    is_manual = "auto_reconciled IS DISTINCT FROM 'Yes'"
    rules = {
        "signed off by its preparer": f"{is_manual} AND status = 'Closed' AND preparer = reviewer",
        "nobody to sign off": f"{is_manual} AND reviewer IS NULL",
        "closed without a date": expr("status = 'Closed'") & isnull(closed_date),
        "late but shown on time": expr("timeliness = 'On Time'")
        & (closed_date > try_us_date("end_date")),
    }
    return broken_rules(reconciliations, rules).drop(*status_columns)
