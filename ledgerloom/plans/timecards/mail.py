"""Queue each leader's weekly email with their summary and workbook attached."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string

from ledgerloom.functions import alpha_slug
from ledgerloom.operators import complete_bundles, flag_collisions, lookup_join
from ledgerloom.plans.publishing import list_watched_files
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards.leaders import LIST_NAME
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import Message, build_outbox, delivery_failure
from ledgerloom.sources import list_entries
from ledgerloom.storage import materialize


def queue_weekly_emails(run: Run, recipients: DataFrame, files: DataFrame) -> DataFrame:
    """Derive each entry's ``outcome`` from the available ``files``, queue its message and archive the attachments."""
    entries = recipients.withColumn("slug", alpha_slug("entry_name"))
    required_df = entries.select("slug").distinct()
    required_df = required_df.selectExpr(
        "slug",
        "posexplode(array(slug || '.pdf', slug || '.xlsx')) AS (place, file_name)",
    )
    bundles = complete_bundles(required_df, files, ["slug"], "place")
    first_entries = entries.groupBy("entry_name").agg(
        F.min("entry_id").alias("first_entry")
    )
    flagged_df = lookup_join(
        lookup_join(flag_collisions(entries), first_entries, "entry_name"),
        bundles,
        "slug",
    )
    outcome_expr = """CASE WHEN collides THEN 'collision' WHEN NOT is_complete THEN 'missing'
        WHEN entry_id > first_entry THEN 'repeat' ELSE 'ready' END AS outcome"""
    status_df = materialize(flagged_df.selectExpr("*", outcome_expr), "weekly-mail")

    report_message = Message(
        col("to_addr"),
        format_string("Weekly Hours (%s)", "entry_name"),
        col("message_text"),
        cc_addr=col("cc_addr"),
        bcc_addr=run.settings.support_addr,
        attachments=col("needed_files"),
    )
    failure_message = delivery_failure(
        "entry_name", col("outcome"), run.settings.support_addr
    )
    messages = build_outbox(
        status_df, report_message, expr("outcome = 'ready'"), failure_message
    )
    run.deliver(messages, run.settings.timecards_folder, "entry_id", "outcome")
    return messages


def timecard_mail_burst(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Queue each leader's weekly email if the summary and workbook both exist and have no file name collision.

    Any other entry is reported to support with its outcome: ``collision``, ``missing`` or ``repeat``.
    """
    run = Run.start(spark, "timecard_mail_burst", out_dir, run_date, settings)
    files = list_watched_files(run, data_dir, settings.timecards_folder)
    return queue_weekly_emails(
        run, list_entries(spark, data_dir, LIST_NAME), files
    ).select(
        "entry_id",
        "entry_name",
        "outcome",
        "to_addr",
        "cc_addr",
        "bcc_addr",
        "subject",
        "body",
        "attachments",
    )
