"""Streaming aggregations and pivots that are updated incrementally as input arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    struct,
    trunc,
    when,
)

from ledgerloom.functions import money_sum, money_sum_if, name_key, try_us_date
from ledgerloom.operators import fill_dashes
from ledgerloom.plans.expenses.lines import approved_usd, expense_lines, submit_day
from ledgerloom.plans.reconciliation.report import BALANCE, REJECTS
from ledgerloom.plans.run import Run
from ledgerloom.plans.timecards.cards import with_week_and_hours
from ledgerloom.sinks import append_once
from ledgerloom.sources import PAGE_KEY, stream_table
from ledgerloom.streaming.incremental import upsert_streaming_aggregate


def expense_summary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each expense report's total per quarter and business unit as XML pages arrive.

    Pages are deduplicated no matter how often or how late they are redelivered. Malformed pages are quarantined.
    """
    run = Run.start(spark, "expense_summary_stream", out_dir)
    pages_df = stream_table(spark, data_dir, "expense_pages")
    lines_df = expense_lines(
        pages_df, "business_unit", "er_number", "submit_date", "approved_amount_usd"
    )
    # Each malformed page gets its own group, so a single query feeds both the totals and the quarantine.
    keys = ["quarter_start", "business_unit", "er_number", "bad_page"]
    totals_df = (
        fill_dashes(lines_df, "business_unit", "er_number")
        .withColumn("quarter_start", trunc(submit_day(), "quarter"))
        .withColumn(
            "bad_page",
            when(isnotnull("problem"), struct(*PAGE_KEY, "fetched_at", "problem")),
        )
        .filter("quarter_start IS NOT NULL OR problem IS NOT NULL")
        .groupBy(keys)
        .agg(
            F.count("*").alias("line_count"),
            money_sum(approved_usd()).alias("approved_usd"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )

    def quarantine_bad_pages(changes_df: DataFrame) -> None:
        append_once(
            changes_df.filter("bad_page IS NOT NULL").select("bad_page.*"),
            run.path("quarantine/pages"),
            PAGE_KEY,
        )

    return (
        upsert_streaming_aggregate(
            totals_df, keys, run.path("totals"), quarantine_bad_pages
        )
        .filter("bad_page IS NULL")
        .drop("bad_page")
    )


def reconciliation_pivot_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot measures as they arrive into one row per reconciliation, marked ``waiting``, ``complete`` or ``conflict``."""
    keys = ["period_name", "reconciliation_id"]
    measure_name = col("measure_name")
    measure_value = col("measure_value")
    measures_df = (
        stream_table(spark, data_dir, "recon_export")
        .filter("period_name IS NOT NULL AND reconciliation_id IS NOT NULL")
        .filter(measure_name.isin(BALANCE.name, REJECTS.name))
    )
    counts = {
        measure: count_if(measure_name == measure.name)
        for measure in (BALANCE, REJECTS)
    }
    outcome = when(greatest(*counts.values()) > 1, "conflict").when(
        least(*counts.values()) == 1, "complete"
    )
    pivoted_df = measures_df.groupBy(keys).agg(
        F.count("*").alias("measure_rows"),
        outcome.otherwise("waiting").alias("outcome"),
        *(
            when(
                count == 1,
                F.max(measure.parse(when(measure_name == measure.name, measure_value))),
            ).alias(measure.column)
            for measure, count in counts.items()
        ),
    )
    return upsert_streaming_aggregate(
        pivoted_df,
        keys,
        Run.start(spark, "reconciliation_pivot_stream", out_dir).path("lines"),
    )


def timecard_hours_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each employee's total weekly hours and the hours booked after the week ended."""
    keys = ["employee_num", "week_ending"]
    timecards_df = with_week_and_hours(
        stream_table(spark, data_dir, "timecard_export").filter(
            "employee_num IS NOT NULL"
        )
    )
    weekly_hours_df = timecards_df.groupBy(keys).agg(
        F.count("*").alias("card_count"),
        money_sum("hours").alias("total_hours"),
        money_sum_if(
            try_us_date("adj_time_card_date") > col("week_ending"), "hours"
        ).alias("late_hours"),
    )
    return upsert_streaming_aggregate(
        weekly_hours_df,
        keys,
        Run.start(spark, "timecard_hours_stream", out_dir).path("hours"),
    )


def new_counterparty_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate counterparties across extracts, keeping the earliest record for each even if it arrives late."""
    keys = ["name_key", "country"]
    extracts_df = fill_dashes(
        stream_table(spark, data_dir, "counterparties"), "country"
    )
    keyed_df = extracts_df.withColumn("name_key", name_key("company_name")).filter(
        "name_key IS NOT NULL"
    )
    earliest_record = expr(
        "min(struct(refreshed_at IS NULL AS undated, refreshed_at, extract_name, company_name)) AS first"
    )
    counterparties_df = (
        keyed_df.groupBy(keys)
        .agg(earliest_record, F.count("*").alias("sightings"))
        .withColumn("first_seen_at", col("first.refreshed_at"))
        .select(
            *keys,
            "first.company_name",
            "first.extract_name",
            "first_seen_at",
            "sightings",
        )
    )
    return upsert_streaming_aggregate(
        counterparties_df,
        keys,
        Run.start(spark, "new_counterparty_stream", out_dir).path("partners"),
    )
