"""Data quality checks that identify ledger export errors to be fixed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    get,
    lit,
    regexp_replace,
    sort_array,
    upper,
    when,
)

from ledgerloom.functions import (
    is_unreadable,
    money_sum,
    money_sum_if,
    try_amount,
    try_us_date,
)
from ledgerloom.operators import fill_dashes, first_fridays, lookup_join
from ledgerloom.plans.ledger.journal import MEASURES, journal_rows, usd_lines
from ledgerloom.plans.run import Run
from ledgerloom.sources import LEDGER_DIMENSIONS, load_table
from ledgerloom.storage import materialize


def ledger_pivot_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the export rows that would break or distort the long-to-wide pivot, each with its first failed check.

    Lines are keyed by a SHA-256 hash of their 52 identifying columns to avoid shuffling those columns.
    """
    output_cols = (
        "source_file",
        "row_ord",
        "je_number",
        "je_line_number",
        "measure_name",
        "measure_value",
    )
    line_hash = expr(
        f"unhex(sha2(to_json(array(string(fiscal_year), {', '.join(LEDGER_DIMENSIONS)})), 256)) AS line"
    )
    rows = materialize(
        journal_rows(spark, data_dir).select(line_hash, *output_cols), "ledger-rows"
    )

    measure_names = [measure.name for measure in MEASURES]
    counts = array(
        *(count_if(col("measure_name") == name) for name in measure_names)
    ).alias("counts")
    invalid_lines = (
        rows.groupBy("line")
        .agg(counts)
        .filter("array_min(counts) != 1 OR array_max(counts) != 1")
    )
    measure_pos = array_position(lit(measure_names), col("measure_name")).cast("int")
    problem = (
        when(coalesce(measure_pos, lit(0)) == 0, "unknown_measure")
        .when(is_unreadable("measure_value", try_amount("measure_value")), "bad_amount")
        .when(get("counts", measure_pos - 1) > 1, "repeated_measure")
        .when(array_contains("counts", 0), "incomplete_line")
    )
    results = lookup_join(rows, invalid_lines, "line", "left").select(
        *output_cols, problem.alias("problem")
    )
    return Run.start(spark, "ledger_pivot_check", out_dir).quarantine(
        results.filter("problem IS NOT NULL"), "rows"
    )


def ledger_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor invoices booked in more than one journal, ignoring case and punctuation in their numbers."""
    group_cols = ("ap_vendor_number", "invoice_key")
    # Pre-aggregate by journal so that collect_set only processes each invoice's distinct bookings.
    bookings = (
        usd_lines(spark, data_dir)
        .filter(
            "ap_vendor_number IS NOT NULL AND ap_invoice_number IS NOT NULL AND je_number IS NOT NULL"
        )
        .groupBy("ap_vendor_number", "ap_invoice_number", "je_number")
        .agg(count("*").alias("lines"), money_sum("usd").alias("usd"))
        .withColumn(
            "invoice_key",
            upper(regexp_replace("ap_invoice_number", "[^A-Za-z0-9]+", "")),
        )
    )
    invoices = bookings.groupBy(*group_cols).agg(
        sort_array(collect_set("je_number")).alias("je_numbers"),
        sort_array(collect_set("ap_invoice_number")).alias("invoice_numbers"),
        F.sum("lines").alias("line_count"),
        money_sum("usd").alias("usd_total"),
    )
    return invoices.filter("size(je_numbers) > 1 AND invoice_key != ''")


def ledger_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings made after the month's report date, by fiscal month and journal source.

    The report date is the first Friday of the next fiscal month. Months not yet reported are excluded.
    """
    calendar = load_table(spark, data_dir, "fiscal_calendar")
    prior_week_periods = calendar.selectExpr(
        "date_add(calendar_date, 7) AS run_date", "month_id AS period_name"
    )
    report_dates = (
        first_fridays(calendar)
        .join(prior_week_periods, "run_date")
        .groupBy("period_name")
    )
    by_day = usd_lines(spark, data_dir).groupBy(
        "period_name", "je_source", "posted_date"
    )
    daily = by_day.agg(count("*").alias("lines"), money_sum("usd").alias("usd"))
    postings = daily.join(
        report_dates.agg(F.min("run_date").alias("reported_on")), "period_name"
    )
    postings = postings.withColumn(
        "days_late", datediff(try_us_date("posted_date"), "reported_on")
    )
    return (
        fill_dashes(postings, "je_source")
        .groupBy("period_name", "reported_on", "je_source")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(days_late > 0, lines, 0)) AS late_lines"),
            money_sum_if(expr("days_late > 0"), "usd").alias("late_usd"),
            expr("greatest(max(days_late), 0) AS most_days_late"),
        )
    )
