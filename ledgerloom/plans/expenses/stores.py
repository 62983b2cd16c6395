"""Incrementally updated expense tables that handle late-arriving pages and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, trunc
from pyspark.sql.types import StructType

from ledgerloom.functions import money_sum
from ledgerloom.operators import fill_dashes, filter_date_range
from ledgerloom.plans.expenses.lines import approved_usd, expense_lines, submit_day
from ledgerloom.plans.expenses.report import get_expense_window
from ledgerloom.plans.run import Run
from ledgerloom.sinks import UpsertTable, append_once, read_periods, replace_period
from ledgerloom.sources import PAGE_KEY, load_table
from ledgerloom.storage import materialize

RUN_DATES = tuple(
    map(
        date.fromisoformat,
        [
            "2024-07-02",
            "2024-08-16",
            "2024-10-02",
            "2024-10-02",
            "2024-10-16",
            "2024-11-16",
        ],
    )
)

_STORE_SCHEMA = "window_start date, window_end date, er_number string, line_count long, approved_usd decimal(28,2)"
_LINES_SCHEMA = """
    line_item_id string,
    arrival struct<fetched_at: timestamp_ntz, pull_id: long, page_no: int, row_no: int>,
    fields struct<er_number: string, submit_date: string, exported_date: string, approved_usd: decimal(18,2)>,
    first_fetched_at timestamp_ntz
"""


def expense_period_replace(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RUN_DATES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain quarter-to-date totals per expense report, with each run overwriting its quarter's partition.

    A run only includes pages fetched before its run date, so later runs pick up late-arriving lines.
    The XML is parsed once, regardless of the number of runs. Returns the full table.
    """
    path = Run.start(spark, "expense_period_replace", out_dir).path("totals")
    pages = load_table(spark, data_dir, "expense_pages").filter(
        col("fetched_at") < lit(max(run_dates))
    )
    lines = fill_dashes(
        expense_lines(pages, "er_number", "submit_date", "approved_amount_usd"),
        "er_number",
    )
    by_day = lines.groupBy(
        "er_number",
        submit_day().alias("submitted"),
        expr("CAST(fetched_at AS DATE) AS fetched"),
    )
    daily = materialize(
        by_day.agg(count("*").alias("lines"), money_sum(approved_usd()).alias("usd")),
        "expense-days",
    )
    for run_date in run_dates:
        start, end, _ = get_expense_window(spark, run_date)
        as_of_run = filter_date_range(daily, "submitted", start, end).filter(
            col("fetched") < lit(run_date)
        )
        totals = as_of_run.groupBy("er_number").agg(
            F.sum("lines").alias("line_count"), money_sum("usd").alias("approved_usd")
        )
        report = totals.withColumns(
            {"window_start": lit(start), "window_end": lit(end)}
        )
        replace_period(report, path, "window_start", start)
    return read_periods(spark, path, StructType.fromDDL(_STORE_SCHEMA))


def _extract_line_versions(pages: DataFrame) -> DataFrame:
    string_columns = ("er_number", "submit_date", "exported_date")
    return expense_lines(
        pages, "line_item_id", *string_columns, "approved_amount_usd"
    ).select(
        "line_item_id",
        struct("fetched_at", *PAGE_KEY, "row_no").alias("arrival"),
        struct(*string_columns, approved_usd().alias("approved_usd")).alias("fields"),
        col("fetched_at").alias("first_fetched_at"),
        expr(
            "coalesce(problem, if(line_item_id IS NULL, 'no line item id', NULL)) AS problem"
        ),
        "quarter",
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("line_item_id").agg(
        F.max("arrival").alias("arrival"),
        max_by("fields", "arrival").alias("fields"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


def expense_line_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert expense lines by ``line_item_id``, keeping the latest version of each.

    New pages are merged in one batch per quarter of their fetch time. The merge is idempotent
    and independent of batch order.
    """
    run = Run.start(spark, "expense_line_upsert", out_dir)
    pages = load_table(spark, data_dir, "expense_pages").withColumn(
        "quarter", trunc("fetched_at", "quarter")
    )
    table = UpsertTable(
        spark, run.path("lines"), StructType.fromDDL(_LINES_SCHEMA), _merge_versions
    )
    pages, batches = table.pending(pages, PAGE_KEY, "quarter")
    versions = materialize(
        _extract_line_versions(pages), "expense-versions", partition_by="quarter"
    )

    # An unparseable page is quarantined as a single record with row_no 0.
    rejected = (
        versions.filter("problem IS NOT NULL")
        .select("arrival.*", "fields.*", "problem")
        .fillna({"row_no": 0})
    )
    append_once(rejected, run.path("quarantine/lines"), [*PAGE_KEY, "row_no"])
    table.upsert_batches(
        versions.filter("problem IS NULL"),
        "quarter",
        batches,
        pages.select(*PAGE_KEY, "quarter"),
    )
    current = table.read()
    return current.selectExpr(
        "line_item_id",
        "fields.*",
        "first_fetched_at",
        "arrival.fetched_at AS last_fetched_at",
    )
