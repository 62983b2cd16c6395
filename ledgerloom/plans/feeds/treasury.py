"""Process treasury cash-flow workbooks. A correction arrives as a new version of a flow with the same reference."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, isnull, struct, trunc, when

from ledgerloom.functions import (
    MONEY_TOTAL,
    money_sum_if,
    serial_to_timestamp,
    space_signs,
    time_of_day,
    try_amount,
)
from ledgerloom.operators import fill_dashes, latest_per_key, lookup_join
from ledgerloom.plans.feeds.landing import (
    deliver_csv,
    record_outcomes,
    waiting_workbooks,
    with_sizes,
)
from ledgerloom.plans.run import BUSINESS_DATE, FILE_VERSION_KEY, Run
from ledgerloom.sinks import UpsertTable, append_once, replace_table, run_stamp_column
from ledgerloom.sources import (
    CONVERTED,
    ingest_workbooks,
    map_cells,
    shown_value,
    workbook_outcomes,
    workbook_rows,
)
from ledgerloom.storage import materialize

LANDING = "treasury"

# Feed column names mapped to workbook headers. A workbook missing either required header fails to convert.
FIELDS = {
    "reference": "Reference",
    "account": "Account",
    "flow": "Flow",
    "value_date": "Value date",
    "amount": "Amount",
    "currency": "Currency",
    "description": "Description",
    "update_time": "Update time",
}
REQUIRED_HEADERS = ("Flow", "Update time")

# Sort key for deduplication: the highest-sorting version of a flow is the current one.
_VERSION_ORDER = ("update_time_serial", "modified_at", "file_name", "row_no")


def ingest_treasury(files: DataFrame) -> DataFrame:
    """Parse treasury workbooks, marking any without a flow or update time column as failed."""
    return ingest_workbooks(files, REQUIRED_HEADERS)


def _format_feed_cell(heading: Column, text: Column, serial: Column) -> Column:
    """Format a cell for the loader: spaced signs, dates as ``MM/dd/yyyy`` and the update time as a time of day."""
    display_value = shown_value(text, serial)
    return (
        when(heading == FIELDS["flow"], space_signs(display_value))
        .when(
            heading == FIELDS["update_time"], time_of_day(serial_to_timestamp(serial))
        )
        .otherwise(display_value)
    )


def build_feed_rows(
    ingested: DataFrame, file_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the converted rows in the feed schema, preceded by the source file's ``file_cols``."""
    rows = workbook_rows(ingested).withColumn("fields", map_cells(_format_feed_cell))
    field_exprs = [
        f"get(fields, int(array_position(header.texts, '{FIELDS[name]}')) - 1) AS {name}"
        for name in FIELDS
    ]
    return rows.selectExpr(*file_cols, "row_no", *field_exprs)


def parse_flows(ingested: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all versions of each flow with typed dates and amounts, plus the source file's ``extra_cols``."""
    return workbook_rows(ingested, FIELDS).select(
        "reference",
        "account",
        space_signs("flow").alias("flow"),
        serial_to_timestamp("value_date_serial").cast("date").alias("value_date"),
        try_amount("amount", thousands=False).alias("amount"),
        "currency",
        serial_to_timestamp("update_time_serial").alias("updated_at"),
        *_VERSION_ORDER,
        *extra_cols,
    )


def treasury_feed(
    spark: SparkSession,
    data_dir: str,
    landing: str = LANDING,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert each treasury workbook not archived by an earlier run to CSV, and return the converted rows.

    Each CSV keeps all of its workbook's columns. Converted workbooks are marked as archived by name, modification
    time and size, so file names can be reused. Failed workbooks are not, so the next run retries them. Restarting
    a run reprocesses all of its files, which preserves its rows and counts.
    """
    run = Run.start(spark, "treasury_feed", out_dir, run_date)
    archived = (
        run.archived()
        .filter(run_stamp_column("run_ts") != run.stamp)
        .select(*FILE_VERSION_KEY)
    )
    pending = lookup_join(
        with_sizes(waiting_workbooks(spark, data_dir, landing)),
        archived,
        FILE_VERSION_KEY,
        "left_anti",
    )
    ingested = materialize(ingest_treasury(pending), "treasury")
    converted = workbook_outcomes(ingested).filter(col("outcome") == CONVERTED)
    headers = converted.withColumn("fields", col("header.texts"))
    records = workbook_rows(ingested).withColumn("fields", map_cells(_format_feed_cell))
    run.side_by_side(
        lambda: record_outcomes(run, ingested),
        lambda: deliver_csv(run, headers, records),
    )
    run.archive_deliveries(converted)
    return build_feed_rows(ingested)


def _get_latest_versions(flows: DataFrame) -> DataFrame:
    return latest_per_key(flows, ["reference"], _VERSION_ORDER)


def treasury_flow_upsert(
    spark: SparkSession,
    data_dir: str,
    landing: str = LANDING,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each cash flow, even when corrections arrive out of order.

    New workbooks are merged in one batch per arrival quarter; flows without a reference are quarantined.
    A failed workbook stays pending, so a partially copied file is merged once the copy completes.
    """
    run = Run.start(spark, "treasury_flow_upsert", out_dir)
    files = with_sizes(waiting_workbooks(spark, data_dir, landing))
    files = files.withColumn("quarter", trunc("modified_at", "quarter"))
    table = UpsertTable(
        spark,
        run.path("flows"),
        parse_flows(ingest_treasury(files)).schema,
        _get_latest_versions,
    )
    files, batches = table.pending(files, FILE_VERSION_KEY, "quarter")
    ingested = materialize(ingest_treasury(files), "treasury", partition_by="quarter")
    flows = parse_flows(ingested, "quarter")
    outcomes = workbook_outcomes(ingested)

    failed_files = outcomes.filter("detail IS NOT NULL").select(
        *FILE_VERSION_KEY, "outcome", "detail"
    )
    dedup_key = ["file_name", "modified_at", "row_no"]
    run.side_by_side(
        lambda: replace_table(failed_files, run.path("quarantine/files")),
        lambda: append_once(
            flows.filter("reference IS NULL"), run.path("quarantine/flows"), dedup_key
        ),
    )
    converted_files = outcomes.filter("detail IS NULL").select(
        *FILE_VERSION_KEY, "quarter"
    )
    table.upsert_batches(
        flows.filter("reference IS NOT NULL"), "quarter", batches, converted_files
    )
    return table.read().drop(*_VERSION_ORDER)


def treasury_cash_position(
    spark: SparkSession, data_dir: str, landing: str = LANDING
) -> DataFrame:
    """Compute daily inflows, outflows and the running position per bank account and currency, after corrections."""
    flows = parse_flows(ingest_treasury(waiting_workbooks(spark, data_dir, landing)))
    # A flow without a reference cannot be a correction, so key it by file and row to avoid deduplicating it.
    flows = flows.withColumn(
        "place", when(isnull("reference"), struct("file_name", "row_no"))
    )
    latest = latest_per_key(flows, ["reference", "place"], _VERSION_ORDER).dropna(
        subset=["value_date", "amount"]
    )
    by_day = fill_dashes(latest, "account", "currency").groupBy(
        "account", "currency", "value_date"
    )
    daily = by_day.agg(
        money_sum_if(expr("amount > 0"), "amount").alias("inflow"),
        money_sum_if(expr("amount < 0"), "amount").alias("outflow"),
    )
    # Each window partition is small because it is already aggregated to one row per day.
    running_total = expr("sum(inflow + outflow)").over(
        Window.partitionBy("account", "currency").orderBy("value_date")
    )
    return daily.withColumn("running_position", running_total.cast(MONEY_TOTAL))
