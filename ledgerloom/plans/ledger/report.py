"""Build the wide-format ledger reports and their workbooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from ledgerloom.functions import money_sum, try_amount, unique_file_stem, zero_pad
from ledgerloom.operators import (
    drop_trailer_rows,
    fill_dashes,
    filter_by_params,
    number_rows,
    pivot_measures,
    profile_widths,
    rename_columns,
    select_due_fiscal_year,
    select_layout,
)
from ledgerloom.plans.ledger.journal import MEASURES, TRAILER_ROWS, USD, journal_rows
from ledgerloom.plans.publishing import PeriodReport, PublishedReport
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    SHEET_ROW_LIMIT,
    Sheet,
    WorkbookStyle,
    book_of,
    replacing_period,
    write_workbooks,
)
from ledgerloom.sources import (
    LEDGER_DIMENSIONS,
    list_landing_files,
    load_table,
    tally_workbooks,
)
from ledgerloom.storage import store

# Report columns mapped to their headers, in output order.
HEADERS = {
    "source": "Source",
    "period_name": "Period Name",
    "ledger": "Ledger",
    "posted_date": "Posted Date",
    "segment_id": "Segment ID",
    "total_unit_id": "Total Bus Unit ID (TBU)",
    "major_unit_id": "Major Bus Unit ID (MBU)",
    "business_unit_id": "Business Unit Id",
    "business_unit_description": "Business Unit Description",
    "account": "Account",
    "account_description": "Account Description",
    "department": "Department",
    "product": "Product",
    "product_description": "Product Description",
    "business_line_id": "Business Line Id",
    "affiliate": "Affiliate",
    "sub_account": "Sub Account",
    "sub_account_description": "Sub Account Description",
    "je_source": "JE Source",
    "je_category": "JE Category",
    "je_number": "JE Number",
    "je_batch_name": "JE Batch Name",
    "je_name": "JE Name",
    "je_description": "JE Description",
    "je_line_number": "JE Line Number",
    "je_line_description": "JE Line Description",
    "analyst_name": "Financial Analyst Name",
    "dept_manager_name": "Dept Manager Name",
    "director_name": "Director Name",
    "vp_name": "VP Name",
    "je_currency_code": "JE Currency Code",
    "ap_vendor_number": "AP Vendor Number",
    "ap_vendor_name": "AP Vendor Name",
    "ap_invoice_number": "AP Invoice Number",
    "ap_invoice_description": "AP Invoice Description",
    "ap_invoice_line_number": "AP Invoice Line Number",
    "ap_invoice_line_descr": "AP Invoice Line Descr",
    "po_number": "PO Number",
    "po_requestor_name": "PO Requestor Name",
    "po_line_number": "PO Line Number",
    "po_line_description": "PO Line Description",
    "po_line_creation_date": "Po Line Creation Date",
    "po_line_status": "Po Line Status",
    "acct_category": "Acct Category",
    "acct_sub_category": "Acct Sub Category",
    "department_name": "Department Name",
    "budget_owner": "Budget Owner",
    "budget_mgr": "Budget Mgr",
    "business_unit": "Business Unit",
    "business_line": "Business Line",
    "marketing_priority": "Marketing Priority",
    **{measure.column: measure.name for measure in MEASURES},
}

# Five-digit code columns that lose their leading zeros in the exports.
PADDED_CODE_COLUMNS = (
    "business_unit_id",
    "account",
    "department",
    "product",
    "business_line_id",
    "affiliate",
)

# Accounts payable and general ledger; each source gets its own sheet in a budget owner's workbook.
SOURCES = ("AP", "GL")

REPORT = PeriodReport(
    title="Sales Ledger Report",
    to_addr=lambda settings: settings.sales_ledger_addr,
    headings=HEADERS,
    order=("period_name", "source", "je_number", "je_line_number"),
    style=WorkbookStyle(),
)


def pivot_ledger(rows: DataFrame, on_duplicate: str, pad_codes: bool) -> DataFrame:
    """Pivot to one row per fiscal year and journal line, combining measures across source files."""
    long_rows = select_layout(
        rows, ["fiscal_year", *LEDGER_DIMENSIONS, "measure_name", "measure_value"]
    )
    if pad_codes:
        long_rows = long_rows.withColumns(
            {name: zero_pad(name) for name in PADDED_CODE_COLUMNS}
        )
    return pivot_measures(
        rename_columns(long_rows, {"union_source": "source"}),
        MEASURES,
        on_duplicate=on_duplicate,
    )


def publish_sales_ledger(
    run: Run, export: DataFrame, calendar: DataFrame, pad_codes: bool = False
) -> PublishedReport:
    """Publish the report for the fiscal year due on the run date, if any."""
    year, due_rows = select_due_fiscal_year(export, calendar, run.run_ts.date())
    if year is not None:
        due_rows = drop_trailer_rows(due_rows, TRAILER_ROWS, whole=export)
    lines = pivot_ledger(due_rows, "flag", pad_codes)
    return REPORT.publish(
        run, lines, year, stem=f"Sales_Ledger_{run.run_ts:%Y%m%d}", sheet="Sales Ledger"
    )


def sales_ledger_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    pad_codes: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """On a fiscal month's first Friday, deliver and archive the year's journal lines with their three amounts.

    Lines with a duplicate measure or an unparseable amount are quarantined. Codes are left as
    exported unless ``pad_codes`` is set, which restores their leading zeros.
    """
    run = Run.start(spark, "sales_ledger_report", out_dir, run_date, settings)
    with run.alerting(REPORT.title):
        export, calendar = (
            load_table(spark, data_dir, name)
            for name in ("ledger_export", "fiscal_calendar")
        )
        return publish_sales_ledger(run, export, calendar, pad_codes).rows


def ledger_merged_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journal lines for all years with zero-padded codes, summing duplicates instead of rejecting them."""
    return pivot_ledger(journal_rows(spark, data_dir), "sum", pad_codes=True)


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width of each dimension column in each business unit's ledger workbook."""
    rows = journal_rows(spark, data_dir).withColumn("unit", col("business_unit_id"))
    widths = profile_widths(
        fill_dashes(rows, "unit"), pad=2, by=["unit"], columns=LEDGER_DIMENSIONS
    )
    return widths.withColumnRenamed("unit", "business_unit_id")


def _read_sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read each sheet's first header, row count and USD total across all part files of its workbook.

    Amounts are the only numeric cells, so a sheet's control total equals its USD total.
    """
    sheets = tally_workbooks(list_landing_files(spark, folder, ".xlsx"), folder)
    return sheets.groupBy(book_of("file_name").alias("book"), "sheet_name").agg(
        max_by("first_heading", "data_rows").alias("first_heading"),
        F.sum("data_rows").alias("data_rows"),
        money_sum("control_total").alias("usd_total"),
    )


def ledger_workbook_burst(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int = BUSINESS_DATE.year,
    out_dir: str | None = None,
    row_limit: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Write each budget owner's journal lines to a workbook, and return per-sheet totals read back from the files."""
    rows = filter_by_params(
        journal_rows(spark, data_dir),
        {"fiscal_year": fiscal_year, "measure_name": USD.name},
    )
    lines = rows.filter(col("union_source").isin(*SOURCES)).select(
        col("budget_owner").alias("owner"),
        "source_file",
        "row_ord",
        *LEDGER_DIMENSIONS,
        try_amount("measure_value").alias(USD.column),
    )
    numbered = number_rows(
        fill_dashes(lines, "owner"),
        ["source_file", "row_ord"],
        by=["union_source", "owner"],
    )
    owner_workbooks = (
        numbered.select("owner")
        .distinct()
        .withColumn("book", unique_file_stem("owner"))
    )
    output_rows = numbered.withColumn("book", unique_file_stem("owner"))
    headers = {name: name for name in (*LEDGER_DIMENSIONS, USD.column)}
    sheets = [
        Sheet(source, filter_by_params(output_rows, {"union_source": source}), headers)
        for source in SOURCES
    ]

    run = Run.start(spark, "ledger_workbook_burst", out_dir)
    with replacing_period(
        spark, run.path("workbooks"), "fiscal_year", fiscal_year
    ) as folder:
        write_workbooks(sheets, f"{folder}/owners", REPORT.style, row_limit)
        totals = owner_workbooks.join(
            _read_sheet_totals(spark, f"{folder}/owners"), "book"
        )
        summary = totals.selectExpr(
            "owner AS budget_owner",
            "sheet_name",
            "first_heading",
            "data_rows",
            "usd_total",
        )
        return store(summary, f"{folder}/contents")
