"""Field definitions and parsers for expense lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerloom.functions import try_amount, try_datetime
from ledgerloom.sources import ingest_rowset_xml
from ledgerloom.sources.rowsets import DATE_FORMATS

# Maps each report column to its header in the service's schema documents.
REPORT_FIELDS = {
    "er_number": "ER Number",
    "business_unit": "Business Unit",
    "division_name": "Division Name",
    "employee_department": "Employee Department",
    "manager_name": "Manager Name",
    "fa_name": "FA Name",
    "employee_name": "Employee Name",
    "employee_title": "Employee Title",
    "employee_country": "Employee Country",
    "employee_number": "Employee Number",
    "submit_date": "Submit Date",
    "total_authorized_amount": "Total Authorized Amount",
    "total_authorized_currency": "Total Authorized Currency",
    "exported_date": "Exported Date",
    "expense_type": "Expense Type",
    "expense_date": "Expense Date",
    "merchant": "Merchant",
    "business_purpose": "Business Purpose",
    "approved_amount_usd": "Approved Amount (USD)",
}
HIDDEN_FIELDS = {"line_item_id": "Line Item Id"}


def expense_lines(pages: DataFrame, *columns: str) -> DataFrame:
    """The named fields of every line as text, and a row with a ``problem`` for each unreadable page."""
    fields = REPORT_FIELDS | HIDDEN_FIELDS
    return ingest_rowset_xml(pages, {column: fields[column] for column in columns})


def submit_day() -> Column:
    """Parse ``submit_date`` as a date, returning null if it is invalid."""
    return try_datetime("submit_date", DATE_FORMATS).cast("date")


def approved_usd() -> Column:
    """Parse the approved USD amount. The service never emits thousands separators, so values with commas are invalid."""
    return try_amount("approved_amount_usd", thousands=False)
