"""Load the control tables from manually maintained workbooks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import POSITION, first_row, number_rows
from ledgerloom.sinks import book_of
from ledgerloom.sources import (
    ingest_workbooks,
    list_landing_files,
    workbook_outcomes,
    workbook_rows,
)
from ledgerloom.storage import materialize

# Maps recipient list column names to their workbook headers.
LIST_FIELDS = {
    "entry_name": "Name",
    "to_addr": "To",
    "cc_addr": "Cc",
    "wednesday_addr": "To on Wednesdays",
    "message_text": "Message",
}


def _load_list_workbooks(
    spark: SparkSession, folder: str, fields: Mapping[str, str]
) -> DataFrame:
    """Load each workbook as a list named after its file. Only the first header in ``fields`` is required."""
    files = list_landing_files(spark, folder, ".xlsx")
    ingested_df = materialize(
        ingest_workbooks(files, required=list(fields.values())[:1]), "control-sheets"
    )
    # Fail fast: skipping a list would silently leave its recipients without their reports.
    if failure := first_row(
        workbook_outcomes(ingested_df).filter("detail IS NOT NULL"), ["file_name"]
    ):
        raise ValueError(f"Cannot read {failure.file_name}: {failure.detail}")
    entries = workbook_rows(ingested_df, fields).select(
        book_of("file_name").alias("list_name"), "*"
    )
    numbered_df = number_rows(
        entries.select("list_name", "file_name", "row_no", *fields),
        ["file_name", "row_no"],
    )
    return numbered_df.selectExpr(f"{POSITION} AS entry_id", "list_name", *fields)


def burst_lists_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of manually maintained recipient workbooks, one per list, as the ``burst_lists`` table."""
    return _load_list_workbooks(spark, folder, LIST_FIELDS)


def dashboards_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of manually maintained dashboard workbooks, one per list, as the ``dashboards`` table."""
    return _load_list_workbooks(spark, folder, {"dashboard": "Dashboard"})
