"""Writers for tables, CSV, workbooks and the outbox. None of them deletes earlier output."""

from ledgerloom.sinks.copies import copy_files, write_files
from ledgerloom.sinks.csv import csv_name, write_csv, write_csv_files
from ledgerloom.sinks.editions import committed_editions, new_edition
from ledgerloom.sinks.outbox import (
    SUPPORT,
    Message,
    build_outbox,
    delivery_failure,
    queue_messages,
    read_outbox,
    read_outbox_parts,
)
from ledgerloom.sinks.styles import WorkbookStyle
from ledgerloom.sinks.tables import (
    append_history,
    append_once,
    current_periods,
    read_appended,
    read_periods,
    read_table,
    replace_period,
    replace_table,
    replacing_period,
    run_stamp,
    run_stamp_column,
)
from ledgerloom.sinks.upserts import UpsertTable
from ledgerloom.sinks.workbooks import (
    SHEET_ROW_LIMIT,
    Sheet,
    book_of,
    write_workbook,
    write_workbooks,
)

__all__ = [
    "SHEET_ROW_LIMIT",
    "SUPPORT",
    "Message",
    "Sheet",
    "UpsertTable",
    "WorkbookStyle",
    "append_history",
    "append_once",
    "book_of",
    "build_outbox",
    "committed_editions",
    "copy_files",
    "csv_name",
    "current_periods",
    "delivery_failure",
    "new_edition",
    "queue_messages",
    "read_appended",
    "read_outbox",
    "read_outbox_parts",
    "read_periods",
    "read_table",
    "replace_period",
    "replace_table",
    "replacing_period",
    "run_stamp",
    "run_stamp_column",
    "write_csv",
    "write_csv_files",
    "write_files",
    "write_workbook",
    "write_workbooks",
]
