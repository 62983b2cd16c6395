"""Readers for tables, drive folders, workbooks, XML pages, CSV exports, control files and the warehouse."""

from ledgerloom.sources.controls import (
    list_dashboards,
    list_entries,
    manifest_lines,
    named_entries,
    run_dates,
    scan_manifest,
    scan_registry,
)
from ledgerloom.sources.drive import (
    is_waiting,
    list_landing_files,
    open_drive,
    stream_drive,
)
from ledgerloom.sources.exports import (
    ingest_export_files,
    open_blocks,
    read_export_blocks,
    scan_export_csv,
    with_row_ordinal,
)
from ledgerloom.sources.rowsets import (
    PAGE_KEY,
    ingest_rowset_xml,
    is_well_formed,
    read_pages,
    rowset_cells,
    schema_headings,
    unreadable_pages,
)
from ledgerloom.sources.tables import (
    LEDGER_DIMENSIONS,
    RECONCILIATION_DIMENSIONS,
    load_table,
    stream_table,
)

__all__ = [
    "LEDGER_DIMENSIONS",
    "PAGE_KEY",
    "RECONCILIATION_DIMENSIONS",
    "ingest_export_files",
    "ingest_rowset_xml",
    "is_waiting",
    "is_well_formed",
    "list_dashboards",
    "list_entries",
    "list_landing_files",
    "load_table",
    "manifest_lines",
    "named_entries",
    "open_blocks",
    "open_drive",
    "read_export_blocks",
    "read_pages",
    "rowset_cells",
    "run_dates",
    "scan_export_csv",
    "scan_manifest",
    "scan_registry",
    "schema_headings",
    "stream_drive",
    "stream_table",
    "unreadable_pages",
    "with_row_ordinal",
]
