"""Factories that build input table rows from only the values relevant to a test."""

from __future__ import annotations

from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

ARRIVAL_TIME = datetime(2024, 6, 2, 9)


def make_expense_page(
    pull_id: int,
    page_no: int,
    fetched_at: datetime,
    lines: list[dict],
    finished: bool = True,
) -> dict:
    """Build an XML expense page from lines that map column headings to string values."""
    headings = list(dict.fromkeys(heading for line in lines for heading in line))
    fields = "".join(
        f"<element columnHeading={quoteattr(heading)}/>" for heading in headings
    )
    rows = [
        "".join(
            f"<Column{n}>{escape(line[h])}</Column{n}>"
            for n, h in enumerate(headings)
            if line.get(h) is not None
        )
        for line in lines
    ]
    return {
        "pull_id": pull_id,
        "page_no": page_no,
        "fetched_at": fetched_at,
        "finished": finished,
        "schema_xml": f'<rowset xmlns="urn:example"><schema>{fields}</schema></rowset>',
        "page_xml": '<rowset xmlns="urn:example">'
        + "".join(f"<Row>{row}</Row>" for row in rows)
        + "</rowset>",
    }


def make_export_file(
    file_name: str, rows: list[dict], trailer_rows: list[dict]
) -> list[dict]:
    return [
        {"source_file": file_name, "row_ord": row_number, **row}
        for row_number, row in enumerate(rows + trailer_rows, 1)
    ]


def make_ledger_file(
    file_name: str, lines: list[dict], fiscal_year: int = 2024
) -> list[dict]:
    """Build a ledger export with three trailing total rows. The measure defaults to the reporting USD amount."""
    rows = make_export_file(file_name, lines, [{"union_source": "All"}] * 3)
    return [
        {"fiscal_year": fiscal_year, "measure_name": "Reporting USD Amount", **row}
        for row in rows
    ]


def make_timecard_file(file_name: str, timecards: list[dict]) -> list[dict]:
    return make_export_file(file_name, timecards, [{"leader_l1": "All"}])


def make_drive_file(
    folder: str,
    file_name: str,
    content: bytes | None = None,
    modified_at: datetime = ARRIVAL_TIME,
) -> dict:
    return {
        "folder": folder,
        "file_name": file_name,
        "modified_at": modified_at,
        "file_bytes": content,
    }


def make_list_entries(
    list_name: str, *names: str | None, column: str = "entry_name"
) -> list[dict]:
    return [
        {"entry_id": entry_id, "list_name": list_name, column: name}
        for entry_id, name in enumerate(names, 1)
    ]
