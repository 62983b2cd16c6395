"""Compare the workbook and CSV feeds with row-by-row Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from ledgerloom.plans.feeds import customs
from ledgerloom.plans.timecards.cards import EXPORT_FIELDS, export_csv_ingest
from ledgerloom.streaming.arrivals import treasury_feed_stream
from tests.support import assert_rows_equal, read_rows
from tests.workbooks import read_workbook

CODE_COLUMNS = ("Fiscal Period", "Business Unit", "Account")
AMOUNT_COLUMNS = ("Entered (Transactional) Amount", "USD (calc)")


def list_drive_files(data_dir, folder):
    files = [
        file for file in read_rows(data_dir, "drive_files") if file["folder"] == folder
    ]
    return sorted(files, key=lambda file: file["file_name"])


@cache
def first_sheets(data_dir, folder):
    """Return ``(file, first sheet)`` for each workbook in the folder; the sheet is ``None`` if unreadable."""
    xlsx_files = [
        f
        for f in list_drive_files(data_dir, folder)
        if re.fullmatch(r"(?!~\$).*\.xlsx", f["file_name"].lower())
    ]
    workbooks = [read_workbook(file["file_bytes"]) for file in xlsx_files]
    return [
        (file, workbook and next(iter(workbook.values())))
        for file, workbook in zip(xlsx_files, workbooks)
    ]


def get_raw_text(cell):
    return cell and cell.text


def number(cell):
    text = (get_raw_text(cell) or "").replace(" ", "").replace(",", "")
    return (
        text
        if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text)
        else None
    )


def round_to_cents(text):
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def iter_header_rows(data_dir):
    header_row_by_format = {}
    for file in list_drive_files(data_dir, "registry"):
        for record in csv.reader(
            io.StringIO((file["file_bytes"] or b"").decode("latin-1"))
        ):
            if len(record) > 4 and record[4].isdigit() and int(record[4]):
                header_row_by_format.setdefault(record[3].lower(), int(record[4]))
    for file, sheet in first_sheets(data_dir, "customs"):
        format_key = "_".join(file["file_name"].split(".")[0].split("_")[:4])
        yield file["file_name"], format_key, header_row_by_format.get(
            format_key.lower(), 1
        ), format_key.lower() in header_row_by_format, sheet


def test_customs_format_lookup(spark, data_dir):
    assert_rows_equal(
        customs.customs_format_lookup(spark, data_dir),
        [row[:4] for row in iter_header_rows(data_dir)],
    )


def test_customs_feed(spark, data_dir):
    def clean_cell_text(cell):
        return cell and re.sub(r"\\t|\\n|\\r|[\t\n\r]", " ", cell.shown)

    expected = [
        (
            file_name,
            row_no,
            column,
            clean_cell_text(sheet.get(header_row, {}).get(column)),
            clean_cell_text(cell),
        )
        for file_name, _, header_row, _, sheet in iter_header_rows(data_dir)
        for row_no, row in (sheet or {}).items()
        for column, cell in row.items()
        if row_no > header_row
    ]
    assert_rows_equal(customs.customs_feed(spark, data_dir), expected)


def test_export_csv_ingest(spark, data_dir):
    expected = []
    for file in list_drive_files(data_dir, "exports"):
        text = (file["file_bytes"] or b"").decode("utf-8-sig")
        headers, *rows = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        if sorted(headers) == sorted(EXPORT_FIELDS.values()):
            for row_ord, row in enumerate(rows, 1):
                if len(row) == len(headers):
                    values = [
                        row[headers.index(header)] or None
                        for header in EXPORT_FIELDS.values()
                    ]
                    expected.append(
                        (file["file_name"], row_ord, row_ord == len(rows), *values)
                    )
    assert_rows_equal(export_csv_ingest(spark, data_dir), expected)
