"""Minimal XLSX reader and writer, independent of the library's so that a bug shared by both can't go undetected."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
EXCEL_EPOCH = datetime(1899, 12, 30)

STYLES_XML = f"""<styleSheet xmlns="{MAIN_NAMESPACE}">
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/><numFmt numFmtId="165" formatCode='[Red]0.0" days"'/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_package(
    sheets: dict[str, str], shared_strings_xml: str = "", properties_xml: str = ""
) -> bytes:
    """Build an XLSX package from each sheet's row XML. Worksheet parts are numbered in reverse order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    workbook_rels = [
        (f"s{number}", "worksheet", f"worksheets/sheet{number}.xml")
        for number in sheet_numbers.values()
    ]
    workbook_rels += [
        ("a", "styles", "/xl/styles.xml"),
        ("b", "sharedStrings", "sharedStrings.xml"),
    ]

    def build_rels_xml(rels) -> str:
        items = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        )
        return f"<Relationships>{items}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{number}"/>'
        for name, number in sheet_numbers.items()
    )
    parts = {
        "_rels/.rels": build_rels_xml([("w", "officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
        f"{properties_xml}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_rels_xml(workbook_rels),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_numbers[name]}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(*rows: list) -> bytes:
    """Build a single-sheet workbook from rows of strings, numbers, datetimes and ``None``."""

    def build_cell_xml(value) -> str:
        if isinstance(value, datetime):
            return f'<c s="1"><v>{(value - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return build_package(
        {
            "Data": "".join(
                f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows
            )
        }
    )


class Cell(NamedTuple):
    text: str
    is_number: bool
    style: int
    moment: datetime | None

    @property
    def shown(self) -> str:
        return f"{self.moment:%m/%d/%Y}" if self.moment else self.text


def read_xml_part(content: bytes, part_name: str) -> minidom.Document:
    return minidom.parseString(zipfile.ZipFile(io.BytesIO(content)).read(part_name))


def _text(node, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_workbook(
    content: bytes | None,
) -> dict[str, dict[int, dict[int, Cell]]] | None:
    """Return non-empty cells by sheet name, row and column (both 1-based), or ``None`` if not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    has_shared_strings = (
        "xl/sharedStrings.xml" in zipfile.ZipFile(io.BytesIO(content)).namelist()
    )
    items = (
        read_xml_part(content, "xl/sharedStrings.xml").getElementsByTagName("si")
        if has_shared_strings
        else []
    )
    shared_strings = [_text(item, "t") for item in items]
    styles = read_xml_part(content, "xl/styles.xml")
    custom_formats = styles.getElementsByTagName("numFmt")
    date_format_ids = {
        "14",
        "22",
        *(
            fmt.getAttribute("numFmtId")
            for fmt in custom_formats
            if "yy" in fmt.getAttribute("formatCode")
        ),
    }
    cell_formats = styles.getElementsByTagName("cellXfs")[0].getElementsByTagName("xf")
    workbook_rels = read_xml_part(
        content, "xl/_rels/workbook.xml.rels"
    ).getElementsByTagName("Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in workbook_rels
    }

    sheets = {}
    for sheet in read_xml_part(content, "xl/workbook.xml").getElementsByTagName(
        "sheet"
    ):
        rows = sheets[sheet.getAttribute("name")] = {}
        xml = read_xml_part(content, "xl/" + targets_by_id[sheet.getAttribute("r:id")])
        for row_index, row in enumerate(xml.getElementsByTagName("row"), 1):
            for column_index, cell in enumerate(row.getElementsByTagName("c"), 1):
                cell_type = cell.getAttribute("t")
                style = int(cell.getAttribute("s") or 0)
                text = _text(cell, "t" if cell_type == "inlineStr" else "v")
                text = shared_strings[int(text)] if cell_type == "s" else text
                if text:
                    is_date = (
                        not cell_type
                        and cell_formats[style].getAttribute("numFmtId")
                        in date_format_ids
                    )
                    timestamp = (
                        EXCEL_EPOCH + timedelta(seconds=round(float(text) * 86400))
                        if is_date
                        else None
                    )
                    ref_match = re.fullmatch("([A-Z])[0-9]+", cell.getAttribute("r"))
                    cells = rows.setdefault(int(row.getAttribute("r") or row_index), {})
                    cells[ord(ref_match[1]) - 64 if ref_match else column_index] = Cell(
                        text, not cell_type, style, timestamp
                    )
    return sheets


def sheet_to_text_rows(sheet: dict[int, dict[int, Cell]]) -> list[list[str | None]]:
    """Convert a sheet to equal-width rows of cell text, with ``None`` for empty cells."""
    columns = range(1, max(max(row) for row in sheet.values()) + 1)
    return [
        [row[column].text if column in row else None for column in columns]
        for row in sheet.values()
    ]
