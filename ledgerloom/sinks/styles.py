"""Workbook and cell styles."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from xml.sax.saxutils import quoteattr

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


class CellStyle(IntEnum):
    """Indexes of the cell formats that :meth:`WorkbookStyle.stylesheet` defines for every workbook."""

    HEADING = 1
    BODY = 2
    CODE = 3
    MONEY = 4
    DATE = 5
    TIMESTAMP = 6


@dataclass(frozen=True)
class WorkbookStyle:
    """Formatting options. Defaults to the house style: small font, borders and a bold, filled, frozen header row.

    ``width_pad`` is added to each column's auto-fitted width. With ``numeric_text``, plain numeric
    strings are stored as numbers, unless that would lose a leading zero or precision.
    """

    font: str = "Tahoma"
    font_size: int = 8
    heading_fill: str = "BFD2E2"
    centred_heading: bool = True
    frozen_heading: bool = True
    body_borders: bool = True
    width_pad: float = 2
    date_format: str = "dd-mmmm-yyyy"
    timestamp_format: str = "dd-mmmm-yyyy"
    numeric_text: bool = False

    def date_width(self, look: CellStyle) -> int:
        """Return the maximum display width, in characters, of a formatted date or timestamp."""
        pattern = self.date_format if look == CellStyle.DATE else self.timestamp_format
        return len(pattern.replace("mmmm", "September"))

    def stylesheet(self) -> str:
        """Render this style as a workbook's ``styles.xml``."""

        def build_cell_format(
            number_format: int = 0, is_header: bool = False, align: str | None = None
        ) -> str:
            alignment = f'<alignment horizontal="{align}"/>' if align else ""
            return (
                f'<xf numFmtId="{number_format}" fontId="{int(is_header)}" fillId="{2 if is_header else 0}" '
                f'borderId="{int(is_header or self.body_borders)}" xfId="0" applyNumberFormat="1" applyFont="1" '
                f'applyFill="1" applyBorder="1" applyAlignment="1">{alignment}</xf>'
            )

        # Number formats 2 (0.00) and 49 (text) are built in; custom format IDs start at 164.
        formats = {
            CellStyle.HEADING: build_cell_format(
                is_header=True, align="center" if self.centred_heading else None
            ),
            CellStyle.BODY: build_cell_format(),
            CellStyle.CODE: build_cell_format(49, align="left"),
            CellStyle.MONEY: build_cell_format(2),
            CellStyle.DATE: build_cell_format(164),
            CellStyle.TIMESTAMP: build_cell_format(165),
        }
        default_format = '<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>'
        font_xml = f'<sz val="{self.font_size}"/><name val={quoteattr(self.font)}/>'
        border_xml = "".join(
            f'<{edge} style="thin"/>' for edge in ("left", "right", "top", "bottom")
        )
        return (
            f'<styleSheet xmlns="{MAIN_NAMESPACE}">'
            f'<numFmts count="2"><numFmt numFmtId="164" formatCode={quoteattr(self.date_format)}/>'
            f'<numFmt numFmtId="165" formatCode={quoteattr(self.timestamp_format)}/></numFmts>'
            f'<fonts count="2"><font>{font_xml}</font><font><b/>{font_xml}</font></fonts>'
            '<fills count="3"><fill><patternFill patternType="none"/></fill>'
            '<fill><patternFill patternType="gray125"/></fill>'
            f'<fill><patternFill patternType="solid"><fgColor rgb="FF{self.heading_fill}"/></patternFill></fill>'
            f'</fills><borders count="2"><border/><border>{border_xml}</border></borders>'
            f'<cellStyleXfs count="1">{default_format}</cellStyleXfs>'
            f'<cellXfs count="{len(formats) + 1}">{default_format}{"".join(formats[style] for style in CellStyle)}'
            "</cellXfs></styleSheet>"
        )
