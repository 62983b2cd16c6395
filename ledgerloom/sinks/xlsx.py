"""Executor-side helpers that encode rows as sheet XML and assemble the blocks into ``.xlsx`` files (ECMA-376).

This module is pickled by value and shipped to the executors, along with the two package modules it imports.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.sinks.files import (
    CompressedBlock,
    Member,
    write_file_atomic,
    concat_texts_by_run,
    stream_zip_archive,
)
from ledgerloom.sinks.styles import MAIN_NAMESPACE, CellStyle, WorkbookStyle

NO_DATA = "No Data Available"

BLOCK_SCHEMA = """
    file_name string, row_no long, title string, sheet_no long, rows long, longest array<int>,
    packed_size long, size long, checksum long, packed binary
"""
FILE_SCHEMA = "file_name string, size_bytes long, sheets array<struct<sheet_name: string, data_rows: long>>"
_SHEETS_TYPE = pa.list_(pa.struct({"sheet_name": pa.string(), "data_rows": pa.int64()}))

# Keep slices small, because encoding uses many times the memory of the raw values.
_VALUE_BYTES_PER_SLICE = 1 << 20

# Namespaces, content types and limits defined by the file format.
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_MAX_COLUMN_WIDTH = 255
_SIGNIFICANT_DIGITS = 15
_UNIX_EPOCH_SERIAL = 25569
_MARCH_1900_SERIAL = 61

# Characters that XML can't represent are escaped as _xHHHH_, as is an underscore that could start such an escape.
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")
_SAFE_BYTES = bytes([9, 10, *range(32, 256)])


class SheetLayout(NamedTuple):
    """The sheet metadata that a task needs in addition to the rows."""

    title: str
    headings: Sequence[str]
    is_code: Sequence[bool]


def _escape_xml(texts: pa.Array) -> pa.Array:
    """Escape strings for XML. Most columns need no escaping, so the raw buffer is checked first as a fast path."""
    data = bytes(texts.buffers()[2] or b"")
    if data.translate(None, _SAFE_BYTES) or b"_x" in data or b"\xef\xbf" in data:
        escaped = (
            text and _NEEDS_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", text)
            for text in texts.to_pylist()
        )
        texts = pa.array(escaped, pa.string())
    for character in "&<>":
        if character.encode() in data:
            texts = pc.replace_substring(texts, character, escape(character))
    return texts


def _is_lossless_number(texts: pa.Array) -> pa.Array:
    """Check whether each string is a plain number that round-trips within a spreadsheet's 15 significant digits."""
    is_plain = pc.match_substring_regex(
        texts, r"\A-?(0|[1-9][0-9]{0,299})(\.[0-9]{1,300})?\z"
    )
    digits = pc.replace_substring(pc.ascii_trim(texts, "-0."), ".", "")
    return pc.and_(
        is_plain, pc.less_equal(pc.binary_length(digits), _SIGNIFICANT_DIGITS)
    )


def _encode_column(
    values: pa.Array, is_code: bool, style: WorkbookStyle
) -> tuple[pa.Array, np.ndarray]:
    """Return a column's cells as XML, along with each cell's display width in characters."""
    texts = values.cast(pa.string())
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()

    def as_text(style_id: CellStyle = CellStyle.BODY) -> pa.Array:
        return pc.binary_join_element_wise(
            f'<c s="{style_id}" t="inlineStr"><is><t>',
            _escape_xml(texts),
            "</t></is></c>",
            "",
        )

    def as_number(
        digits: pa.Array = texts, style_id: CellStyle = CellStyle.BODY
    ) -> pa.Array:
        return pc.binary_join_element_wise(
            f'<c s="{style_id}"><v>', digits, "</v></c>", ""
        )

    if is_code:
        cells = as_text(CellStyle.CODE)
    elif pa.types.is_date(values.type) or pa.types.is_timestamp(values.type):
        style_id = (
            CellStyle.DATE if pa.types.is_date(values.type) else CellStyle.TIMESTAMP
        )
        micros = (
            values.cast(pa.timestamp("us"))
            .cast(pa.int64())
            .cast(pa.float64(), safe=False)
        )
        serials = pc.add(pc.divide(micros, 86400e6), _UNIX_EPOCH_SERIAL)
        is_valid_serial = pc.greater_equal(serials, _MARCH_1900_SERIAL)
        cells = pc.if_else(
            is_valid_serial, as_number(serials.cast(pa.string()), style_id), as_text()
        )
        lengths = np.full_like(lengths, style.date_width(style_id))
    elif pa.types.is_decimal(values.type):
        cells = as_number(style_id=CellStyle.MONEY)
    elif pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
        cells = pc.if_else(pc.is_finite(values), as_number(), as_text())
    elif style.numeric_text:
        cells = pc.if_else(_is_lossless_number(texts), as_number(), as_text())
    else:
        cells = as_text()
    return cells.fill_null(f'<c s="{CellStyle.BODY}"/>'), lengths


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices. Slices are copies, so a column's raw buffer contains no other rows."""
    for batch in filter(len, batches):
        num_slices = min(batch.nbytes // _VALUE_BYTES_PER_SLICE + 1, len(batch))
        yield from map(batch.take, np.array_split(np.arange(len(batch)), num_slices))


def pack_rows(
    batches: Iterator[pa.RecordBatch],
    sheet_no: int,
    layout: SheetLayout,
    style: WorkbookStyle,
) -> Iterator[pa.RecordBatch]:
    """Encode rows of ``file_name``, ``row_no``, ``title`` and value columns into ``BLOCK_SCHEMA`` rows.

    Rows are encoded one slice at a time. In each slice, a run of consecutive rows of one file becomes a compressed block.
    """
    for batch in _slice_batches(batches):
        encoded = (
            _encode_column(*column, style)
            for column in zip(batch.columns[3:], layout.is_code)
        )
        cells, lengths = zip(*encoded)
        xml = pc.binary_join_element_wise(
            '<row r="', batch["row_no"].cast(pa.string()), '">', *cells, "</row>", ""
        )
        row_offsets = pc.subtract(batch["row_no"], np.arange(len(batch)))
        starts, texts = concat_texts_by_run([batch["file_name"], row_offsets], xml)
        max_lengths = np.column_stack(
            [np.maximum.reduceat(column, starts) for column in lengths]
        )
        blocks, compressed = Member.of(*texts)
        yield pa.record_batch(
            {
                **{name: batch[name].take(starts) for name in batch.schema.names[:3]},
                "sheet_no": [sheet_no] * len(starts),
                "rows": np.diff(starts, append=len(batch)),
                "longest": list(max_lengths),
                **dict(zip(CompressedBlock._fields, zip(*blocks))),
                "packed": compressed,
            }
        )


def _build_sheet_member(
    blocks: list[dict],
    packed: Iterator[bytes],
    layout: SheetLayout,
    style: WorkbookStyle,
) -> Member:
    """Build a sheet's zip member: the opening XML with column widths and header row, its blocks, and the closing tags."""
    headers = layout.headings if blocks else [NO_DATA]
    max_lengths = np.max(
        [list(map(len, headers)), *(block["longest"] for block in blocks)], axis=0
    )
    widths = np.minimum(max_lengths + style.width_pad, _MAX_COLUMN_WIDTH)
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    )
    pane = (
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        if style.frozen_heading
        else ""
    )
    cells = "".join(
        f'<c s="{CellStyle.HEADING}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        for text in headers
    )
    prefix_xml = (
        f'<worksheet xmlns="{MAIN_NAMESPACE}" xml:space="preserve">'
        f'<sheetViews><sheetView workbookViewId="0">{pane}</sheetView></sheetViews>'
        f'<cols>{columns}</cols><sheetData><row r="1">{cells}</row>'
    )
    (prefix_block, suffix_block), (prefix, suffix) = Member.of(
        prefix_xml.encode(), b"</sheetData></worksheet>"
    )
    data_blocks = [
        CompressedBlock(*map(block.get, CompressedBlock._fields)) for block in blocks
    ]
    return Member(
        [prefix_block, *data_blocks, suffix_block],
        chain([prefix], islice(packed, len(blocks)), [suffix]),
    )


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
        for number, (kind, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">{relationships}</Relationships>'


def _build_package(
    titles: list[str], sheets: list[Member], style: WorkbookStyle
) -> Iterator[bytes]:
    sheet_parts = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(titles) + 1)
    ]
    parts = [*(("worksheet", name) for name in sheet_parts), ("styles", "styles.xml")]
    overrides_xml = "".join(
        f'<Override PartName="/xl/{name}" ContentType="{_CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
        for kind, name in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{n}" r:id="rId{n}"/>'
        for n, title in enumerate(titles, 1)
    )
    documents = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types"><Default Extension="rels" '
        f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}</Types>',
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": style.stylesheet(),
    }
    members = {name: Member.of(xml.encode()) for name, xml in documents.items()}
    return stream_zip_archive(
        members | {f"xl/{name}": sheet for name, sheet in zip(sheet_parts, sheets)}
    )


def bind_workbooks(
    batches: Iterator[pa.RecordBatch],
    layouts: Sequence[SheetLayout],
    style: WorkbookStyle,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Stream sorted blocks into workbook files, and yield one ``FILE_SCHEMA`` row per file.

    Each file's blocks arrive in two ordered passes: first metadata only, for the widths and sizes, then with the bytes.
    """
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for name, file_rows in groupby(rows, key=lambda row: row["file_name"]):
        passes = groupby(file_rows, key=lambda row: row["packed"] is None)
        file_blocks = list(next(passes)[1])
        compressed = (
            row["packed"] for _, payload_rows in passes for row in payload_rows
        )
        summary, sheets = [], []
        for sheet_no, layout in enumerate(layouts):
            blocks = [block for block in file_blocks if block["sheet_no"] == sheet_no]
            summary.append(
                (
                    blocks and blocks[0]["title"] or layout.title,
                    sum(block["rows"] for block in blocks),
                )
            )
            sheets.append(_build_sheet_member(blocks, compressed, layout, style))
        size = write_file_atomic(
            folder, name, _build_package([title for title, _ in summary], sheets, style)
        )
        yield pa.record_batch(
            {
                "file_name": [name],
                "size_bytes": [size],
                "sheets": pa.array([summary], _SHEETS_TYPE),
            }
        )
