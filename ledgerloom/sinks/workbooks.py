"""Write any number of styled workbooks in a single Spark job.

Rows are encoded and compressed in their existing partitions, so a large workbook is built in parallel
by many tasks. Only the compressed blocks are shuffled, and they are streamed to the output file one
at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, expr, isnotnull, lit, regexp_replace, substring

from ledgerloom import storage
from ledgerloom.functions.columns import quoted
from ledgerloom.operators import POSITION, append_pages
from ledgerloom.sinks import files, styles, xlsx
from ledgerloom.sinks.styles import WorkbookStyle

for _module in (files, styles, xlsx):
    cloudpickle.register_pickle_by_value(_module)

SHEET_ROW_LIMIT = 1_048_576


@dataclass(frozen=True)
class Sheet:
    """Definition of a sheet that appears in every workbook.

    ``rows`` must include ``book``, the file name stem, and ``position``, the 1-based row number in that workbook.
    ``headings`` maps the output columns to their headers. ``code_columns`` are written as left-aligned
    text. If a workbook's rows have a value in ``title_column``, it overrides ``title``.
    """

    title: str
    rows: DataFrame
    headings: Mapping[str, str]
    code_columns: Collection[str] = ()
    title_column: str | None = None


def book_of(file_name: str) -> Column:
    """Extract the workbook name from a file name by removing the extension and any overflow suffix like ``(2)``."""
    return regexp_replace(file_name, r"(?i)( \([0-9]+\))?\.xlsx\z", "")


def _sanitize_sheet_name(title_column: str) -> Column:
    """Build a valid sheet name: at most 31 UTF-16 units, no ``[]:*?/\\`` and no leading or trailing apostrophe."""
    sanitized = regexp_replace(
        title_column, r"[\[\]:*?/\\\p{Cntrl}\x{FFFE}-\x{10FFFF}]", "_"
    )
    return btrim(substring(sanitized, 1, 31), lit("'"))


def _assign_rows_to_files(sheet: Sheet, row_limit: int) -> DataFrame:
    """Return each row's ``file_name``, ``row_no`` within that file and ``title``, followed by the value columns."""
    rows_per_file = row_limit - 1
    suffix_sql = f"if({POSITION} > {rows_per_file}, concat(' (', ({POSITION} - 1) DIV {rows_per_file} + 1, ')'), '')"
    title = (
        _sanitize_sheet_name(sheet.title_column) if sheet.title_column else lit(None)
    )
    return sheet.rows.withColumn("_title", title).selectExpr(
        f"concat(book, {suffix_sql}, '.xlsx') AS file_name",
        f"bigint({POSITION} - 1) % {rows_per_file} + 2 AS row_no",
        "string(_title) AS title",
        *(
            f"{quoted(name)} AS value_{index}"
            for index, name in enumerate(sheet.headings)
        ),
    )


def write_workbooks(
    sheets: Sequence[Sheet],
    folder: str,
    style: WorkbookStyle = WorkbookStyle(),
    row_limit: int = SHEET_ROW_LIMIT,
    books: DataFrame | None = None,
) -> DataFrame:
    """Write one ``BOOK.xlsx`` per ``book`` that has rows or is listed in ``books``, all into a new folder.

    An empty sheet has the single header ``No Data Available``. A sheet that exceeds ``row_limit``
    overflows into ``BOOK (2).xlsx`` and so on. Returns one row per file written, with
    ``folder``, ``file_name``, ``size_bytes`` and ``sheets``.
    """
    spark = sheets[0].rows.sparkSession
    layouts, block_dfs = [], []
    for sheet_no, sheet in enumerate(sheets):
        is_code = [name in sheet.code_columns for name in sheet.headings]
        layouts.append(
            xlsx.SheetLayout(sheet.title, list(sheet.headings.values()), is_code)
        )
        encode_rows = partial(
            xlsx.pack_rows, sheet_no=sheet_no, layout=layouts[-1], style=style
        )
        block_dfs.append(
            _assign_rows_to_files(sheet, row_limit).mapInArrow(
                encode_rows, xlsx.BLOCK_SCHEMA
            )
        )
    if books is not None:
        block_dfs.append(books.selectExpr("book || '.xlsx' AS file_name"))

    storage.create_folder(spark, folder)
    output_uri = storage.qualify_path(spark, folder)
    two_pass_df = append_pages(*block_dfs).withColumn(
        "packed", expr("explode(array(NULL, packed))")
    )
    sort_keys = ["file_name", isnotnull("packed"), "sheet_no", "row_no"]
    write = partial(
        xlsx.bind_workbooks, layouts=layouts, style=style, folder=output_uri
    )
    files_df = (
        two_pass_df.repartition("file_name")
        .sortWithinPartitions(sort_keys)
        .mapInArrow(write, xlsx.FILE_SCHEMA)
    )
    return storage.materialize(files_df, "workbooks").withColumn("folder", lit(folder))


def write_workbook(
    stem: str,
    sheets: Sequence[Sheet],
    folder: str,
    style: WorkbookStyle = WorkbookStyle(),
    row_limit: int = SHEET_ROW_LIMIT,
) -> DataFrame:
    """Write a single workbook, ``STEM.xlsx``, with :func:`write_workbooks`. No ``book`` column is required."""
    book = lit(stem)
    books_df = sheets[0].rows.sparkSession.range(0, 1, 1, 1).select(book.alias("book"))
    book_sheets = [
        replace(sheet, rows=sheet.rows.withColumn("book", book)) for sheet in sheets
    ]
    return write_workbooks(book_sheets, folder, style, row_limit, books_df)
