import csv
import tracemalloc
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerloom.sinks import (
    Sheet,
    WorkbookStyle,
    csv_name,
    write_csv,
    write_csv_files,
    write_workbook,
    write_workbooks,
)
from ledgerloom.sinks.files import Member, write_file_atomic, stream_zip_archive
from ledgerloom.sinks.styles import CellStyle
from ledgerloom.sinks.xlsx import SheetLayout, pack_rows
from tests.support import assert_column_mapping, evaluate_column_function, make_df
from tests.workbooks import read_xml_part, read_workbook, sheet_to_text_rows


def test_workbook_preserves_value_types_and_applies_style(spark, tmp_path):
    schema = "position long, name string, code int, n long, usd decimal(18,2), rate double, day date, at timestamp_ntz"
    rows = [
        (
            1,
            " <R&D> 😀 ",
            42,
            7,
            Decimal("-1.50"),
            0.25,
            date(2024, 5, 7),
            datetime(2024, 5, 7, 12, 0, 1),
        ),
        (2, None, None, None, None, float("inf"), date(1899, 1, 1), None),
    ]
    df = make_df(spark, rows, schema)
    headers = {name: name.title() + "&" for name in df.columns[1:]}
    [file] = write_workbook(
        "Report", [Sheet("Data", df, headers, ["code"])], str(tmp_path)
    ).collect()
    content = (tmp_path / "Report.xlsx").read_bytes()
    assert (file.file_name, file.size_bytes, file.sheets) == (
        "Report.xlsx",
        len(content),
        [("Data", 2)],
    )

    sheet = read_workbook(content)["Data"]
    assert sheet_to_text_rows(sheet)[0] == list(headers.values())
    assert [cell[:2] for cell in sheet[2].values()][:5] == [
        (" <R&D> 😀 ", False),
        ("42", False),
        ("7", True),
        ("-1.50", True),
        ("0.25", True),
    ]
    assert [sheet[2][column].moment for column in (6, 7)] == [
        datetime(2024, 5, 7),
        rows[0][-1],
    ]
    assert sheet_to_text_rows(sheet)[2] == [
        None,
        None,
        None,
        None,
        "inf",
        "1899-01-01",
        None,
    ]

    sheet_xml = read_xml_part(content, "xl/worksheets/sheet1.xml")
    styles_xml = read_xml_part(content, "xl/styles.xml")
    widths = [
        int(column.getAttribute("width"))
        for column in sheet_xml.getElementsByTagName("col")
    ]
    assert widths == [11, 7, 4, 7, 7, 19, 19]
    assert sheet_xml.getElementsByTagName("pane")[0].getAttribute("state") == "frozen"
    header_style = styles_xml.getElementsByTagName("cellXfs")[0].childNodes[
        sheet[1][1].style
    ]
    assert (
        "<b/>"
        in styles_xml.getElementsByTagName("font")[
            int(header_style.getAttribute("fontId"))
        ].toxml()
    )
    assert (
        "BFD2E2"
        in styles_xml.getElementsByTagName("fill")[
            int(header_style.getAttribute("fillId"))
        ].toxml()
    )
    assert sheet[2][2].style == CellStyle.CODE


def test_numeric_text_is_converted_only_when_lossless(spark, tmp_path):
    values = [
        "12.50",
        "-3",
        "0",
        "-1234567890123.45",
        "0.000123456789012345",
        "007",
        "1234567890123456",
        "1e3",
        " 1",
    ]
    df = make_df(spark, enumerate(values, 1), "position long, text string")
    write_workbook(
        "R",
        [Sheet("S", df, {"text": "T"})],
        str(tmp_path),
        WorkbookStyle(numeric_text=True),
    )
    cells = [
        row[1]
        for row in read_workbook((tmp_path / "R.xlsx").read_bytes())["S"].values()
    ]
    assert [cell.text for cell in cells if cell.is_number] == values[:5]


def measure_rows_and_peak_memory(batches):
    tracemalloc.start()
    try:
        return (
            sum(sum(batch["rows"].to_pylist()) for batch in batches),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_encoding_peak_memory_does_not_scale_with_batch_size():
    layout = SheetLayout("S", ["T"], [False])
    peaks = []
    for size in (2_000, 10_000):
        rows = [
            {"file_name": "R.xlsx", "row_no": n + 2, "title": "S", "text": "x" * 1000}
            for n in range(size)
        ]
        row_count, peak = measure_rows_and_peak_memory(
            pack_rows([pa.RecordBatch.from_pylist(rows)], 0, layout, WorkbookStyle())
        )
        assert row_count == size
        peaks.append(peak)
    assert peaks[1] < 1.25 * peaks[0]


def test_long_sheets_split_in_order_and_empty_sheets_get_placeholder(spark, tmp_path):
    rows = [("big", n, "a/b:" + "x" * 40) for n in range(1, 24)] + [("small", 1, None)]
    shuffled_df = make_df(
        spark, rows, "book string, position long, label string"
    ).repartition(5)
    sheets = [
        Sheet("Main", shuffled_df, {"position": "No"}, title_column="label"),
        Sheet("Other", shuffled_df.filter("book = 'small'"), {"position": "No"}),
    ]
    write_workbooks(
        sheets,
        str(tmp_path),
        row_limit=11,
        books=make_df(spark, [("none",)], "book string"),
    )

    def expected_rows(first, last):
        return [["No"], *([str(n)] for n in range(first, last + 1))]

    title = "a_b_" + "x" * 27
    placeholder = [["No Data Available"]]
    workbooks = {
        path.name: read_workbook(path.read_bytes()) for path in tmp_path.iterdir()
    }
    assert {
        name: {title: sheet_to_text_rows(sheet) for title, sheet in workbook.items()}
        for name, workbook in workbooks.items()
    } == {
        "big.xlsx": {title: expected_rows(1, 10), "Other": placeholder},
        "big (2).xlsx": {title: expected_rows(11, 20), "Other": placeholder},
        "big (3).xlsx": {title: expected_rows(21, 23), "Other": placeholder},
        "small.xlsx": {"Main": expected_rows(1, 1), "Other": expected_rows(1, 1)},
        "none.xlsx": {"Main": placeholder, "Other": placeholder},
    }


@pytest.mark.parametrize("size_limit", [zipfile.ZIP64_LIMIT, 1000])
def test_independently_compressed_blocks_form_valid_zip_member(
    tmp_path, monkeypatch, size_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", size_limit)
    blocks = [b"abc" * 2000, b"", b"tail"]
    (tmp_path / "a.zip").write_bytes(
        b"".join(
            stream_zip_archive({"big": Member.of(*blocks), "small": Member.of(b"x")})
        )
    )
    archive = zipfile.ZipFile(tmp_path / "a.zip")
    assert (archive.testzip(), archive.read("big"), archive.read("small")) == (
        None,
        b"".join(blocks),
        b"x",
    )


def test_rejects_path_traversal_in_file_name(tmp_path):
    with pytest.raises(ValueError, match="Not a file name"):
        write_file_atomic(f"file:{tmp_path}", "../escape.csv", [b""])


def test_csv_preserves_spaces_quotes_and_line_breaks(spark, tmp_path):
    fields = [" +A -B ", 'say "hi", twice', "a\nb", "c\rd", "back\\slash", ""]
    column_names = [f"c{n}" for n in range(len(fields))]
    schema = (
        "".join(f"{name} string, " for name in column_names) + "day date, key string"
    )
    df = make_df(spark, [(*fields, date(2024, 5, 7), "x")], schema)
    write_csv(df, str(tmp_path / "spark"), by="key")
    [path] = (tmp_path / "spark" / "key=x").glob("*.csv")
    assert list(csv.reader(path.open(newline=""))) == [
        [*column_names, "day"],
        [*fields, "05/07/2024"],
    ]

    records = [("é 1.csv", n, [str(n), *fields, None]) for n in range(50)] + [
        ("b.csv", 0, ["only", "row"])
    ]
    shuffled_df = make_df(
        spark, records, "file_name string, row_no int, fields array<string>"
    ).repartition(4)
    write_csv_files(shuffled_df, str(tmp_path))
    reader = csv.reader((tmp_path / "é 1.csv").open(newline="", encoding="utf-8"))
    assert list(reader) == [[str(n), *fields, ""] for n in range(50)]
    assert (tmp_path / "b.csv").read_text() == "only,row\n"


def test_csv_names_do_not_collide(spark):
    assert_column_mapping(
        spark,
        csv_name,
        {"a.xlsx": "a.csv", "a.XLSX": "a.XLSX.csv", "a.XLSX.xlsx": "a.XLSX.xlsx.csv"},
    )
    sanitized_names = evaluate_column_function(
        spark, csv_name, ["../a.xlsx", "./a.xlsx", "a" * 300 + ".xlsx"]
    )
    assert len(set(sanitized_names)) == 3 and all(
        "/" not in name and len(name) < 100 for name in sanitized_names
    )
