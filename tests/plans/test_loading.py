"""Round-trip tests that write tables in their source file formats and load them back."""

import csv
import re
from collections import defaultdict
from itertools import groupby

import pytest

from ledgerloom.plans.operations import export_loads, loading
from ledgerloom.plans.timecards.cards import EXPORT_FIELDS, export_csv_ingest
from ledgerloom.sinks import read_periods
from tests.outputs import collect_outbox
from tests.support import assert_rows_equal, read_rows
from tests.workbooks import make_workbook

EXPORTS = {
    "ledger_export": (export_loads.LEDGER_FIELDS, export_loads.ledger_export_load),
    "recon_export": (
        export_loads.RECONCILIATION_FIELDS,
        export_loads.reconciliation_export_load,
    ),
    "timecard_export": (EXPORT_FIELDS, export_loads.timecard_export_load),
}


@pytest.mark.parametrize("table", EXPORTS)
def test_export_tables_round_trip_through_csv_files(spark, small_data, tmp_path, table):
    fields, load_export = EXPORTS[table]
    columns = sorted(fields, key=fields.get)
    rows = [
        row
        for row in read_rows(small_data, table)
        if row.pop("fiscal_year", 2024) == 2024
    ]
    (tmp_path / "inbox").mkdir()
    for file_name, records in groupby(
        rows, key=lambda row: row.get("source_file", "all.csv")
    ):
        with (tmp_path / "inbox" / file_name).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [record[column] for column in columns] for record in (fields, *records)
            )
    expected = [
        [None if value == "" else value for value in row.values()] for row in rows
    ]
    assert_rows_equal(
        load_export(spark, str(tmp_path), "inbox").select(*rows[0]), expected
    )


def parse_csv_record(record: bytes) -> list[str | None] | None:
    field_pattern = r'"(?:[^"]|"")*+"|[^",]*+'
    text = record.decode("utf-8", "replace")
    if text.encode() != record or not re.fullmatch(
        f"(?:{field_pattern})(?:,(?:{field_pattern}))*+", text
    ):
        return None
    raw_fields = re.findall(f"({field_pattern}),", text + ",")
    return [
        (field[1:-1].replace('""', '"') if field.startswith('"') else field) or None
        for field in raw_fields
    ]


def read_accepted_files(data_dir, folder, fields):
    """Parse files line by line and return the record count and valid rows of each file with the expected headers."""
    contents, files = defaultdict(bytes), {}
    for block in sorted(
        read_rows(data_dir, "export_blocks"), key=lambda block: block["block_no"]
    ):
        if block["folder"] == folder:
            contents[block["file_name"]] += block["block_bytes"]
    for file_name, content in sorted(contents.items()):
        records = [b""]
        for line in re.findall(b"[^\n]*\n?", content.removeprefix(b"\xef\xbb\xbf")):
            records[-1] += line
            if line.endswith(b"\n") and records[-1].count(b'"') % 2 == 0:
                records[-1:] = records[-1][:-1].removesuffix(b"\r"), b""
        headers, *rows = [
            parse_csv_record(record) or [] for record in records if record
        ] or [[]]
        if sorted(map(str, headers)) == sorted(fields.values()):
            column_indices = [headers.index(header) for header in fields.values()]
            valid_rows = {
                n: [row[i] for i in column_indices]
                for n, row in enumerate(rows, 1)
                if len(row) == len(fields)
            }
            files[file_name] = len(rows), valid_rows
    return files


def test_ledger_export_load_matches_reference_parser(spark, data_dir, out_dir):
    expected = []
    for file_name, (record_count, rows) in read_accepted_files(
        data_dir, "journal", export_loads.LEDGER_FIELDS
    ).items():
        year_match = re.search("fy([0-9]{4})", file_name)
        expected += [
            (
                file_name,
                n,
                year_match and int(year_match[1]),
                *row,
                n > record_count - 3,
            )
            for n, row in rows.items()
        ]
    assert_rows_equal(
        export_loads.ledger_export_load(spark, data_dir, out_dir=out_dir), expected
    )
    quarantined_df = read_periods(
        spark, f"{out_dir}/ledger_export_load/quarantine/records"
    )
    assert {"no data", "wrong headings", "ragged record"} <= {
        row.problem for row in quarantined_df.collect()
    }


def test_reconciliation_export_load_matches_reference_parser(spark, data_dir):
    files = read_accepted_files(
        data_dir, "reconciliation", export_loads.RECONCILIATION_FIELDS
    )
    latest_file_by_export = {name.rsplit("_", 1)[0]: name for name in files}
    expected = [
        (export, name, n, *row)
        for export, name in latest_file_by_export.items()
        for n, row in files[name][1].items()
    ]
    assert_rows_equal(
        export_loads.reconciliation_export_load(spark, data_dir), expected
    )


def test_timecard_export_load_matches_csv_ingest(spark, data_dir):
    loaded_rows = (
        export_loads.timecard_export_load(spark, data_dir)
        .drop("employee_num")
        .collect()
    )
    assert loaded_rows
    assert_rows_equal(
        loaded_rows,
        export_csv_ingest(spark, data_dir).drop("is_trailer", "employee_num"),
    )


def test_latest_valid_export_version_is_used_regardless_of_arrival_order(
    spark, data, out_dir
):
    def ingest_files(**contents_by_name):
        files = [
            {"file_name": name, "block_bytes": text.encode()}
            for name, text in contents_by_name.items()
        ]
        data.add("export_blocks", files, folder="reconciliation", block_no=0)
        loaded_df = export_loads.reconciliation_export_load(
            spark, data.path, out_dir=out_dir
        )
        return loaded_df.select(
            "export_name", "source_file", "row_ord", "reconciliation_id"
        )

    def make_export_csv(*ids):
        return ",".join(export_loads.RECONCILIATION_FIELDS.values()) + "".join(
            f"\n{n}" + "," * 23 for n in ids
        )

    corrected_rows = [("a", "a_2", 1, "7"), ("a", "a_2", 2, "7")]
    assert_rows_equal(
        ingest_files(a_2=make_export_csv(7, 7), b_1=make_export_csv(1)),
        [*corrected_rows, ("b", "b_1", 1, "1")],
    )
    assert_rows_equal(
        ingest_files(
            a_1=make_export_csv(5), a_3="", a_4="<html>", b_2=make_export_csv()
        ),
        corrected_rows,
    )
    assert_rows_equal(ingest_files(), corrected_rows)
    assert [message.body for message in collect_outbox(spark, out_dir)] == [
        "no data",
        "wrong headings",
    ]


def test_control_workbook_load_preserves_row_order_and_raises_on_missing_column(
    spark, tmp_path
):
    workbook = make_workbook(
        ["To", "Name", "Dashboard"], ["z@x.example", "Zed", "Top"], [], ["a@x.example"]
    )
    (tmp_path / "timecard.xlsx").write_bytes(workbook)
    assert_rows_equal(
        loading.burst_lists_load(spark, str(tmp_path)).select(
            "entry_id", "list_name", "entry_name", "to_addr"
        ),
        [(1, "timecard", "Zed", "z@x.example"), (2, "timecard", None, "a@x.example")],
    )
    assert_rows_equal(
        loading.dashboards_load(spark, str(tmp_path)),
        [(1, "timecard", "Top"), (2, "timecard", None)],
    )
    (tmp_path / "access.xlsx").write_bytes(make_workbook(["Group"]))
    with pytest.raises(ValueError, match="access.xlsx: No column Name"):
        loading.burst_lists_load(spark, str(tmp_path))
