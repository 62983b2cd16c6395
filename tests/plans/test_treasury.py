"""Tests that treasury deliveries are never lost or duplicated, regardless of file names or reruns."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerloom.plans.feeds.replay import TreasuryStore, treasury_archive
from ledgerloom.plans.feeds.treasury import treasury_feed, treasury_flow_upsert
from ledgerloom.sinks import read_periods, read_table
from tests.inputs import ARRIVAL_TIME, make_drive_file
from tests.support import DataFolder, assert_rows_equal
from tests.workbooks import make_workbook

MONDAY = date(2024, 11, 25)
TUESDAY = date(2024, 11, 26)


def make_flows_workbook(*references):
    """Build a synthetic flows workbook. Some tests intentionally truncate it."""
    return make_workbook(
        ["Reference", "Flow", "Update time"], *([reference] for reference in references)
    )


@pytest.fixture
def landing(tmp_path_factory, small_data):
    """Return a factory for data directories whose landing folder contains only the given workbooks."""

    def make_data_dir(arrival_time: datetime = ARRIVAL_TIME, **contents: bytes) -> str:
        data = DataFolder(tmp_path_factory.mktemp("data"), small_data)
        files = [
            make_drive_file("treasury", f"{name}.xlsx", content, arrival_time)
            for name, content in contents.items()
        ]
        data.add("drive_files", files)
        return data.path

    return make_data_dir


def test_file_name_can_be_reused_and_rerun_preserves_rows_and_counts(
    spark, landing, out_dir
):
    first_dir = landing(flows=make_flows_workbook("A"))
    second_dir = landing(
        datetime(2024, 11, 26), flows=make_flows_workbook("B"), cut=b"PK"
    )
    for data_dir, day, reference in (
        (first_dir, MONDAY, "A"),
        (second_dir, TUESDAY, "B"),
        (second_dir, TUESDAY, "B"),
    ):
        assert_rows_equal(
            treasury_feed(spark, data_dir, run_date=day, out_dir=out_dir).select(
                "reference"
            ),
            [(reference,)],
        )
    assert_rows_equal(
        read_periods(spark, f"{out_dir}/treasury_feed/files").select(
            "csv_name", "files_found", "files_converted"
        ),
        [("flows.csv", 1, 1), ("flows.csv", 2, 1), (None, 2, 1)],
    )
    assert treasury_feed(spark, second_dir, out_dir=out_dir).count() == 0


def test_partially_copied_workbook_is_upserted_once_complete(spark, landing, out_dir):
    for late_content, references, failure_count in (
        (make_flows_workbook("B")[:100], "A", 1),
        (make_flows_workbook("B"), "AB", 0),
    ):
        flows_df = treasury_flow_upsert(
            spark,
            landing(prompt=make_flows_workbook("A"), late=late_content),
            out_dir=out_dir,
        )
        assert sorted(row.reference for row in flows_df.collect()) == list(references)
        assert (
            read_table(
                spark, f"{out_dir}/treasury_flow_upsert/quarantine/files"
            ).count()
            == failure_count
        )
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/treasury_flow_upsert/flows/edition=2").select(
            "reference"
        ),
        [("B",)],
    )


def test_archive_retains_every_delivery(spark, landing, tmp_path, out_dir):
    contents = make_flows_workbook("A"), make_flows_workbook("B", "C")
    first_dir = landing(flows=contents[0])
    second_dir = landing(flows=contents[1], cut=b"PK")
    for data_dir, day in (
        (first_dir, MONDAY),
        (second_dir, TUESDAY),
        (second_dir, TUESDAY),
    ):
        counts_df = treasury_archive(
            spark,
            data_dir,
            archive_dir=f"{tmp_path}/kept",
            run_date=day,
            out_dir=out_dir,
        )
    assert_rows_equal(
        counts_df, [("2024-11-25_06_00_00", 1, 1), ("2024-11-26_06_00_00", 2, 1)]
    )
    assert (
        tuple(map(Path.read_bytes, sorted(tmp_path.glob("kept/*/*.xlsx")))) == contents
    )
    assert_rows_equal(
        TreasuryStore.open(spark, out_dir).rows().select("reference"),
        [("A",), ("B",), ("C",)],
    )
