"""Tests that final streaming results are unaffected by arrival order, batching and crashes."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.jobs import JOBS
from ledgerloom.plain_sql import plain_sql
from ledgerloom.plans.feeds.treasury import treasury_feed
from ledgerloom.sinks import UpsertTable
from ledgerloom.streaming.arrivals import customs_archive_stream, treasury_feed_stream
from tests.inputs import make_drive_file, make_expense_page
from tests.outputs import archived
from tests.support import assert_rows_equal, connect_duckdb, read_rows, settings

SOURCES = {
    "expense_summary_stream": "expense_pages",
    "reconciliation_pivot_stream": "recon_export",
    "timecard_hours_stream": "timecard_export",
    "new_counterparty_stream": "counterparties",
    "customs_archive_stream": "drive_files",
    "bundle_completion_stream": "drive_files",
}

# Append-only side outputs by job: (table, key columns, reference query, filter for the expected keys).
SIDE_TABLES = {
    "expense_summary_stream": (
        "quarantine/pages",
        "pull_id, page_no",
        "distinct_pages",
        "NOT readable",
    ),
    "customs_archive_stream": (
        "released",
        "csv_name",
        "customs_archive_stream",
        "archived_at IS NOT NULL",
    ),
    "bundle_completion_stream": (
        "queued",
        "entry_id",
        "bundle_completion_stream",
        "ready_at IS NOT NULL",
    ),
}


def split_into_batches(data_dir, table):
    rows = read_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize("job", SOURCES)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, data_root, data, out_dir, monkeypatch, job
):
    sample_dir = str(data_root / "sf0.01")
    for static_table in ("burst_lists", "dashboards"):
        data.add(static_table, read_rows(sample_dir, static_table))
    first_batch, second_batch, third_batch = split_into_batches(
        sample_dir, SOURCES[job]
    )
    data.add(SOURCES[job], first_batch)
    JOBS[job](spark, data.path, out_dir=out_dir)

    original_upsert = UpsertTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped before the progress was saved")

    data.add(SOURCES[job], second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        JOBS[job](spark, data.path, out_dir=out_dir)

    duplicates = first_batch if SOURCES[job] == "expense_pages" else []
    data.add(SOURCES[job], third_batch + duplicates)
    assert_rows_equal(
        JOBS[job](spark, data.path, out_dir=out_dir),
        connect_duckdb(sample_dir).execute(plain_sql(job)).fetchall(),
    )
    if job in SIDE_TABLES:
        table, key_columns, query_name, condition = SIDE_TABLES[job]
        expected = (
            connect_duckdb(sample_dir)
            .execute(
                f"SELECT {key_columns} FROM ({plain_sql(query_name)}) WHERE {condition}"
            )
            .fetchall()
        )
        assert_rows_equal(
            spark.read.parquet(f"{out_dir}/{job}/{table}").select(
                key_columns.split(", ")
            ),
            expected,
        )


def test_duplicate_pages_are_counted_once(spark, data):
    fetched_at = datetime(2024, 8, 2)
    page = make_expense_page(
        1, 1, fetched_at, [{"Submit Date": "8/1/2024", "Approved Amount (USD)": "5"}]
    )
    data.add("expense_pages", [page] * 100 + [page | {"page_no": 2}])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals_df = JOBS["expense_summary_stream"](spark, data.path)
    assert_rows_equal(totals_df, [(date(2024, 7, 1), "-", "-", 2, 10, fetched_at)])


def test_manifest_can_arrive_before_its_file(spark, data, out_dir):
    january, march, may = (datetime(2024, month, 1) for month in (1, 3, 5))
    for drive_file, expected in [
        (make_drive_file("manifest", "late", b"a.csv", may), []),
        (
            make_drive_file("customs", "a.csv", None, march),
            [("a.csv", march, "late", may)],
        ),
        (
            make_drive_file("manifest", "early", b"a.csv", january),
            [("a.csv", march, "early", march)],
        ),
    ]:
        data.add("drive_files", [drive_file])
        assert_rows_equal(customs_archive_stream(spark, data.path, out_dir), expected)
    assert spark.read.parquet(f"{out_dir}/customs_archive_stream/released").count() == 1


def test_treasury_workbooks_are_converted_once_on_arrival(
    spark, small_data, tmp_path, out_dir
):
    landing_dir = tmp_path / "treasury"
    landing_dir.mkdir()
    for batch in (*split_into_batches(small_data, "drive_files"), []):
        for file in batch:
            if file["folder"] == "treasury":
                (landing_dir / file["file_name"]).write_bytes(file["file_bytes"] or b"")
        files_before_run = set(Path(out_dir).rglob("*.parquet"))
        result_df = treasury_feed_stream(spark, str(tmp_path), out_dir=out_dir)
    assert set(Path(out_dir).rglob("*.parquet")) == files_before_run
    assert_rows_equal(result_df, treasury_feed(spark, small_data))
    assert (
        len(archived(spark, out_dir))
        == result_df.select("file_name").distinct().count()
    )
