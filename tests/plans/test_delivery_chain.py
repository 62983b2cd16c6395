"""End-to-end tests from report generation to email notification. All people and addresses are fictional."""

from datetime import date
from pathlib import Path

from ledgerloom.cli import build_parser
from ledgerloom.plain_sql import plain_sql
from ledgerloom.plans.counterparties.report import (
    counterparty_report_notice,
    counterparty_workbook,
)
from ledgerloom.plans.expenses.report import (
    expense_report_notice,
    expense_summary_report,
)
from ledgerloom.plans.operations.delivery_run import report_delivery_run
from ledgerloom.plans.reconciliation.report import reconciliation_report
from ledgerloom.plans.timecards.burst import timecard_burst
from ledgerloom.plans.timecards.mail import timecard_mail_burst
from ledgerloom.settings import Settings
from tests.inputs import (
    ARRIVAL_TIME,
    make_drive_file,
    make_expense_page,
    make_export_file,
    make_list_entries,
    make_timecard_file,
)
from tests.outputs import collect_outbox
from tests.support import assert_rows_equal, connect_duckdb, read_rows
from tests.workbooks import read_workbook

CUSTOM_SETTINGS = Settings(
    "help@ours.example", "trips@ours.example", reports_link="https://ours.example/r"
)


def add_leaders(data, *names):
    data.add(
        "burst_lists",
        make_list_entries("timecard", *names),
        to_addr="leader@mail.example",
    )
    data.add(
        "subleader_export",
        make_export_file("teams", [{"leader": name} for name in names], []),
    )
    data.add(
        "timecard_export",
        make_timecard_file("cards", [{"leader_l2": name} for name in names]),
    )
    data.add("drive_files", [make_drive_file("timecard_out", "Lee.pdf")])


def test_expense_notice_finds_only_latest_report_of_quarter(spark, data, out_dir):
    earlier = date(2024, 10, 16)
    later = date(2024, 11, 2)
    for run_date in (earlier, later):
        expense_summary_report(spark, data.path, run_date, out_dir, CUSTOM_SETTINGS)
    latest, superseded = (
        expense_report_notice(
            spark, data.path, run_date, out_dir, CUSTOM_SETTINGS
        ).first()
        for run_date in (later, earlier)
    )
    assert (latest.found, latest.to_addr, latest.body.split()[-1]) == (
        True,
        CUSTOM_SETTINGS.expenses_addr,
        CUSTOM_SETTINGS.reports_link,
    )
    assert (superseded.found, superseded.to_addr) == (
        False,
        CUSTOM_SETTINGS.support_addr,
    )
    assert Path(out_dir, "reports", latest.file_name).is_file()


def test_counterparty_workbook_combines_extracts_and_is_found_by_notice(
    spark, data, out_dir
):
    rows = [
        {"extract_name": name} for name in ("company", "company", "contract", "unknown")
    ]
    data.add(
        "counterparties",
        [*rows, {"extract_name": "contract", "created_on": "2/30/2024"}],
        company_name="Acme",
    )
    sheets = [
        ("New Company Data", 2),
        ("Additional Data", 1),
        ("Additional Party Data", 0),
    ]
    expected = [("New_Companies_20241129.xlsx", *sheet) for sheet in sheets]
    assert_rows_equal(
        counterparty_workbook(spark, data.path, out_dir=out_dir), expected
    )
    assert (
        counterparty_report_notice(spark, data.path, date(2024, 11, 29), out_dir)
        .first()
        .found
    )


def test_weekly_email_finds_burst_output_and_support_is_notified_of_renamed_file(
    spark, data, out_dir
):
    add_leaders(data, "Lee", "Long" * 70)
    timecard_burst(spark, data.path, out_dir=out_dir)
    [rename_notice] = collect_outbox(spark, out_dir)
    assert Path(
        out_dir, "timecard_out", rename_notice.body.split()[-1] + ".xlsx"
    ).is_file()
    outcomes_df = timecard_mail_burst(spark, data.path, out_dir=out_dir).select(
        "entry_id", "outcome"
    )
    assert_rows_equal(outcomes_df, [(1, "ready"), (2, "missing")])


def test_email_and_archive_reference_current_workbook_after_corrected_rerun(
    spark, data, small_data, out_dir
):
    data.add("fiscal_calendar", read_rows(small_data, "fiscal_calendar"))
    for reconciliation_id in "12":
        data.add(
            "recon_export",
            [{"reconciliation_id": reconciliation_id}],
            period_name="202411",
            measure_name="Rejects",
        )
        reconciliation_report(spark, data.path, out_dir=out_dir)
    [message], [archive_entry] = (
        collect_outbox(spark, out_dir),
        spark.read.parquet(f"{out_dir}/archive").collect(),
    )
    assert message.attachments == [f"{archive_entry.folder}/{archive_entry.file_name}"]
    assert len(read_workbook(Path(*message.attachments).read_bytes())["202411"]) == 3


def test_failed_report_notifies_support_and_rerun_queues_no_duplicates(
    spark, data, out_dir
):
    add_leaders(data, "Lee")
    data.add(
        "expense_pages",
        [
            make_expense_page(
                1,
                1,
                ARRIVAL_TIME,
                [{"ER Number": "A", "Submit Date": "2024-10-05"}] * 2,
            )
        ],
    )
    Path(data.path, "counterparties.parquet", "part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    outbox_snapshots = []
    for _ in range(2):
        outcomes_df = report_delivery_run(
            spark, data.path, out_dir=out_dir, settings=CUSTOM_SETTINGS
        )
        outbox_snapshots.append(
            [
                message
                for message in collect_outbox(spark, out_dir)
                if "Error Occurred" not in (message.body or "")
            ]
        )
    assert outbox_snapshots[0] == outbox_snapshots[1]
    assert_rows_equal(
        outcomes_df.select("report", "outcome", "to_addr", "data_rows"),
        [
            ("expenses", "ready", CUSTOM_SETTINGS.expenses_addr, 3),
            ("new_companies", "missing", CUSTOM_SETTINGS.support_addr, None),
            ("timecard", "ready", "leader@mail.example", 1),
        ],
    )


def test_delivery_run_row_counts_match_reference_sql(spark, small_data):
    def fetch_reference_rows(job):
        return connect_duckdb(small_data).sql(plain_sql(job)).fetchall()

    ready_reports = (
        report_delivery_run(spark, small_data).filter("outcome = 'ready'").collect()
    )
    row_counts = {
        row.file_name: row.data_rows
        for row in ready_reports
        if row.report != "expenses"
    }
    sheets = [
        fetch_reference_rows(f"new_{name}_report")
        for name in ("company", "contract", "party")
    ]
    assert row_counts.pop("New_Companies_20241129.xlsx") == sum(map(len, sheets))
    timecard_file_names = [row[0] for row in fetch_reference_rows("timecard_burst")]
    assert row_counts and row_counts == {
        name: timecard_file_names.count(name) for name in row_counts
    }


def test_cli_reads_settings_from_file(tmp_path):
    (tmp_path / "ours.toml").write_text('support_addr = "help@ours.example"')
    argv = [
        "expense_report_notice",
        "--data-dir",
        "data",
        "--settings",
        str(tmp_path / "ours.toml"),
    ]
    assert build_parser().parse_args(argv).settings == Settings(
        support_addr="help@ours.example"
    )
