"""Tests for report job outputs: published reports, quarantined rows, queued messages and archives."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.cli import main
from ledgerloom.operators import LayoutError
from ledgerloom.plans.counterparties import report as counterparties
from ledgerloom.plans.expenses.report import (
    expense_detail_report,
    expense_report_notice,
    expense_summary_report,
)
from ledgerloom.plans.expenses.stores import expense_line_upsert, expense_period_replace
from ledgerloom.plans.ledger.report import ledger_workbook_burst, sales_ledger_report
from ledgerloom.plans.operations import schedule
from ledgerloom.plans.operations.report_pack import styled_workbook_export
from ledgerloom.plans.reconciliation.report import (
    reconciliation_history,
    reconciliation_report,
)
from ledgerloom.sinks import SUPPORT, read_periods
from tests.inputs import make_expense_page, make_ledger_file
from tests.outputs import archived, read_current_workbooks, collect_outbox
from tests.support import assert_rows_equal, read_rows
from tests.workbooks import read_xml_part, read_workbook

NO_DATA = [["No Data Available"]]


def make_expense(er_number, submit_date, amount, line_id=None):
    return {
        "ER Number": er_number,
        "Submit Date": submit_date,
        "Approved Amount (USD)": amount,
        "Line Item Id": line_id,
    }


@pytest.fixture
def dated(data, small_data):
    data.add("fiscal_calendar", read_rows(small_data, "fiscal_calendar"))
    return data


def test_expense_report_overwrites_only_its_own_quarter(spark, data, out_dir):
    lines = [
        make_expense("A", "7/1/2024", "1.005", "7"),
        make_expense("A", "2024-07-01", "1,000"),
    ]
    lines.append(make_expense("B", "8/20/2024", "2"))
    fetched_at = datetime(2024, 9, 1)
    # This page is intentionally malformed.
    truncated_page = make_expense_page(2, 1, fetched_at, []) | {"page_xml": "<rowset"}
    data.add(
        "expense_pages", [make_expense_page(1, 1, fetched_at, lines), truncated_page]
    )
    assert (
        expense_summary_report(spark, data.path, date(2024, 7, 2), out_dir).count() == 0
    )
    assert (
        expense_summary_report(spark, data.path, date(2024, 8, 16), out_dir).count()
        == 1
    )
    assert (
        expense_detail_report(spark, data.path, date(2024, 9, 1), out_dir).count() == 3
    )

    workbooks = read_current_workbooks(spark, f"{out_dir}/expense_report/report")
    assert workbooks.pop("Expenses_2024-04-01 to 2024-06-30.xlsx") == {
        "Detail Report": NO_DATA,
        "Summary Report": NO_DATA,
    }
    latest = workbooks.pop("Expenses_2024-07-01 to 2024-08-31.xlsx")
    assert not workbooks
    assert [(row[0], row[-1]) for row in latest["Summary Report"][1:]] == [
        ("A", "1.01"),
        ("B", "2.00"),
    ]
    assert (
        len(latest["Detail Report"]) == 4
        and "Line Item Id" not in latest["Detail Report"][0]
    )

    quarantine_dir = f"{out_dir}/expense_report/quarantine"
    assert {
        row.pull_id for row in read_periods(spark, f"{quarantine_dir}/pages").collect()
    } == {2}
    assert {
        row.approved_amount_usd
        for row in read_periods(spark, f"{quarantine_dir}/amounts").collect()
    } == {"1,000"}
    assert [message.subject for message in collect_outbox(spark, out_dir)] == [
        "Expenses Generated Successfully"
    ] * 3


def test_failure_alerts_support_and_reraises(spark, tmp_path, out_dir):
    pq.write_table(pa.table({"pull_id": [1]}), tmp_path / "expense_pages.parquet")
    with pytest.raises(LayoutError):
        expense_summary_report(spark, str(tmp_path), out_dir=out_dir)
    [message] = collect_outbox(spark, out_dir)
    assert message.to_addr == SUPPORT and "lacks the columns page_no" in message.body


def test_notice_uses_previous_quarter_across_year_boundary(spark, data, out_dir):
    for _ in range(2):
        [notice] = expense_report_notice(
            spark, data.path, date(2021, 1, 2), out_dir
        ).collect()
    assert (notice.file_name, notice.found) == (
        "Expenses_2020-10-01 to 2020-12-31.xlsx",
        False,
    )
    assert len(collect_outbox(spark, out_dir)) == 1


def test_empty_run_clears_its_quarter_in_store(spark, data, out_dir):
    lines = [make_expense("A", "5/1/2024", "1"), make_expense(None, "7/1/2024", "x")]
    data.add("expense_pages", [make_expense_page(1, 1, datetime(2024, 7, 16), lines)])
    store_df = expense_period_replace(spark, data.path, [date(2024, 8, 1)], out_dir)
    assert_rows_equal(store_df, [(date(2024, 7, 1), date(2024, 7, 31), "-", 1, None)])
    assert (
        expense_period_replace(spark, data.path, [date(2024, 7, 16)], out_dir).count()
        == 0
    )


def test_line_upsert_resumes_and_includes_new_pages_for_merged_quarter(
    spark, data, out_dir
):
    def add_page_and_upsert(pull_id, fetched_at, amount):
        lines = [make_expense("A", None, amount, "7"), make_expense("B", None, "1")]
        data.add("expense_pages", [make_expense_page(pull_id, 1, fetched_at, lines)])
        current_df = expense_line_upsert(spark, data.path, out_dir)
        return current_df.select("approved_usd", "first_fetched_at", "last_fetched_at")

    january, may, june = (datetime(2024, month, 1) for month in (1, 5, 6))
    assert_rows_equal(add_page_and_upsert(1, may, "5"), [(5, may, may)])
    assert_rows_equal(add_page_and_upsert(2, january, "1"), [(5, january, may)])
    assert_rows_equal(add_page_and_upsert(3, june, "6"), [(6, january, june)])
    assert len(list(Path(out_dir, "expense_line_upsert/lines").glob("edition=*"))) == 3
    quarantined_df = spark.read.parquet(
        f"{out_dir}/expense_line_upsert/quarantine/lines"
    )
    assert_rows_equal(quarantined_df.select("er_number"), [("B",)] * 3)


def test_writes_nothing_when_no_report_is_due(spark, small_data, out_dir):
    for report, column_count in (
        (reconciliation_report, 25),
        (sales_ledger_report, 54),
    ):
        df = report(spark, small_data, date(2024, 11, 27), out_dir)
        assert (df.count(), len(df.columns)) == (0, column_count)
    assert not Path(out_dir).exists()


def test_reconciliation_report_is_delivered_after_export_arrives(spark, dated, out_dir):
    assert reconciliation_report(spark, dated.path, out_dir=out_dir).count() == 0
    [alert] = collect_outbox(spark, out_dir)
    assert alert.to_addr == SUPPORT and "No Data Available for 202411" in alert.body

    rows = [{"reconciliation_id": n} for n in ("1", "2", "2", "x")] + [
        {"end_date": "2/30/2024"}
    ]
    dated.add(
        "recon_export",
        rows,
        period_name="202411",
        measure_name="Balance Amount",
        measure_value="1,000",
    )
    for _ in range(2):
        assert reconciliation_report(spark, dated.path, out_dir=out_dir).count() == 1
    assert_rows_equal(
        read_periods(spark, f"{out_dir}/reconciliation_report/quarantine/lines").select(
            "problem"
        ),
        [
            ("repeated Balance Amount",),
            ("unreadable Reconciliation ID",),
            ("unreadable End Date",),
        ],
    )
    workbooks = read_current_workbooks(spark, f"{out_dir}/reconciliation_report/report")
    assert len(workbooks["Reconciliations_202411.xlsx"]["202411"]) == 2
    _, delivery = collect_outbox(spark, out_dir)
    assert Path(*delivery.attachments).is_file()
    assert archived(spark, out_dir) == [
        "Reconciliations_202411_2024-11-26_06_00_00.xlsx"
    ]


def test_history_backfill_is_idempotent(spark, small_data, out_dir):
    first_result = reconciliation_history(spark, small_data, out_dir).collect()
    assert_rows_equal(reconciliation_history(spark, small_data, out_dir), first_result)


def test_ledger_line_is_matched_across_files(spark, dated, out_dir):
    functional_row = {
        "je_number": "1",
        "measure_name": "Functional Amount",
        "measure_value": "2",
    }
    dated.add(
        "ledger_export",
        make_ledger_file(
            "a", [{"je_number": "1", "measure_value": "3"}, {"je_number": "2"}]
        ),
    )
    dated.add(
        "ledger_export", make_ledger_file("b", [functional_row, {"je_number": "2"}])
    )
    assert sales_ledger_report(spark, dated.path, out_dir=out_dir).first()[-3:] == (
        None,
        2,
        3,
    )
    [sheet] = read_current_workbooks(spark, f"{out_dir}/sales_ledger_report/report")[
        "Sales_Ledger_20241129.xlsx"
    ].values()
    assert [row[-1] for row in sheet] == ["Reporting USD Amount", "3.00"]
    assert (
        read_periods(spark, f"{out_dir}/sales_ledger_report/quarantine/lines")
        .first()
        .je_number
        == "2"
    )


def test_splitting_workbooks_at_row_limit_preserves_result(spark, small_data, out_dir):
    split_df = ledger_workbook_burst(spark, small_data, out_dir=out_dir, row_limit=3)
    assert_rows_equal(split_df, ledger_workbook_burst(spark, small_data))
    workbooks = read_current_workbooks(
        spark, f"{out_dir}/ledger_workbook_burst/workbooks"
    )
    assert any(name.endswith(" (2).xlsx") for name in workbooks)
    assert (
        max(
            len(sheet) for workbook in workbooks.values() for sheet in workbook.values()
        )
        == 3
    )


def test_counterparty_extracts_share_one_workbook(spark, data, out_dir):
    data.add(
        "counterparties",
        [{"company_name": name} for name in ("b", None, "B", "B")],
        extract_name="company",
    )
    data.add("counterparties", [{"created_on": "2/30/2024"}], extract_name="contract")
    ranked_df = counterparties.new_company_report(spark, data.path, out_dir=out_dir)
    assert_rows_equal(
        ranked_df.select("sort_rank", "company_name"),
        [(1, "B"), (1, "B"), (3, "b"), (4, None)],
    )
    counterparties.new_party_report(spark, data.path, out_dir=out_dir)
    counterparties.new_contract_report(spark, data.path, out_dir=out_dir)

    workbook = read_current_workbooks(
        spark, f"{out_dir}/counterparty_report/workbooks"
    )["New_Companies_20241129.xlsx"]
    assert [row[0] for row in workbook.pop("New Company Data")] == [
        "Company Name",
        "B",
        "B",
        "b",
    ]
    assert workbook == {"Additional Data": NO_DATA, "Additional Party Data": NO_DATA}
    assert (
        read_periods(
            spark, f"{out_dir}/counterparty_report/quarantine/contract"
        ).count()
        == 1
    )


def test_report_pack_listing_matches_written_files(spark, small_data, out_dir):
    listing_df = styled_workbook_export(spark, small_data, out_dir=out_dir)
    assert listing_df.select("report").distinct().count() == 5
    written_sheets = []
    for path in Path(out_dir).glob("*/*/edition=*/**/*.xlsx"):
        content = path.read_bytes()
        font = (
            read_xml_part(content, "xl/styles.xml")
            .getElementsByTagName("name")[0]
            .getAttribute("val")
        )
        frozen = bool(
            read_xml_part(content, "xl/worksheets/sheet1.xml").getElementsByTagName(
                "pane"
            )
        )
        written_sheets += [
            (path.name, title, len(rows) - 1, font, frozen)
            for title, rows in read_workbook(content).items()
        ]
    assert_rows_equal(
        listing_df.select(
            "file_name", "sheet_name", "data_rows", "font", "frozen_heading"
        ),
        written_sheets,
    )


def test_resumed_backfill_skips_completed_runs(spark, small_data, out_dir, monkeypatch):
    attempted_days = []

    def flaky_report(spark, data_dir, run_date, out_dir, settings):
        attempted_days.append(run_date.day)
        if attempted_days == [1, 1, 16]:
            raise OSError("the drive is unavailable")

    monkeypatch.setattr(
        schedule, "REPORTS", dict.fromkeys(schedule.REPORTS, flaky_report)
    )
    november_args = (spark, small_data, date(2024, 11, 1), date(2024, 11, 30), out_dir)
    with pytest.raises(RuntimeError, match="expenses on 2024-11-16"):
        schedule.daily_report_schedule(*november_args, execute=True)
    assert attempted_days == [1, 1, 16, 26, 29]
    schedule.daily_report_schedule(*november_args, execute=True)
    assert attempted_days[5:] == [16]
    assert (
        schedule.daily_report_schedule(
            spark, small_data, date(2024, 12, 1), out_dir=out_dir
        ).count()
        == 1
    )
    status_df = (
        schedule.get_run_table(spark, out_dir).read().select("status", "attempts")
    )
    assert_rows_equal(status_df, [("done", 1)] * 4 + [("done", 2), ("pending", 0)])


def test_cli_executes_scheduled_runs_for_one_day(spark, small_data, out_dir, capsys):
    options = [
        "--data-dir",
        small_data,
        "--out-dir",
        out_dir,
        "--result",
        f"{out_dir}/due",
    ]
    main(["daily_report_schedule", "--first-day", "2024-11-26", "--execute", *options])
    assert "202411" in capsys.readouterr().out
    assert spark.read.parquet(f"{out_dir}/due").count() == 1
    assert list(
        read_current_workbooks(spark, f"{out_dir}/reconciliation_report/report")
    ) == ["Reconciliations_202411.xlsx"]


def test_cli_requires_run_date(small_data, capsys):
    with pytest.raises(SystemExit):
        main(["sales_ledger_report", "--data-dir", small_data])
    assert "required: --run-date" in capsys.readouterr().err
