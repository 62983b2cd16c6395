"""Test the audit queries on synthetic data, covering both rows that must be flagged and rows that must not."""

from datetime import date

from ledgerloom.plans.expenses.intake import expense_layout_drift
from ledgerloom.plans.expenses.lines import REPORT_FIELDS
from ledgerloom.plans.feeds.customs import customs_file_status
from ledgerloom.plans.ledger.checks import ledger_late_postings
from ledgerloom.plans.operations.checks import burst_list_audit
from ledgerloom.plans.reconciliation.review import reconciliation_control_exceptions
from ledgerloom.plans.timecards.labor import timecard_exceptions
from tests.inputs import (
    ARRIVAL_TIME,
    make_drive_file,
    make_expense_page,
    make_ledger_file,
    make_timecard_file,
)
from tests.support import assert_rows_equal, read_rows


def test_only_manual_reconciliations_require_independent_reviewer(spark, data):
    overrides_by_id = {
        "sound": {},
        "automatic": {"reviewer": None, "auto_reconciled": "Yes"},
        "still open": {"reviewer": "Ann", "status": "With Reviewer"},
        "own": {"reviewer": "Ann"},
        "alone": {"reviewer": None},
        "undated": {"actual_end_date": "soon"},
        "late": {"actual_end_date": "5/8/2024 0:00:01"},
    }
    defaults = {
        "preparer": "Ann",
        "reviewer": "Bob",
        "status": "Closed",
        "timeliness": "On Time",
        "end_date": "5/7/2024",
    }
    rows = [
        {"reconciliation_id": recon_id, **overrides}
        for recon_id, overrides in overrides_by_id.items()
    ]
    data.add("recon_export", rows * 2, actual_end_date="5/7/2024 23:59:59", **defaults)
    assert_rows_equal(
        reconciliation_control_exceptions(spark, data.path).select(
            "reconciliation_id", "problem"
        ),
        [
            ("own", "signed off by its preparer"),
            ("alone", "nobody to sign off"),
            ("undated", "closed without a date"),
            ("late", "late but shown on time"),
        ],
    )


def test_customs_workbook_counts_as_converted_with_either_csv_naming_convention(
    spark, data
):
    file_names = "a.xlsx b.XLSX b.csv c.XLSX c.XLSX.csv d.xlsx d.csv e.xlsx E.csv ~$a.xlsx".split()
    data.add("drive_files", [make_drive_file("customs", name) for name in file_names])
    data.add("drive_files", [make_drive_file("manifest", "load", b"d.csv\na.csv")])
    expected = [
        ("a.xlsx", "a.csv", "landed"),
        ("b.XLSX", "b.csv", "converted"),
        ("c.XLSX", "c.XLSX.csv", "converted"),
    ]
    expected += [("d.xlsx", "d.csv", "loaded"), ("e.xlsx", "e.csv", "landed")]
    assert_rows_equal(
        customs_file_status(spark, data.path, date(2024, 6, 5)),
        [(*row, 3) for row in expected],
    )


def test_burst_list_entry_requires_a_valid_address(spark, data):
    addresses = ["a@x.example; b@x.example;", None, "", " ", ";", "a@x"]
    entries = [
        {"entry_id": n, "entry_name": f"N{n}", "to_addr": address}
        for n, address in enumerate(addresses)
    ]
    entries += [{"entry_id": 6, "entry_name": "N0"}, {"entry_id": 7}]
    entries += [
        {"entry_id": n, "list_name": "access", "entry_name": f"g{n}", "to_addr": None}
        for n in (8, 9)
    ]
    data.add("burst_lists", entries, list_name="timecard", to_addr="a@x.example")
    data.add("group_members", [{"group_name": "g8"}])
    expected = [(n, "no recipient") for n in (1, 2, 3, 4)]
    expected += [
        (5, "malformed address"),
        (6, "repeated name"),
        (7, "no name"),
        (9, "unknown group"),
    ]
    assert_rows_equal(
        burst_list_audit(spark, data.path).select("entry_id", "problem"), expected
    )


def test_posting_is_late_only_after_report_date(spark, data, small_data):
    # Fiscal month 202401 ends on 28 January, so its report is sent on Friday 2 February.
    data.add("fiscal_calendar", read_rows(small_data, "fiscal_calendar"))
    amounts_by_date = {
        "1/20/2024": "1",
        "2/2/2024": "2",
        "2/3/2024": "4",
        "2/12/2024": "8",
        "never": "16",
    }
    lines = [
        {"posted_date": posted_date, "measure_value": amount}
        for posted_date, amount in amounts_by_date.items()
    ]
    data.add(
        "ledger_export",
        make_ledger_file("a", [*lines, {"period_name": "209901"}]),
        period_name="202401",
    )
    assert_rows_equal(
        ledger_late_postings(spark, data.path),
        [("202401", date(2024, 2, 2), "-", 5, 2, 12, 10)],
    )


def test_timecards_are_validated_per_day(spark, data):
    hours_by_employee = {
        1: ["6", "6"],
        2: ["6", "6.01"],
        3: ["8", "-8"],
        4: ["1", "-2"],
        5: ["8", "n/a"],
        None: ["99"],
    }
    timecards = [
        {"employee_num": employee_num, "measure_value": value}
        for employee_num, values in hours_by_employee.items()
        for value in values
    ]
    timecards.append(
        {"employee_num": 1, "measure_value": "20", "time_card_dt": "2/30/2024"}
    )
    data.add(
        "timecard_export",
        make_timecard_file("cards", timecards),
        time_card_dt="5/7/2024",
    )
    expected = [
        (1, "unreadable day"),
        (2, "overlong day"),
        (4, "negative day"),
        (5, "unreadable hours"),
    ]
    exceptions_df = timecard_exceptions(spark, data.path).select(
        "employee_num", "problem"
    )
    assert_rows_equal(exceptions_df, [*expected, (None, "no employee")])


def test_layout_drift_reports_unparseable_schemas_as_unreadable(spark, data):
    full_row = dict.fromkeys(REPORT_FIELDS.values(), "x")
    partial_row = {header: "x" for header in full_row if header != "FA Name"}
    pages = [
        make_expense_page(pull_id, 1, ARRIVAL_TIME, [row])
        for pull_id, row in enumerate(
            [full_row, full_row, partial_row, {}, full_row, full_row]
        )
    ]
    pages[4]["schema_xml"], pages[5]["schema_xml"] = None, pages[5]["schema_xml"][:-5]
    data.add("expense_pages", pages)
    assert_rows_equal(
        expense_layout_drift(spark, data.path).select(
            "pull_count", "missing_headings", "is_readable"
        ),
        [(2, [], True), (1, ["FA Name"], True), (3, None, False)],
    )
