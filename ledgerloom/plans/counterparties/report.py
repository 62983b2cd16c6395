"""Daily new-company report: three sorted extracts written as the sheets of one workbook."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_format,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from ledgerloom import storage
from ledgerloom.functions import (
    US_DATETIME,
    is_unreadable,
    report_name,
    try_datetime,
    try_us_date,
)
from ledgerloom.operators import (
    filter_by_params,
    flag_presence,
    rename_columns,
    select_layout,
    sort_report,
    with_positions,
    with_ranks,
)
from ledgerloom.plans.publishing import list_watched_files
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    Message,
    Sheet,
    WorkbookStyle,
    build_outbox,
    current_periods,
    write_workbook,
)
from ledgerloom.sources import load_table, run_dates

TITLE = "New Company Report"
FILE_PREFIX = "New_Companies"
STYLE = WorkbookStyle(timestamp_format="dd-mmmm-yyyy hh:mm:ss")


@dataclass(frozen=True)
class Extract:
    """Definition of a report sheet, which is sorted by its first two columns (name and country).

    ``layout`` lists each column as a (warehouse column, report column, header) tuple.
    ``dates`` maps the report's date columns that arrive as strings to their parsers.
    """

    sheet: str
    layout: Sequence[tuple[str, str, str]]
    dates: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def headings(self) -> dict[str, str]:
        return {name: header for _, name, header in self.layout}

    @property
    def sort_keys(self) -> list[str]:
        return list(self.headings)[:2]


_CONTRACT_TERM_COLUMNS = [
    (
        "additional_parties",
        "contract_additional_parties",
        "Contract Additional Parties",
    ),
    ("contract_group", "contract_group", "Contract Group"),
    ("contract_status", "contract_status", "Contract Status"),
    ("contract_manager", "contract_manager", "Contract Manager"),
    (
        "manager_department",
        "contract_manager_department",
        "Contract Manager Department",
    ),
    ("manager_email", "contract_manager_email", "Contract Manager Email"),
    ("contract_type", "contract_type", "Contract Type"),
    ("fund_incentive", "strategic_fund_incentive", "Strategic Fund Incentive"),
    ("contract_description", "contract_description", "Contract Description"),
    ("requestor_name", "requestor_name", "Requestor Name"),
    ("requestor_login", "requestor_login", "Requestor Login"),
    ("requestor_department", "requestor_department", "Requestor Department"),
    ("requestor_email", "requestor_email", "Requestor Email"),
    ("requestor_status", "requestor_employee_status", "Requestor Employee Status"),
    ("supervisor_name", "requestor_supervisor_name", "Requestor Supervisor Name"),
    ("supervisor_email", "requestor_supervisor_email", "Requestor Supervisor Email"),
    ("activated_by", "contract_activated_by", "Contract Activated By"),
]
_COMPANY_COLUMNS = [
    ("company_name", "company_name", "Company Name"),
    ("country", "country", "Country"),
    ("web_address", "web_address", "WEB Address"),
    ("created_by", "company_created_by", "Company Created By"),
]
_CONTRACT_NUMBER_COLUMN = ("contract_number", "contract_number", "Contract Number")
_REFRESHED_AT_COLUMN = ("refreshed_at", "data_refreshed_on", "Data Refreshed On")

_try_us_timestamp = partial(try_datetime, formats=[US_DATETIME])

EXTRACTS = {
    "company": Extract("New Company Data", [*_COMPANY_COLUMNS, _REFRESHED_AT_COLUMN]),
    "contract": Extract(
        "Additional Data",
        [
            *_COMPANY_COLUMNS,
            ("created_on", "company_created_date", "Company Created Date"),
            _CONTRACT_NUMBER_COLUMN,
            *_CONTRACT_TERM_COLUMNS,
            ("activated_on", "contract_activated_date", "Contract Activated Date"),
            _REFRESHED_AT_COLUMN,
        ],
        {
            "company_created_date": try_us_date,
            "contract_activated_date": _try_us_timestamp,
        },
    ),
    "party": Extract(
        "Additional Party Data",
        [
            ("company_name", "additional_party_name", "Additional Party Name"),
            ("country", "additional_party_country", "Additional Party Country"),
            (
                "web_address",
                "additional_party_web_address",
                "Additional Party WEB Address",
            ),
            (
                "created_by",
                "additional_party_created_by",
                "Additional Party Created By",
            ),
            (
                "created_on",
                "additional_party_created_date",
                "Additional Party Created Date",
            ),
            _CONTRACT_NUMBER_COLUMN,
            ("primary_company_name", "primary_company_name", "Primary Company Name"),
            *_CONTRACT_TERM_COLUMNS,
            ("activated_on", "contract_activation_date", "Contract Activation Date"),
            _REFRESHED_AT_COLUMN,
        ],
        {"contract_activation_date": _try_us_timestamp},
    ),
}


class CounterpartyReport(NamedTuple):
    """Report output: each extract with its row positions, and the files written."""

    tables: dict[str, DataFrame]
    files: DataFrame


def _store_extract(run: Run, counterparties: DataFrame, extract_name: str) -> DataFrame:
    extract = EXTRACTS[extract_name]
    source_columns = [source for source, _, _ in extract.layout]
    selected = select_layout(
        filter_by_params(counterparties, {"extract_name": extract_name}), source_columns
    )
    df = rename_columns(selected, list(extract.headings))
    if extract.dates:
        parsed_dates = {
            column: parser(column) for column, parser in extract.dates.items()
        }
        error = coalesce(
            *(
                when(is_unreadable(c, value), f"unreadable {c}")
                for c, value in parsed_dates.items()
            )
        )
        run.quarantine(
            df.withColumn("problem", error).filter("problem IS NOT NULL"), extract_name
        )
        df = df.filter(isnull(error)).withColumns(parsed_dates)
    return run.store(sort_report(df, extract.sort_keys), extract_name)


def counterparty_report(
    run: Run, counterparties: DataFrame, extracts: Sequence[str] = tuple(EXTRACTS)
) -> CounterpartyReport:
    """Sort and store the requested extracts, then build the day's workbook from all extracts stored so far.

    This allows extracts to be refreshed individually without dropping the other sheets from the workbook.
    """
    tables = {}
    for name in EXTRACTS:
        if name in extracts:
            tables[name] = with_positions(_store_extract(run, counterparties, name))
        elif existing_path := current_periods(run.spark, run.path(name)).get(run.stamp):
            tables[name] = with_positions(run.spark.read.parquet(existing_path))

    stem = f"{FILE_PREFIX}_{run.run_ts:%Y%m%d}"
    sheets = [
        Sheet(EXTRACTS[name].sheet, df, EXTRACTS[name].headings)
        for name, df in tables.items()
    ]
    with run.output("workbooks") as folder:
        files = write_workbook(stem, sheets, folder, STYLE)
        if not storage.exists(run.spark, f"{folder}/{stem}.xlsx"):
            raise FileNotFoundError(f"File Not Found: {stem}.xlsx")
    sheet_titles = ", ".join(sheet.title for sheet in sheets)
    run.side_by_side(
        lambda: run.publish(files, folder, run.settings.reports_folder, run.stamp),
        lambda: run.tell_support(
            f"{TITLE} Generated Successfully", f"{stem}.xlsx holds: {sheet_titles}."
        ),
    )
    return CounterpartyReport(tables, files)


def counterparty_workbook(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all three extracts of the new-company report and return one row per sheet written."""
    run = Run.start(spark, "counterparty_report", out_dir, run_date, settings)
    with run.alerting(TITLE):
        files = counterparty_report(
            run, load_table(spark, data_dir, "counterparties")
        ).files
    return files.select("file_name", inline("sheets"))


def _publish_sheet(
    spark: SparkSession,
    data_dir: str,
    extract_name: str,
    run_date: date,
    out_dir: str | None,
    settings: Settings,
) -> DataFrame:
    run = Run.start(spark, "counterparty_report", out_dir, run_date, settings)
    with run.alerting(TITLE):
        tables, _ = counterparty_report(
            run, load_table(spark, data_dir, "counterparties"), [extract_name]
        )
    ranked = with_ranks(
        tables[extract_name], EXTRACTS[extract_name].sort_keys, "sort_rank"
    )
    return select_layout(ranked, ["sort_rank", *EXTRACTS[extract_name].headings])


def new_company_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the newly created companies, ranked by name and country."""
    return _publish_sheet(spark, data_dir, "company", run_date, out_dir, settings)


def new_contract_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish contracts with new companies, ranked by name and country; rows with invalid dates are quarantined."""
    return _publish_sheet(spark, data_dir, "contract", run_date, out_dir, settings)


def new_party_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the additional parties on new contracts, ranked by name and country."""
    return _publish_sheet(spark, data_dir, "party", run_date, out_dir, settings)


def queue_counterparty_notices(
    run: Run, dates: DataFrame, files: DataFrame
) -> DataFrame:
    """Queue a success or failure notification per ``run_date``, based on whether its report is in ``files``."""
    expected = dates.withColumn(
        "file_name", report_name(FILE_PREFIX, date_format("run_date", "yyyyMMdd"))
    )
    support = run.settings.support_addr
    body = concat("file_name", lit(f" is attached.{run.settings.link_sentence}"))
    success = Message(
        run.settings.compliance_addr,
        TITLE,
        body,
        bcc_addr=support,
        attachments=array("file_name"),
    )
    failure = Message(
        support,
        f"Action Required: Delivery Failed - {TITLE}",
        expr("'File Not Found: ' || file_name"),
    )
    notices = build_outbox(
        flag_presence(expected, files, "file_name", "found"),
        success,
        col("found"),
        failure,
    )
    run.queue(notices, "run_date", "found")
    return notices


def counterparty_report_notice(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Notify compliance if the daily report is on the shared drive, or alert support if it is missing.

    If ``run_date`` is omitted, every date in the calendar is checked.
    """
    run = Run.start(spark, "counterparty_report_notice", out_dir, run_date, settings)
    files = list_watched_files(run, data_dir, settings.reports_folder)
    notices = queue_counterparty_notices(
        run, run_dates(spark, data_dir, run_date), files
    )
    return notices.select(
        "run_date", "file_name", "found", "to_addr", "bcc_addr", "subject", "body"
    )
