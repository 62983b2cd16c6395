"""Schemas and readers for the input tables, each stored as a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import require_columns

# Dimension columns of a journal line. Amounts are in long format, one row per measure.
LEDGER_DIMENSIONS = tuple("""
    union_source period_name ledger posted_date segment_id total_unit_id major_unit_id business_unit_id
    business_unit_description account account_description department product product_description
    business_line_id affiliate sub_account sub_account_description je_source je_category je_number
    je_batch_name je_name je_description je_line_number je_line_description analyst_name dept_manager_name
    director_name vp_name je_currency_code ap_vendor_number ap_vendor_name ap_invoice_number
    ap_invoice_description ap_invoice_line_number ap_invoice_line_descr po_number po_requestor_name
    po_line_number po_line_description po_line_creation_date po_line_status acct_category acct_sub_category
    department_name budget_owner budget_mgr business_unit business_line marketing_priority
    """.split())

# Dimension columns of an account reconciliation, whose measures are also in long format.
RECONCILIATION_DIMENSIONS = tuple("""
    reconciliation_id period_name status timeliness format_name reconciliation_name end_date actual_end_date
    balance_buckets preparer reviewer auto_reconciled user_region reviewer_region legal_entity account
    department reviewer_department reconciliation_account_id gpo_leader reviewer_gpo_leader auto_closed
    """.split())


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in " ".join(names).split())


SCHEMAS = {
    "ledger_export": "source_file string, row_ord bigint, fiscal_year int, "
    + _string_columns_ddl(
        "row_index", *LEDGER_DIMENSIONS, "measure_name measure_value"
    ),
    "recon_export": _string_columns_ddl(
        *RECONCILIATION_DIMENSIONS, "measure_name measure_value"
    ),
    "timecard_export": """
        source_file string, row_ord bigint, leader_l1 string, leader_l2 string, leader_l3 string,
        supervisor_name string, employee_num bigint, employee_name string, email_addr string, month_id string,
        time_card_dt string, adj_time_card_date string, task_category string, task_sub_category string,
        tasks string, time_card_cd string, chg_dept string, home_dept string, project string, measure_value string""",
    "subleader_export": "source_file string, row_ord bigint, leader string, period_label string, sub_leader string",
    "expense_pages": """
        pull_id bigint, page_no int, fetched_at timestamp_ntz, finished boolean, schema_xml string, page_xml string""",
    "employees": "employee_num bigint, first_name string, last_name string, supervisor_num bigint",
    "group_members": """
        group_name string, feed string, employee_num bigint, user_id string, email_domain string,
        is_member string, is_admin string, employee_type string, created_at timestamp_ntz""",
    "counterparties": _string_columns_ddl(
        "extract_name company_name country web_address created_by created_on contract_number primary_company_name",
        "additional_parties contract_group contract_status contract_manager manager_department manager_email",
        "contract_type fund_incentive contract_description requestor_name requestor_login requestor_department",
        "requestor_email requestor_status supervisor_name supervisor_email activated_by activated_on",
    )
    + ", refreshed_at timestamp_ntz",
    "burst_lists": "entry_id bigint, "
    + _string_columns_ddl(
        "list_name entry_name to_addr cc_addr wednesday_addr message_text"
    ),
    "dashboards": "entry_id bigint, list_name string, dashboard string",
    "fiscal_calendar": """
        calendar_date date, day_name string, fiscal_year int, fiscal_week_of_month int, month_id string,
        load_flag string, close_day_1 date""",
    "drive_files": "folder string, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "export_blocks": "folder string, file_name string, block_no bigint, block_bytes binary",
}

# Approximate micro-batch size limit when a stream is processing a large backlog.
BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns."""
    required_cols = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return require_columns(
        spark.read.parquet(table_path(data_dir, table_name)),
        required_cols,
        f"Table {table_name}",
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(load_table(spark, data_dir, table_name).schema)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        table_path(data_dir, "{" + table_name + "}")
    )
