"""Invariants shared by all jobs: empty-input handling, scalable query plans and table schemas."""

import re

import pytest
from pyspark.sql.types import StructType

from ledgerloom.jobs import JOBS
from ledgerloom.sources.tables import SCHEMAS, load_table
from tests.support import get_executed_plan, settings

UNSCALABLE_PLAN_PATTERNS = {
    "a join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a broadcast that ignores the size limit": r"BroadcastExchange",
    "Python called row by row": r"BatchEvalPython",
    "a sort or window in a single task": r"Sort \[.*\n.*Exchange SinglePartition",
}


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables_with_scalable_plans(spark, data, written_plans, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[job](spark, data.path)
        plans = "\n".join([*written_plans, get_executed_plan(result_df)])
    assert [
        violation
        for violation, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []
    assert (
        result_df.filter("data_rows > 0")
        if "data_rows" in result_df.columns
        else result_df
    ).collect() == []


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (
            "ledger_spend_rollup",
            "EqualTo(measure_name,Reporting USD Amount)",
            "je_description",
        ),
        ("access_review", "LessThan(created_at,2024-11-29T00:00)", "message_text"),
        ("counterparty_report_notice", "EqualTo(folder,reports)", "file_bytes"),
        ("expense_layout_drift", "", "page_xml"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, job, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(JOBS[job](spark, small_data))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize("job", ["report_delivery_run", "ledger_workbook_burst"])
def test_written_workbooks_are_not_read_back_as_binary_blobs(
    spark, data, written_plans, job
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        JOBS[job](spark, data.path)
    plans = "\n".join(written_plans)
    assert "first_cell" in plans and "content:binary" not in plans


@pytest.mark.parametrize("name", SCHEMAS)
def test_sample_tables_match_declared_schemas(spark, small_data, name):
    assert load_table(spark, small_data, name).schema == StructType.fromDDL(
        SCHEMAS[name]
    )
