"""Check that every job with a plain SQL equivalent returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.jobs import JOBS
from ledgerloom.plain_sql import plain_sql, plain_sql_names
from tests.support import assert_rows_equal, connect_duckdb


def assert_matches_sql(spark, data_dir, job):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(plain_sql(job))
    result_df = JOBS[job](spark, data_dir)
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows_equal(result_df, expected_rows)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' comparisons concurrently, because a single job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(assert_matches_sql, spark, data_dir, job) for job in jobs
        }


@pytest.mark.parametrize("job", [name for name in JOBS if name in plain_sql_names()])
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "job",
    [
        "new_party_report",
        "timecard_burst",
        "timecard_page_plan",
        "access_review_digest",
    ],
)
def test_ordered_results_match_sql_when_groups_span_partitions(
    spark, small_data, many_tasks, job
):
    assert_matches_sql(spark, small_data, job)
