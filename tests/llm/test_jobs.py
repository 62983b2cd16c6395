"""Compare the corpus jobs with reference SQL and check their physical plans."""

import re

import duckdb
import pytest

from ledgerloom.llm import jobs
from ledgerloom.plain_sql import plain_sql
from ledgerloom.sources.tables import table_path
from tests.support import assert_rows_equal, get_executed_plan


@pytest.mark.parametrize(
    "job", ["embedding_neighbours", "near_duplicate_groups", "benchmark_overlap"]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "benchmark"):
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(plain_sql(job))
    result_df = getattr(jobs, job)(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.benchmark_overlap])
def test_mixing_and_decontamination_avoid_python_udfs_and_cross_joins(
    spark, small_data, written_plans, job
):
    written_plans.append(get_executed_plan(job(spark, small_data)))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", "\n".join(written_plans)
    )
