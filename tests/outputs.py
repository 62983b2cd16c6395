"""Helpers for inspecting a job's output directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Row, SparkSession

from ledgerloom.sinks import current_periods, read_outbox
from tests.workbooks import read_workbook, sheet_to_text_rows


def list_current_files(spark: SparkSession, path: str, pattern: str) -> list[Path]:
    return [
        file
        for period_dir in current_periods(spark, path).values()
        for file in Path(period_dir).rglob(pattern)
    ]


def read_current_workbooks(
    spark: SparkSession, path: str
) -> dict[str, dict[str, list[list]]]:
    """Return the rows of the currently published workbooks, keyed by file name and sheet title."""
    workbooks = {
        file.name: read_workbook(file.read_bytes())
        for file in list_current_files(spark, path, "*.xlsx")
    }
    return {
        name: {title: sheet_to_text_rows(sheet) for title, sheet in workbook.items()}
        for name, workbook in workbooks.items()
    }


def collect_outbox(spark: SparkSession, out_dir: str) -> list[Row]:
    return (
        read_outbox(spark, f"{out_dir}/outbox")
        .orderBy("run", "subject", "body")
        .collect()
    )


def archived(spark: SparkSession, out_dir: str) -> list[str]:
    return sorted(
        row.archive_name for row in spark.read.parquet(f"{out_dir}/archive").collect()
    )
