"""Validation and ingestion of paginated expense pulls, ahead of reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    count_distinct,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from ledgerloom.plans.expenses.lines import HIDDEN_FIELDS, REPORT_FIELDS
from ledgerloom.plans.run import Run
from ledgerloom.sources import (
    is_well_formed,
    load_table,
    read_pages,
    rowset_cells,
    schema_headings,
    unreadable_pages,
)
from ledgerloom.storage import materialize


def expense_rowset_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a paginated report whose schema is only known at runtime, as one row per line and field."""
    pages = materialize(
        read_pages(load_table(spark, data_dir, "expense_pages")), "pages"
    )
    Run.start(spark, "expense_rowset_ingest", out_dir).quarantine(
        unreadable_pages(pages), "pages"
    )
    return rowset_cells(pages, hidden=list(HIDDEN_FIELDS.values()))


def expense_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pull for completeness: it must be finished, with no missing or unparseable pages."""
    raw_pages = load_table(spark, data_dir, "expense_pages")
    pages_by_pull = read_pages(raw_pages, headings=[]).groupBy("pull_id")
    pull_stats = pages_by_pull.agg(
        expr("count(*) AS page_count"),
        expr("greatest(max(page_no), 0) - count_if(page_no >= 1) AS missing_pages"),
        expr("count(problem) AS bad_pages"),
        expr("coalesce(sum(array_size(rows)), 0) AS line_count"),
        expr("bool_or(finished) AS is_finished"),
    )
    return pull_stats.join(raw_pages.groupBy("pull_id").count(), "pull_id").selectExpr(
        "pull_id",
        "page_count",
        "count - page_count AS extra_copies",
        "missing_pages",
        "bad_pages",
        "line_count",
        "is_finished",
        "is_finished AND missing_pages = 0 AND bad_pages = 0 AS is_complete",
    )


def expense_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each column layout received, when it was first and last seen, and its missing fields.

    Schema documents that are missing, malformed or have no headers are grouped into one row with ``is_readable`` false.
    """
    time_range = F.min("first_fetched_at").alias("first_fetched_at"), F.max(
        "last_fetched_at"
    ).alias("last_fetched_at")
    pulls = (
        load_table(spark, data_dir, "expense_pages")
        .selectExpr(
            "pull_id",
            "schema_xml",
            "fetched_at AS first_fetched_at",
            "fetched_at AS last_fetched_at",
        )
        .groupBy("pull_id", "schema_xml")
        .agg(*time_range)
    )
    headers = when(
        is_well_formed("schema_xml"), nullif(schema_headings("schema_xml"), array())
    )
    by_layout = pulls.withColumn("headings", headers).groupBy("headings")
    missing_headers = array_except(lit(list(REPORT_FIELDS.values())), "headings")
    layout_stats = by_layout.agg(
        count_distinct("pull_id").alias("pull_count"), *time_range
    )
    return layout_stats.withColumns(
        {"missing_headings": missing_headers, "is_readable": isnotnull("headings")}
    )
