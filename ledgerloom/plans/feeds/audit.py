"""Ingestion audit of the pending workbooks in all feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerloom.plans.feeds import customs, general_ledger, treasury
from ledgerloom.plans.feeds.landing import waiting_workbooks
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.sources import ingest_audit, ingest_workbooks
from ledgerloom.storage import materialize

_REQUIRED_HEADINGS = {
    customs.LANDING: [],
    treasury.LANDING: list(treasury.REQUIRED_HEADERS),
    general_ledger.LANDING: list(general_ledger.FIELDS.values()),
}


def feed_ingest_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Report each pending workbook's conversion outcome and any failure reason, along with per-feed file counts."""
    files = waiting_workbooks(spark, data_dir, *_REQUIRED_HEADINGS)
    files_with_size = files.withColumn(
        "size_bytes", expr("bigint(coalesce(length(file_bytes), 0))")
    )
    required_headers = coalesce(
        *(
            when(col("folder") == folder, lit(headers))
            for folder, headers in _REQUIRED_HEADINGS.items()
        )
    )
    ingested = materialize(
        ingest_workbooks(files_with_size, required_headers).drop("rows"),
        "feed-outcomes",
    )
    audit = ingest_audit(ingested).select(
        "folder",
        "file_name",
        "size_bytes",
        "outcome",
        "filled_rows",
        "files_found",
        "files_converted",
        "detail",
    )
    return Run.start(spark, "feed_ingest_audit", out_dir, run_date).store(
        audit, "audit"
    )
