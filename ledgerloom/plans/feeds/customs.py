"""Convert brokers' customs reports to CSV and archive them once they have been loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
)

from ledgerloom.functions import (
    age_days,
    file_format_key,
    replace_literals,
    scrub_control_chars,
)
from ledgerloom.operators import (
    digest_parts,
    flag_presence,
    framed,
    join_parts,
    lookup_join,
)
from ledgerloom.plans.feeds.landing import (
    deliver_csv,
    record_outcomes,
    waiting_workbooks,
)
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import Message, build_outbox, csv_name
from ledgerloom.sources import (
    CONVERTED,
    ingest_workbooks,
    is_waiting,
    map_cells,
    open_drive,
    scan_manifest,
    scan_registry,
    shown_value,
    workbook_outcomes,
    workbook_rows,
)
from ledgerloom.storage import materialize

LANDING = "customs"
REGISTRY_FOLDER = "registry"
MANIFEST_FOLDER = "manifest"

# Message text for the load notification email.
PROCESSED_MESSAGE = "Following Files have been Processed and Archived Successfully: "
NOTHING_PROCESSED_MESSAGE = "No Files have been Processed or Archived."


def lookup_first_match(
    files: DataFrame, registry: DataFrame, default_row: int = 1
) -> DataFrame:
    """Add ``format_key``, ``is_registered`` and ``header_row`` from the first case-insensitive registry match."""
    first_header_row = min_by("header_row", struct("registry_name", "line_no")).alias(
        "header_row"
    )
    formats = registry.groupBy(lower("format_key").alias("_key")).agg(first_header_row)
    keyed = files.withColumn("format_key", file_format_key("file_name")).withColumn(
        "_key", lower("format_key")
    )
    match_cols = {
        "is_registered": isnotnull("header_row"),
        "header_row": coalesce("header_row", lit(default_row)),
    }
    return (
        lookup_join(keyed, formats, "_key", "left").withColumns(match_cols).drop("_key")
    )


def _load_workbooks_with_formats(
    spark: SparkSession, data_dir: str, landing: str
) -> DataFrame:
    registry = scan_registry(open_drive(spark, data_dir, REGISTRY_FOLDER))
    return lookup_first_match(waiting_workbooks(spark, data_dir, landing), registry)


def customs_format_lookup(
    spark: SparkSession, data_dir: str, landing: str = LANDING
) -> DataFrame:
    """List the pending customs workbooks with their header rows from the format registry."""
    return _load_workbooks_with_formats(spark, data_dir, landing).select(
        "file_name", "format_key", "header_row", "is_registered"
    )


def _clean_cell(heading: Column, text: Column, serial: Column) -> Column:
    return scrub_control_chars(shown_value(text, serial))


def customs_feed(
    spark: SparkSession,
    data_dir: str,
    landing: str = LANDING,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert each customs workbook to a clean CSV, skipping rows above the header, and return its non-empty cells."""
    run = Run.start(spark, "customs_feed", out_dir, run_date)
    files = _load_workbooks_with_formats(spark, data_dir, landing).select(
        "folder", "file_name", "header_row", "file_bytes"
    )
    ingested = ingest_workbooks(files, header_row=col("header_row"))
    ingested = materialize(
        ingested.withColumn("headings", map_cells(_clean_cell, "header.")), "customs"
    )
    headers = (
        workbook_outcomes(ingested)
        .filter(col("outcome") == CONVERTED)
        .withColumnRenamed("headings", "fields")
    )
    rows = workbook_rows(ingested).withColumn("fields", map_cells(_clean_cell))
    run.side_by_side(
        lambda: record_outcomes(run, ingested), lambda: deliver_csv(run, headers, rows)
    )

    cells = rows.select(
        "*", posexplode_outer("fields").alias("index", "cell_text")
    ).filter("cell_text IS NOT NULL")
    return cells.selectExpr(
        "file_name",
        "row_no",
        "index + 1 AS column_no",
        "headings[index] AS heading",
        "cell_text",
    )


def reconcile_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return manifest lines that exactly match a pending CSV's name, keeping duplicates, and add ``workbook_name``."""
    loaded = manifest.join(
        files.filter(is_waiting(".csv")).select("file_name"), "file_name", "left_semi"
    )
    return loaded.withColumn(
        "workbook_name", replace_literals("file_name", {".csv": ".xlsx"})
    )


def customs_archive(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Archive each CSV listed in a load manifest, along with its source workbook, exactly once.

    A missing workbook is reported to support and does not fail the job.
    """
    run = Run.start(spark, "customs_archive", out_dir, run_date)
    files = open_drive(spark, data_dir, LANDING)
    loaded = reconcile_manifest(
        scan_manifest(open_drive(spark, data_dir, MANIFEST_FOLDER)), files
    )
    flagged = flag_presence(
        loaded,
        files.selectExpr("file_name AS workbook_name"),
        "workbook_name",
        "workbook_found",
    )
    output = flagged.selectExpr(
        "manifest_name",
        "line_no",
        "file_name AS csv_name",
        "workbook_name",
        "workbook_found",
    )
    matches = run.store(output, "matches")

    file_names = expr(
        "if(workbook_found, array(csv_name, workbook_name), array(csv_name))"
    )
    run.archive(
        matches.select(
            lit(LANDING).alias("folder"), explode(file_names).alias("file_name")
        )
    )
    missing_workbooks = (
        matches.filter("NOT workbook_found").select("workbook_name").distinct()
    )
    warning = Message(
        settings.support_addr,
        "Customs workbook missing",
        expr("'File Not Found: ' || workbook_name"),
    )
    run.queue(build_outbox(missing_workbooks, warning), "workbook_name")
    return matches


def processed_digest(manifests: DataFrame, file_lists: DataFrame) -> DataFrame:
    """Add an email ``body`` and ``file_count`` to each manifest, with defaults if it has no ``file_lists`` rows."""
    body = coalesce(framed(PROCESSED_MESSAGE, "lines"), lit(NOTHING_PROCESSED_MESSAGE))
    joined = manifests.selectExpr("file_name AS manifest_name").join(
        file_lists, "manifest_name", "left"
    )
    filled = joined.fillna({"line_count": 0, "part_no": 1, "part_count": 1})
    return filled.withColumns({"file_count": col("line_count"), "body": body})


def customs_processed_digest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Queue an email for each load that lists the processed files or states that there were none."""
    manifests = open_drive(spark, data_dir, MANIFEST_FOLDER)
    loaded = reconcile_manifest(
        scan_manifest(manifests), open_drive(spark, data_dir, LANDING)
    )
    parts = digest_parts(
        loaded, ["manifest_name"], concat(lit("\n"), "file_name"), ["line_no"]
    )
    message = Message(
        settings.customs_addr, expr("'Customs load ' || manifest_name"), col("body")
    )
    run = Run.start(spark, "customs_processed_digest", out_dir, run_date)
    run.queue(
        build_outbox(processed_digest(manifests, parts), message), "manifest_name"
    )
    digests = processed_digest(manifests, join_parts(parts, ["manifest_name"]))
    return digests.select("manifest_name", "file_count", "body")


def customs_file_status(
    spark: SparkSession, data_dir: str, run_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the processing stage and age in days of each customs workbook in the landing folder.

    ``stage`` is ``landed``, ``converted`` once its CSV is in the same folder, or ``loaded`` once a manifest lists
    that CSV. The CSV for ``a.XLSX`` may be named ``a.XLSX.csv`` (this library's convention) or ``a.csv``.
    """
    files = open_drive(spark, data_dir, LANDING)
    loaded = reconcile_manifest(
        scan_manifest(open_drive(spark, data_dir, MANIFEST_FOLDER)), files
    )
    csv_names = array(
        csv_name("file_name"), regexp_replace("file_name", r"(?i)\.xlsx\z", ".csv")
    )
    workbooks = files.filter(is_waiting(".xlsx")).select(
        col("file_name").alias("workbook_name"),
        age_days("modified_at", run_date).alias("age_days"),
        posexplode(csv_names).alias("choice", "file_name"),
    )
    flagged = flag_presence(
        flag_presence(workbooks, files, "file_name", "converted"),
        loaded,
        "file_name",
        "loaded",
    )
    stage = expr(
        "CASE WHEN loaded THEN 'loaded' WHEN converted THEN 'converted' ELSE 'landed' END AS stage"
    )
    best_match = max_by(
        struct("file_name", stage), struct("loaded", "converted", -col("choice"))
    ).alias("best")
    statuses = flagged.groupBy("workbook_name", "age_days").agg(best_match)
    return statuses.selectExpr(
        "workbook_name", "best.file_name AS csv_name", "best.stage", "age_days"
    )
