"""Readers for manually maintained control files: the format registry, load manifests, recipients and dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    decode,
    get,
    lit,
    posexplode,
    replace,
    split,
)

from ledgerloom.functions import csv_fields, csv_records, fully_matches, utf8_text
from ledgerloom.operators import drop_blank_rows, filter_by_params
from ledgerloom.sources.tables import load_table


def scan_registry(files_df: DataFrame) -> DataFrame:
    """Parse registry files into ``registry_name``, ``line_no``, ``format_key`` and ``header_row``.

    The files are headerless Latin-1 CSV, with the format key in the fourth field and the header row number
    in the fifth. Lines whose header row is not a positive integer are skipped.
    """
    records = posexplode(csv_records(decode("file_bytes", "ISO-8859-1"))).alias(
        "index", "record"
    )
    lines_df = files_df.select("file_name", records).withColumn(
        "fields", csv_fields("record")
    )
    valid_df = lines_df.filter(fully_matches(get("fields", 4), "0*[1-9][0-9]*"))
    return valid_df.selectExpr(
        "file_name AS registry_name",
        "index + 1 AS line_no",
        "coalesce(get(fields, 3), '') AS format_key",
        "try_cast(get(fields, 4) AS INT) AS header_row",
    ).filter("header_row IS NOT NULL")


def manifest_lines(content_column: str = "file_bytes") -> Column:
    """Split a UTF-8 load manifest into an array of untrimmed lines, with double quotes removed."""
    return split(replace(utf8_text(content_column), lit('"')), r"\r?\n")


def scan_manifest(files_df: DataFrame) -> DataFrame:
    """Parse load manifests into ``manifest_name``, a 1-based ``line_no`` and the ``file_name`` listed as loaded."""
    lines_df = files_df.select(
        "file_name", posexplode(manifest_lines()).alias("index", "line")
    )
    non_empty_df = lines_df.filter("line != ''")
    return non_empty_df.selectExpr(
        "file_name AS manifest_name", "index + 1 AS line_no", "line AS file_name"
    )


def named_entries(lists_df: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of a distribution list, excluding those with a blank ``entry_name``."""
    return drop_blank_rows(
        filter_by_params(lists_df, {"list_name": list_name}), ["entry_name"]
    )


def list_entries(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Load the distribution lists from ``data_dir`` and filter them with :func:`named_entries`."""
    return named_entries(load_table(spark, data_dir, "burst_lists"), list_name)


def list_dashboards(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Return ``list_name``, ``dashboard_id`` (sheet order) and ``dashboard`` for a list, excluding blank rows."""
    entries_df = filter_by_params(
        load_table(spark, data_dir, "dashboards"), {"list_name": list_name}
    )
    return drop_blank_rows(entries_df, ["dashboard"]).selectExpr(
        "list_name", "entry_id AS dashboard_id", "dashboard"
    )


def run_dates(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return a ``run_date`` column with the given date, or with every fiscal calendar date if none is given."""
    if run_date:
        # A plain literal would be constant-folded into downstream joins, leaving them without a join key.
        return spark.range(0, 1, 1, 1).select(
            date_add(lit(run_date), col("id").cast("int")).alias("run_date")
        )
    return load_table(spark, data_dir, "fiscal_calendar").selectExpr(
        "calendar_date AS run_date"
    )
