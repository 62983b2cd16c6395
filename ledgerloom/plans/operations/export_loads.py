"""Ingest the dashboard server's raw CSV exports, of any size, into the export tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, regexp_extract, regexp_replace

from ledgerloom.operators import lookup_join
from ledgerloom.plans.ledger import journal
from ledgerloom.plans.ledger import report as ledger
from ledgerloom.plans.reconciliation import report as reconciliation
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.plans.timecards.cards import EXPORT_FIELDS
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    Message,
    append_once,
    build_outbox,
    committed_editions,
    new_edition,
)
from ledgerloom.sources import (
    LEDGER_DIMENSIONS,
    RECONCILIATION_DIMENSIONS,
    open_blocks,
    read_export_blocks,
)
from ledgerloom.sources.exports import WRONG_HEADINGS
from ledgerloom.storage import materialize, read_parquet, store

# Mappings from each table's column names to the headers in its source CSV files.
_MEASURE_FIELDS = {"measure_name": "Measure Names", "measure_value": "Measure Values"}
LEDGER_FIELDS = {
    "row_index": "Index",
    "union_source": "Union Source",
    **{name: ledger.HEADERS[name] for name in LEDGER_DIMENSIONS[1:]},
    **_MEASURE_FIELDS,
}
RECONCILIATION_FIELDS = {
    name: reconciliation.HEADINGS[name] for name in RECONCILIATION_DIMENSIONS
} | _MEASURE_FIELDS

_EXPORT_VERSION_KEY = ["export_name", "source_file"]
_FILES_SCHEMA = "export_name string, source_file string, is_accepted boolean"
_ROWS_SCHEMA = "export_name string, source_file string, row_ord bigint, " + ", ".join(
    f"{name} string" for name in RECONCILIATION_FIELDS
)


def _select_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("problem IS NOT NULL").select(
        "source_file", "row_ord", "problem", "record"
    )


def _read(blocks: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return read_export_blocks(blocks, fields).withColumnRenamed(
        "file_name", "source_file"
    )


def _write_and_quarantine(run: Run, records: DataFrame) -> DataFrame:
    """Write the records once, partitioned by validity, then quarantine the invalid ones and return the valid ones."""
    with run.output("records") as folder:
        stored_df = store(
            records.withColumn("is_sound", isnull("problem").cast("int")),
            folder,
            "is_sound",
        )
    run.quarantine(
        _select_rejected_records(stored_df.filter("is_sound = 0")), "records"
    )
    return stored_df.filter("is_sound = 1")


def ledger_export_load(
    spark: SparkSession,
    data_dir: str,
    folder: str = "journal",
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load journal CSV exports as ``ledger_export`` rows, recording row positions and flagging trailer rows.

    The fiscal year is parsed from the file name, e.g. ``journal_fy2024_1.csv``. Empty files, files with invalid
    headers and malformed records are quarantined with the rejection reason.
    """
    records = _read(open_blocks(spark, data_dir, folder), LEDGER_FIELDS).withColumns(
        {
            "fiscal_year": regexp_extract("source_file", "fy([0-9]{4})", 1).try_cast(
                "int"
            ),
            "is_trailer": col("row_ord") > col("last_row") - journal.TRAILER_ROWS,
        }
    )
    valid_df = _write_and_quarantine(
        Run.start(spark, "ledger_export_load", out_dir, run_date), records
    )
    return valid_df.select(
        "source_file", "row_ord", "fiscal_year", *LEDGER_FIELDS, "is_trailer"
    )


def timecard_export_load(
    spark: SparkSession,
    data_dir: str,
    folder: str = "exports",
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load timecard CSV exports as ``timecard_export`` rows, recording each row's source file and position.

    Empty files, files with invalid headers and malformed records are quarantined with the rejection reason.
    """
    records = _read(open_blocks(spark, data_dir, folder), EXPORT_FIELDS)
    typed_df = records.withColumn(
        "employee_num", col("employee_num").try_cast("bigint")
    )
    valid_df = _write_and_quarantine(
        Run.start(spark, "timecard_export_load", out_dir, run_date), typed_df
    )
    return valid_df.select("source_file", "row_ord", *EXPORT_FIELDS)


@dataclass(frozen=True)
class ReconciliationExports:
    """The reconciliation table, which exposes the latest accepted version of each export.

    Each load commits its file metadata and rows atomically. The current version is resolved by file name at read time,
    so load order doesn't matter.
    """

    run: Run

    def _read(self, table: str, schema: str) -> DataFrame:
        commits = committed_editions(self.run.spark, self.run.path("loads"))
        return read_parquet(
            self.run.spark, schema, [f"{commit.folder}/{table}" for commit in commits]
        )

    def files(self) -> DataFrame:
        """Return every file loaded so far, with its ``is_accepted`` flag."""
        return self._read("files", _FILES_SCHEMA)

    def load(self, files: DataFrame, rows: DataFrame) -> None:
        """Commit the new ``files`` together with their matching ``rows``."""
        matched_df = lookup_join(
            rows, files.select(_EXPORT_VERSION_KEY), _EXPORT_VERSION_KEY, "left_semi"
        )
        with new_edition(self.run.spark, self.run.path("loads")) as folder:
            self.run.side_by_side(
                lambda: files.write.parquet(f"{folder}/files"),
                lambda: matched_df.write.parquet(f"{folder}/rows"),
            )

    def rows(self) -> DataFrame:
        """Return the rows of the latest accepted version of each export."""
        accepted_by_export = self.files().filter("is_accepted").groupBy("export_name")
        latest_versions = accepted_by_export.agg(
            F.max("source_file").alias("source_file")
        )
        return lookup_join(
            self._read("rows", _ROWS_SCHEMA),
            latest_versions,
            _EXPORT_VERSION_KEY,
            "left_semi",
        )


def reconciliation_export_load(
    spark: SparkSession,
    data_dir: str,
    folder: str = "reconciliation",
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally load monthly reconciliation CSV exports, with corrections superseding earlier versions.

    Files that share a prefix up to the last ``_`` are versions of one export, ordered by file name. Empty files and
    files with invalid headers supersede nothing and are reported to support. Already loaded files are skipped.
    """
    run = Run.start(spark, "reconciliation_export_load", out_dir, run_date, settings)
    table = ReconciliationExports(run)
    loaded_files = table.files().selectExpr("source_file AS file_name")
    blocks = lookup_join(
        open_blocks(spark, data_dir, folder), loaded_files, "file_name", "left_anti"
    )
    export_name = regexp_replace("source_file", r"_[^_]*+\z", "")
    records = materialize(
        _read(blocks, RECONCILIATION_FIELDS).withColumn("export_name", export_name),
        "records",
    )

    is_accepted = (col("last_row") >= 0) & ~col("problem").eqNullSafe(WRONG_HEADINGS)
    alert = Message(
        settings.support_addr,
        expr("'Action Required: Export Not Loaded - ' || source_file"),
        col("problem"),
    )
    files, _, _ = run.side_by_side(
        lambda: materialize(
            records.select(
                *_EXPORT_VERSION_KEY, is_accepted.alias("is_accepted")
            ).distinct(),
            "files",
        ),
        lambda: run.queue(
            build_outbox(records.filter(~is_accepted), alert), "source_file"
        ),
        lambda: append_once(
            _select_rejected_records(records),
            run.path("quarantine/records"),
            ["source_file", "row_ord"],
        ),
    )

    # Commit first versions before their corrections, so that every export is available as early as possible.
    first_versions = files.groupBy("export_name").agg(
        F.min("source_file").alias("source_file")
    )
    valid_df = records.filter("problem IS NULL").select(
        *_EXPORT_VERSION_KEY, "row_ord", *RECONCILIATION_FIELDS
    )
    for join_type in ("left_semi", "left_anti"):
        table.load(files.join(first_versions, _EXPORT_VERSION_KEY, join_type), valid_df)
    return table.rows()
