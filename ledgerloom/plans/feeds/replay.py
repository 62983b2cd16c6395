"""Store converted treasury rows and retry workbooks that failed to convert."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from ledgerloom.operators import lookup_join
from ledgerloom.plans.feeds.landing import waiting_workbooks, with_sizes
from ledgerloom.plans.feeds.treasury import (
    FIELDS,
    LANDING,
    build_feed_rows,
    ingest_treasury,
)
from ledgerloom.plans.run import BUSINESS_DATE, FILE_VERSION_KEY, Run
from ledgerloom.sinks import committed_editions, new_edition, write_files
from ledgerloom.sources import CONVERTED, workbook_outcomes
from ledgerloom.storage import materialize, read_parquet

_DELIVERY_SCHEMA = (
    "folder string, file_name string, modified_at timestamp_ntz, size_bytes long"
)
_ATTEMPTS_SCHEMA = f"run_no int, run string, {_DELIVERY_SCHEMA}, outcome string, detail string, archived_in string"
_ROWS_SCHEMA = f"{_DELIVERY_SCHEMA}, row_no int, " + ", ".join(
    f"{name} string" for name in FIELDS
)


@dataclass(frozen=True)
class TreasuryStore:
    """Idempotent store of converted treasury rows and conversion attempts.

    Attempts and rows are committed atomically, so a file version is never stored twice. The streaming job adds
    workbooks on arrival, and the replay job retries those that failed. A file version is identified by name,
    modification time and size, so senders can reuse file names.
    """

    run: Run

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, run_date: date = BUSINESS_DATE
    ) -> TreasuryStore:
        """Open the store under ``out_dir``. It is empty until the first conversion."""
        return cls(Run.start(spark, "treasury_store", out_dir, run_date))

    @property
    def _path(self) -> str:
        return self.run.path("conversions")

    def _read(self, table: str, schema: str) -> DataFrame:
        commits = committed_editions(self.run.spark, self._path)
        return read_parquet(
            self.run.spark, schema, [f"{commit.folder}/{table}" for commit in commits]
        )

    def tries(self) -> DataFrame:
        """Return all conversion attempts with their ``run_no``, ``outcome`` and failure ``detail``."""
        return self._read("tries", _ATTEMPTS_SCHEMA)

    def delivered_rows(self) -> DataFrame:
        """Return the rows of all converted workbooks with their source file version columns."""
        return self._read("rows", _ROWS_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the rows of all converted workbooks in the feed schema."""
        return self.delivered_rows().select("file_name", "row_no", *FIELDS)

    def _converted(self) -> DataFrame:
        return (
            self.tries().filter(col("outcome") == CONVERTED).select(*FILE_VERSION_KEY)
        )

    def waiting(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that have not been converted yet."""
        return lookup_join(
            with_sizes(files), self._converted(), FILE_VERSION_KEY, "left_anti"
        )

    def convert(self, files: DataFrame, archive_dir: str | None = None) -> None:
        """Attempt to convert the pending ``files`` and mark the successful ones as archived.

        If ``archive_dir`` is set, they are first copied to a new subfolder, so earlier copies are never overwritten.
        """
        spark = self.run.spark
        pending = self.waiting(files)
        archive_path = None
        if archive_dir:
            # Read the bytes once so the archived copy matches what was converted, even if a sender replaces the file.
            pending = materialize(pending, "deliveries")
        ingested = materialize(ingest_treasury(pending), "treasury")
        outcomes = workbook_outcomes(ingested).select(
            *FILE_VERSION_KEY, "outcome", "detail"
        )
        if archive_dir:
            with new_edition(spark, archive_dir, self.run.stamp) as archive_path:
                write_files(
                    pending.join(
                        outcomes.filter("detail IS NULL"),
                        list(FILE_VERSION_KEY),
                        "left_semi",
                    ),
                    archive_path,
                )

        attempts = outcomes.withColumns(
            {
                "run_no": lit(len(committed_editions(spark, self._path)) + 1),
                "run": lit(self.run.stamp),
                "archived_in": when(isnull("detail"), archive_path).cast("string"),
            }
        )
        with new_edition(spark, self._path) as folder:
            self.run.side_by_side(
                lambda: attempts.write.parquet(f"{folder}/tries"),
                lambda: build_feed_rows(ingested, FILE_VERSION_KEY).write.parquet(
                    f"{folder}/rows"
                ),
            )
        self.run.archive_deliveries(self._converted())

    def run_counts(self) -> DataFrame:
        """Count the file versions found and converted per ``run``. Restarting a run does not double-count them."""
        attempted = (
            self.tries()
            .groupBy("run", *FILE_VERSION_KEY)
            .agg(bool_or(col("outcome") == CONVERTED).alias("converted"))
        )
        counts = count("*").alias("files_found"), count_if("converted").alias(
            "files_converted"
        )
        return attempted.groupBy("run").agg(*counts)

    def status(self) -> DataFrame:
        """Return each file's ``attempts``, the run that first converted it (if any) and its ``stored_rows``."""
        attempt_stats = (
            self.tries()
            .groupBy("file_name")
            .agg(
                expr("int(count(*)) AS attempts"),
                expr(
                    f"min(if(outcome = '{CONVERTED}', run_no, NULL)) AS converted_in_run"
                ),
            )
        )
        row_counts = (
            self.rows().groupBy("file_name").agg(count("*").alias("stored_rows"))
        )
        return attempt_stats.join(row_counts, "file_name", "left").fillna(
            {"stored_rows": 0}
        )


def failed_file_replay(
    spark: SparkSession,
    data_dir: str,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Attempt to convert every treasury workbook not yet in the store, and return the status of all files."""
    store = TreasuryStore.open(spark, out_dir, run_date)
    store.convert(waiting_workbooks(spark, data_dir, LANDING))
    return store.status()


def treasury_archive(
    spark: SparkSession,
    data_dir: str,
    landing: str = LANDING,
    archive_dir: str | None = None,
    run_date: date = BUSINESS_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Convert and archive the pending treasury workbooks, and return the file counts for every run.

    Archiving keeps a copy of each workbook, so its name can be reused. A failed workbook stays pending and its
    error is recorded. ``archive_dir`` defaults to a folder inside the store.
    """
    store = TreasuryStore.open(spark, out_dir, run_date)
    store.convert(
        waiting_workbooks(spark, data_dir, landing),
        archive_dir or store.run.path("workbooks"),
    )
    return store.run_counts()
