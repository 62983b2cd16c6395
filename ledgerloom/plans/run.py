"""Job run context and output layout.

Under the output directory, ``JOB/`` holds the job's tables and files, ``outbox/`` the messages of all
jobs and ``archive/`` the log of delivered or converted files. Finished workbooks are published
under their own names to sibling directories, which the notification jobs watch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, regexp_replace

from ledgerloom import storage
from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.sinks import (
    Message,
    append_once,
    build_outbox,
    copy_files,
    current_periods,
    queue_messages,
    read_appended,
    replacing_period,
    run_stamp,
)
from ledgerloom.sources import list_landing_files

# Default business date that a job reports on.
BUSINESS_DATE = date(2024, 11, 29)

# Runs use their scheduled time instead of wall-clock time, so a retry has the same run timestamp.
SCHEDULED_TIME = time(6)

# Composite key that distinguishes deliveries with the same file name.
FILE_VERSION_KEY = ("folder", "file_name", "modified_at", "size_bytes")

_ARCHIVE_SCHEMA = """
    folder string, file_name string, archive_name string, run_ts timestamp_ntz, modified_at timestamp_ntz,
    size_bytes long
"""

T = TypeVar("T")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A job run for one date. Reruns are idempotent: they replace its tables and queue no duplicate messages."""

    spark: SparkSession
    job: str
    out_dir: str
    run_ts: datetime
    settings: Settings = DEFAULT_SETTINGS

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        out_dir: str | None,
        run_date: date | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Run:
        """Create a run. Without ``out_dir``, it is a trial run that writes to a new scratch directory."""
        folder = (
            str(out_dir).rstrip("/")
            if out_dir
            else storage.new_scratch_path(spark, job)
        )
        log.info("%s writes to %s", job, folder)
        return cls(
            spark,
            job,
            folder,
            datetime.combine(run_date or BUSINESS_DATE, SCHEDULED_TIME),
            settings,
        )

    @property
    def stamp(self) -> str:
        """The run timestamp, formatted for directory and file names."""
        return run_stamp(self.run_ts)

    def path(self, name: str) -> str:
        """Return the path of this job's table or directory ``name``."""
        return f"{self.out_dir}/{self.job}/{name}"

    def side_by_side(self, *steps: Callable[[], T]) -> list[T]:
        """Run independent steps as concurrent Spark jobs, so that small ones don't leave the cluster idle."""
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def output(self, name: str) -> AbstractContextManager[str]:
        """Provide a directory to commit as this run's partition of ``name``, replacing any earlier attempt."""
        return replacing_period(self.spark, self.path(name), "run", self.stamp)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as this run's partition of the table ``name`` and return the stored rows."""
        with self.output(name) as folder:
            return storage.store(df, folder)

    def quarantine(self, df: DataFrame, name: str) -> DataFrame:
        """Write rejected input rows to the quarantine table ``name``."""
        return self.store(df, f"quarantine/{name}")

    def queue(self, messages: DataFrame, *key_cols: str) -> None:
        """Add messages to the outbox. A retry skips those already queued, matching on ``key_cols``."""
        queue_messages(
            messages, f"{self.out_dir}/outbox", self.job, self.stamp, *key_cols
        )

    def tell_support(self, subject: str, body: str) -> None:
        """Queue a single run-level message to support."""
        message = Message(self.settings.support_addr, subject, body)
        self.queue(
            build_outbox(self.spark.range(0, 1, 1, 1), message), "subject", "body"
        )

    def alert(self, title: str, reason: str) -> None:
        """Notify support that a report was not delivered."""
        log.warning("%s was not delivered: %s", title, reason)
        self.tell_support(
            f"Action Required: Delivery Failed - {title}", f"Error Occurred: {reason}"
        )

    @contextmanager
    def alerting(self, title: str) -> Iterator[None]:
        """Notify support of any exception raised in the block, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.alert(title, f"{type(error).__name__}: {error}")
            raise

    @property
    def _archive(self) -> str:
        return f"{self.out_dir}/archive/job={self.job}"

    def _stamped(self, files: DataFrame) -> DataFrame:
        archive_name = regexp_replace(
            "file_name", r"(?s)\A(.*?)(\.[^.]*)?\z", f"$1_{self.stamp}$2"
        )
        run_ts = lit(self.run_ts.isoformat()).cast("timestamp_ntz")
        return files.distinct().withColumns(
            {"archive_name": archive_name, "run_ts": run_ts}
        )

    def archive(self, files: DataFrame, once_per_run: bool = False) -> None:
        """Record files, identified by ``folder`` and ``file_name``, in the archive with this run's timestamp.

        Files are deduplicated across all runs. Set ``once_per_run`` for file names that are reused between runs.
        """
        archive_df = self._stamped(files.select("folder", "file_name"))
        append_once(
            archive_df,
            self._archive,
            ["archive_name"] if once_per_run else ["folder", "file_name"],
        )

    def archive_deliveries(self, files: DataFrame) -> None:
        """Record each file version once. A later file with the same name counts as a new delivery."""
        append_once(
            self._stamped(files.select(*FILE_VERSION_KEY)),
            self._archive,
            FILE_VERSION_KEY,
        )

    def publish(self, files: DataFrame, source: str, folder: str, period: str) -> None:
        """Copy finished files to a watched directory, superseding this job's earlier files for ``period``.

        The directory's ``_contents`` manifest lists the current files; the others are left for retention cleanup.
        """
        target = f"{self.out_dir}/{folder}"
        with replacing_period(
            self.spark, f"{target}/_contents/{self.job}", "period", period
        ) as manifest_dir:
            copy_files(files, source, target).select("file_name").write.parquet(
                manifest_dir
            )

    def published(self, folder: str) -> DataFrame:
        """List the current files that any job has published to a watched directory, as a landing file listing."""
        path = f"{self.out_dir}/{folder}"
        manifests = (
            f"{path}/_contents/{job}"
            for job in storage.list_names(self.spark, f"{path}/_contents")
        )
        partitions = [
            part
            for manifest in manifests
            for part in current_periods(self.spark, manifest).values()
        ]
        current_df = storage.read_parquet(self.spark, "file_name string", partitions)
        return list_landing_files(self.spark, path).join(
            current_df, "file_name", "left_semi"
        )

    def deliver(self, messages: DataFrame, folder: str, *key_cols: str) -> None:
        """Queue messages and archive their attachments from ``folder``."""
        self.queue(messages, *key_cols)
        attachments_df = messages.select(
            lit(folder).alias("folder"), explode("attachments").alias("file_name")
        )
        self.archive(attachments_df, once_per_run=True)

    def archived(self) -> DataFrame:
        """Return the files that this job has archived so far."""
        return read_appended(self.spark, self._archive, _ARCHIVE_SCHEMA)
