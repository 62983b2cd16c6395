"""Shared publishing steps: quarantine invalid rows, write the table and workbook, queue emails and archive."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, expr

from ledgerloom.operators import POSITION, select_layout, sort_report, with_positions
from ledgerloom.plans.run import Run
from ledgerloom.settings import Settings
from ledgerloom.sinks import (
    Message,
    Sheet,
    WorkbookStyle,
    build_outbox,
    copy_files,
    write_workbook,
)
from ledgerloom.sources import open_drive
from ledgerloom.storage import materialize_observed, store


def write_sorted(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Sort and write a report table, and return its rows with a ``position`` column."""
    return with_positions(store(sort_report(df, order), path))


def list_watched_files(run: Run, data_dir: str, folder: str) -> DataFrame:
    """Return every ``file_name`` in a watched folder, whether on the drive or published under the output directory."""
    return (
        open_drive(run.spark, data_dir, folder)
        .select("file_name")
        .union(run.published(folder).select("file_name"))
    )


class PublishedReport(NamedTuple):
    """A report's rows, and the workbooks written for it, if any."""

    rows: DataFrame
    files: DataFrame | None = None


@dataclass(frozen=True)
class PeriodReport:
    """A single-sheet report scheduled by the fiscal calendar, with its recipients, columns, sort order and style."""

    title: str
    to_addr: Callable[[Settings], str]
    headings: Mapping[str, str]
    order: Sequence[str]
    style: WorkbookStyle

    def sound_rows(self, df: DataFrame) -> DataFrame:
        """Return the valid rows (null ``problem``), projected to the report's columns."""
        return select_layout(df.filter("problem IS NULL"), self.headings)

    def publish(
        self, run: Run, df: DataFrame, period: str | int | None, stem: str, sheet: str
    ) -> PublishedReport:
        """Publish ``df`` as the report for ``period``. Nothing is written if ``period`` is None.

        The email and the archive reference one copy per run. A rerun overwrites that copy, so neither goes stale.
        """
        if period is None:
            return PublishedReport(self.sound_rows(df))
        df, metrics = materialize_observed(
            df, "lines", sound=expr("count_if(problem IS NULL)")
        )
        valid_df = self.sound_rows(df)

        def quarantine_invalid() -> None:
            run.quarantine(df.filter("problem IS NOT NULL"), "lines")

        if not metrics["sound"]:
            quarantine_invalid()
            run.alert(self.title, f"No Data Available for {period}")
            return PublishedReport(valid_df)
        with run.output("report") as folder:
            table, _ = run.side_by_side(
                lambda: write_sorted(valid_df, self.order, f"{folder}/table"),
                quarantine_invalid,
            )
            files = write_workbook(
                stem,
                [Sheet(sheet, table, self.headings)],
                f"{folder}/workbooks",
                self.style,
            )
        copies = copy_files(
            files, f"{folder}/workbooks", run.path(f"delivered/{run.stamp}")
        )
        run.side_by_side(
            lambda: run.queue(
                build_outbox(copies, self._mail(period, run.settings)), "file_name"
            ),
            lambda: run.archive(copies, once_per_run=True),
        )
        return PublishedReport(table.drop(POSITION), files)

    def _mail(self, period: str | int, settings: Settings) -> Message:
        """Build the email template, sent once per workbook so that a multi-file report stays within size limits."""
        return Message(
            self.to_addr(settings),
            f"{self.title} - {period}",
            f"The {self.title} for {period} is attached.",
            bcc_addr=settings.support_addr,
            attachments=array(concat_ws("/", "folder", "file_name")),
        )
