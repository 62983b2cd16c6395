"""Parquet tables with full overwrite, per-period partition overwrite and idempotent append."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, translate
from pyspark.sql.types import StructType

from ledgerloom import storage
from ledgerloom.functions import datetime_text
from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.sinks.editions import (
    committed_editions,
    new_edition,
    next_sequence_number,
)

Period = str | int | date


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``df`` and return the stored data. ``df`` may read from the same table."""
    with new_edition(df.sparkSession, path) as version_path:
        return storage.store(df, version_path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest version written by :func:`replace_table`, or return ``None`` if there is none."""
    versions = committed_editions(spark, path)
    return spark.read.parquet(versions[-1].folder) if versions else None


def _partition_path(version_path: str, column: str, period: Period) -> str:
    if not str(period).replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"A period may only hold letters, digits, - and _: {period!r}")
    return f"{version_path}/{column}={period}"


def replace_period(df: DataFrame, path: str, column: str, *periods: Period) -> None:
    """Overwrite the given partitions of ``column``, even if ``df`` has no rows for them. Others are preserved."""
    spark = df.sparkSession
    with new_edition(spark, path) as version_path:
        df.write.parquet(version_path, partitionBy=column)
        for period in periods:
            storage.create_folder(spark, _partition_path(version_path, column, period))


@contextmanager
def replacing_period(
    spark: SparkSession, path: str, column: str, period: Period
) -> Iterator[str]:
    """Yield a folder whose tables and files atomically replace the period's partition when the context exits."""
    with new_edition(spark, path) as version_path:
        partition_path = _partition_path(version_path, column, period)
        yield partition_path
        storage.create_folder(spark, partition_path)


def current_periods(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each period to its latest committed partition folder."""
    return {
        name.partition("=")[2]: f"{version.folder}/{name}"
        for version in committed_editions(spark, path)
        for name in storage.list_names(spark, version.folder)
        if "=" in name
    }


def read_periods(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version of every period partition. Pass ``schema`` if the table may be empty."""
    partition_paths = list(current_periods(spark, path).values())
    if schema is None:
        return (
            spark.read.option("basePath", path)
            .parquet(*partition_paths)
            .drop("edition")
        )
    return storage.read_parquet(spark, schema, partition_paths, basePath=path).select(
        *schema.names
    )


def run_stamp(run_ts: datetime) -> str:
    """Format a run timestamp for use in folder and file names."""
    return run_ts.strftime("%Y-%m-%d_%H_%M_%S")


def run_stamp_column(run_ts: ColumnOrName) -> Column:
    """Column expression equivalent of :func:`run_stamp`."""
    return translate(datetime_text(run_ts), " :", "__")


def append_history(df: DataFrame, path: str, *run_timestamps: datetime) -> DataFrame:
    """Store the report rows whose ``run_ts`` is in ``run_timestamps``, and return the full history.

    The table is partitioned by run, so a rerun overwrites only its own rows.
    """
    partition_values = [run_stamp(run_ts) for run_ts in run_timestamps]
    runs_df = df.withColumn("run", run_stamp_column("run_ts")).filter(
        col("run").isin(partition_values)
    )
    replace_period(runs_df, path, "run", *partition_values)
    return read_periods(df.sparkSession, path, runs_df.schema).drop("run")


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`append_once`. The result is empty before the first append."""
    return storage.read_parquet(
        spark, schema, [path] if storage.exists(spark, path) else []
    ).drop("append")


def append_once(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append to a plain Parquet table the rows whose non-null ``keys`` are not already in it.

    The call is idempotent, and retrying it completes an interrupted append. Each append writes to its own
    subfolder, because in a shared one it would also commit files left behind by a crashed append.
    """
    spark = df.sparkSession
    existing_appends = storage.list_names(spark, path)
    if existing_appends:
        df = df.join(
            read_appended(spark, path, df.schema), list(keys), "left_anti"
        ).select(*df.columns)
    df.write.parquet(
        f"{path}/append={next_sequence_number(existing_appends, 'append=')}"
    )
