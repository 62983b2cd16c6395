"""Read shared drive folders as DataFrames of ``folder``, ``file_name``, ``modified_at`` and ``file_bytes``.

A drive is backed by either a directory tree or its snapshot, the ``drive_files`` table. This is transparent to jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from ledgerloom import storage
from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.operators import append_pages
from ledgerloom.sources.tables import (
    BYTES_PER_BATCH,
    load_table,
    stream_table,
    table_path,
)

_SNAPSHOT_TABLE = "drive_files"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Prefix of the lock file that spreadsheet applications create while a file is open.
_LOCK_PREFIX = "~$"


def is_waiting(extension: str, file_name: ColumnOrName = "file_name") -> Column:
    """Check whether a file has the given extension (case-insensitive) and is not a lock file."""
    name = as_column(file_name)
    return name.rlike(rf"(?i)\Q{extension}\E\z") & ~name.startswith(_LOCK_PREFIX)


def _to_drive_schema(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.select(
        lit(folder).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def list_landing_files(
    spark: SparkSession, path: str, extension: str | None = None
) -> DataFrame:
    """List the files in a filesystem folder, non-recursively. The folder may not exist. Contents are read only if used.

    Empty files are included. So are hidden files (names starting with ``_`` or ``.``), but Spark won't read them, so
    their content is null and a feed reports them as unreadable.
    """
    files_df = storage.read_parquet(spark, _BINARY_FILE_SCHEMA, [])
    if storage.exists(spark, path):
        files_df = spark.read.format("binaryFile").load(path)
        if skipped_files := storage.list_hidden_files(spark, path):
            skipped_df = spark.createDataFrame(
                skipped_files, "path string, millis long, size long"
            )
            content_sql = "if(size = 0, X'', NULL)"
            files_df = files_df.union(
                skipped_df.selectExpr(
                    "path", "timestamp_millis(millis)", "size", content_sql
                )
            )
    drive_df = _to_drive_schema(files_df, path)
    return drive_df.filter(is_waiting(extension)) if extension else drive_df


def open_drive(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read the files in ``folders`` from the snapshot table in ``data_dir``, falling back to its subfolders."""
    if storage.exists(spark, table_path(data_dir, _SNAPSHOT_TABLE)):
        return load_table(spark, data_dir, _SNAPSHOT_TABLE).filter(
            col("folder").isin(*folders)
        )
    listings = (
        list_landing_files(spark, f"{data_dir}/{name}").withColumn("folder", lit(name))
        for name in folders
    )
    return append_pages(*listings)


def stream_drive(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Streaming equivalent of :func:`open_drive` that picks up files as they arrive."""
    if storage.exists(spark, table_path(data_dir, _SNAPSHOT_TABLE)):
        return stream_table(spark, data_dir, _SNAPSHOT_TABLE).filter(
            col("folder").isin(*folders)
        )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    return append_pages(
        *(
            _to_drive_schema(reader.load(f"{data_dir}/{folder}"), folder)
            for folder in folders
        )
    )
