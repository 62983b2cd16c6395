"""CSV writers for downstream loaders. Leading spaces, quotes and line breaks are preserved."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, octet_length, regexp_replace, when

from ledgerloom import storage
from ledgerloom.functions import csv_line, fully_matches, unique_file_stem
from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.sinks import files

cloudpickle.register_pickle_by_value(files)


def write_csv(
    df: DataFrame, path: str, date_format: str = "MM/dd/yyyy", by: str | None = None
) -> None:
    """Write CSV files with headers to a new directory, optionally partitioned by the ``by`` column."""
    writer = df.write.partitionBy(by) if by else df.write
    writer.options(dateFormat=date_format, timestampNTZFormat=date_format).csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def csv_name(workbook_name: ColumnOrName) -> Column:
    """Map ``a.xlsx`` to ``a.csv``. Other extensions are kept, as in ``a.XLSX.csv``, to avoid name collisions.

    Invalid or overlong file names are replaced with safe ones.
    """
    stem = regexp_replace(workbook_name, r"(?<!(?i:\.xlsx))\.xlsx\z", "")
    is_safe = fully_matches(workbook_name, r"[^/\x00]*") & (
        octet_length(workbook_name) <= 250
    )
    return concat(
        when(is_safe, stem).otherwise(unique_file_stem(workbook_name)), lit(".csv")
    )


def write_csv_files(records: DataFrame, folder: str) -> DataFrame:
    """Write one CSV file per ``file_name``, with that exact name, from ``fields`` arrays sorted by ``row_no``.

    Each file is streamed by a single task, so this suits files of bounded size, such as converted sheets.
    Returns ``file_name`` and ``size_bytes``.
    """
    spark = records.sparkSession
    storage.create_folder(spark, folder)
    lines = records.select("file_name", "row_no", csv_line("fields").alias("text"))
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "row_no"
    )
    write_fn = partial(
        files.write_text_files, folder=storage.qualify_path(spark, folder)
    )
    return storage.materialize(
        sorted_lines.mapInArrow(write_fn, "file_name string, size_bytes long"),
        "csv-files",
    )
