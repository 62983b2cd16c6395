"""Copy and write whole files on the executors, preserving their names."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom import storage
from ledgerloom.sinks import files

cloudpickle.register_pickle_by_value(files)

_WRITTEN_FILES_SCHEMA = "file_name string, size_bytes long"


def _prepare_folder(df: DataFrame, folder: str) -> str:
    storage.create_folder(df.sparkSession, folder)
    return storage.qualify_path(df.sparkSession, folder)


def copy_files(files_df: DataFrame, source: str, target: str) -> DataFrame:
    """Copy each ``file_name`` from ``source`` to ``target``, overwriting existing copies, and list the copied files."""
    source_path = storage.qualify_path(files_df.sparkSession, source)
    copy_fn = partial(
        files.copy_listed_files,
        source=source_path,
        target=_prepare_folder(files_df, target),
    )
    copied_df = storage.materialize(
        files_df.select("file_name").mapInArrow(copy_fn, _WRITTEN_FILES_SCHEMA),
        "copies",
    )
    return copied_df.withColumn("folder", lit(target))


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``file_name``, and list the written files with their ``size_bytes``."""
    write_fn = partial(files.write_held_files, folder=_prepare_folder(files_df, folder))
    return storage.materialize(
        files_df.select("file_name", "file_bytes").mapInArrow(
            write_fn, _WRITTEN_FILES_SCHEMA
        ),
        "copies",
    )
