"""Filesystem helpers for the cluster's shared storage, and scratch tables that truncate plan lineage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the name, modification time (ms) and size of each hidden or empty file, which Spark scans skip."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    statuses = filesystem.listStatus(hadoop_path)
    # Fetch the listing from the JVM as a single string, so only the few candidates need their own Py4J calls.
    status_strings = (
        spark._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0").split("\0")
    )
    candidates = (
        statuses[index]
        for index, text in enumerate(status_strings)
        if re.search(r"length=0;|/[_.][^/]*$", text)
    )
    files = [
        (file.getPath().getName(), file.getModificationTime(), file.getLen())
        for file in candidates
        if file.isFile()
    ]
    return [
        (name, mtime_ms, size)
        for name, mtime_ms, size in files
        if not size or name.startswith(("_", "."))
    ]


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (root or tempfile.gettempdir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path on shared storage."""
    return f"{_get_checkpoint_root(spark)}/ledgerloom-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema to skip inference. Returns an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return read_parquet(df.sparkSession, df.schema, [path])


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once into a scratch table that survives executor loss and is deleted on application exit."""
    path = new_scratch_path(df.sparkSession, label)
    stored_df = store(df, path, partition_by)
    filesystem, hadoop_path = _resolve_filesystem(df.sparkSession, path)
    filesystem.deleteOnExit(hadoop_path)
    return stored_df


def materialize_observed(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get
