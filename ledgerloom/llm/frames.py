"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.operators.joins import coalesce_small_output
from ledgerloom.storage import materialize

# If cleanup is left to the garbage collector, shuffle files from consecutive corpus-wide steps accumulate on disk.
# Spark's default batch sizes also assume short rows; batches of full documents use much of an executor's memory.
_CORPUS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@contextmanager
def corpus_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use small batches and to delete shuffle files as soon as each job ends."""
    original_conf = {name: spark.conf.get(name) for name in _CORPUS_SETTINGS}
    changed_keys = [
        name for name, value in _CORPUS_SETTINGS.items() if original_conf[name] != value
    ]
    for name in changed_keys:
        spark.conf.set(name, _CORPUS_SETTINGS[name])
    try:
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a scratch table on shared storage, using :func:`corpus_settings`."""
    with corpus_settings(df.sparkSession):
        return materialize(coalesce_small_output(df), label)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into one sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (prev_max_end < col("start")), col("start")),
    )
    run_start = F.max("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        flagged.withColumn("start", run_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
    return merged.groupBy(*keys).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def nest_input_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_input_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`nest_input_columns` and add result columns, replacing input columns of the same name."""
    result_names = {name.lower() for name in result_cols}
    input_cols = [
        col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    # Compute the results first; otherwise their column references could resolve to the unnested input columns.
    return df.select(
        "row", *(column.alias(name) for name, column in result_cols.items())
    ).select(*input_cols, *result_cols)
