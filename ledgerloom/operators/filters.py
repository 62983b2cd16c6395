"""Row filters that reference columns directly to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, as_column, quoted

_DUPLICATE_SALTS = 1024


def drop_blank_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where every column in ``subset`` is null."""
    return df.filter(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in subset))


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``keys``, handling heavily skewed keys.

    In batch mode, Spark deduplicates within each task before the shuffle. Streaming does not, so streams
    are first deduplicated with a salt derived from the input partition id.
    """
    if df.isStreaming:
        salted = df.withColumn("_salt", spark_partition_id() % _DUPLICATE_SALTS)
        df = salted.dropDuplicates([*keys, "_salt"]).drop("_salt")
    return df.dropDuplicates(list(keys))


def filter_by_params(df: DataFrame, params: Mapping[str, object]) -> DataFrame:
    """Keep rows that match every report parameter, such as a period or a leader."""
    for name, value in params.items():
        df = df.filter(col(quoted(name)) == lit(value))
    return df


def in_date_range(date_col: ColumnOrName, start: date, end: date) -> Column:
    """Return a predicate for a date or timestamp falling on a day from ``start`` to ``end``, inclusive."""
    date_col = as_column(date_col)
    return (date_col >= lit(start)) & (date_col < lit(end + timedelta(days=1)))


def filter_date_range(
    df: DataFrame, date_col: ColumnOrName, start: date, end: date
) -> DataFrame:
    """Keep rows whose date or timestamp falls on a day from ``start`` to ``end``, inclusive."""
    return df.filter(in_date_range(date_col, start, end))


def broken_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Return one row per violation, named in ``problem``. Each rule is a Column or SQL that is true for invalid rows."""
    violations = [
        when(expr(rule) if isinstance(rule, str) else rule, name)
        for name, rule in rules.items()
    ]
    return df.withColumn("problem", explode(array_compact(array(*violations))))
