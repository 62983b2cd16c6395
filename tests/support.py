"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import SCHEMAS, table_path


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:2], missing[:2]) == (
        [],
        [],
    ), f"{len(extra)} rows too many, {len(missing)} too few"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each of ``values`` and return the results."""
    rows = (
        make_df(spark, [(value,) for value in values], f"value {data_type}")
        .select(column_fn("value"))
        .collect()
    )
    return [row[0] for row in rows]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class DataFolder:
    """A data directory for tests to populate, initialized with an empty copy of every input table."""

    def __init__(self, path: Path, template_dir: str):
        self.path = str(path)
        self._schemas = {
            name: pq.read_schema(table_path(template_dir, name)) for name in SCHEMAS
        }
        for name in SCHEMAS:
            Path(table_path(self.path, name)).mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[dict], **shared) -> None:
        """Append a Parquet file to the table. ``shared`` sets defaults for all rows; unset columns are null."""
        table_dir = Path(table_path(self.path, name))
        schema = pa.schema([field.with_nullable(True) for field in self._schemas[name]])
        table = pa.Table.from_pylist([{**shared, **row} for row in rows], schema)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def assert_column_mapping(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
