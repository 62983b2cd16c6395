"""Helpers to select, validate, rename, fill and cast columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions import try_datetime
from ledgerloom.functions.columns import parsed_or_raise, quoted

# Placeholder shown in reports for a null key.
DASH = "-"


class LayoutError(ValueError):
    """Raised when a table doesn't have the columns that a job requires."""


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "The table"
) -> DataFrame:
    """Return ``df``, or fail fast with a :class:`LayoutError` that lists every missing column."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise LayoutError(f"{label} lacks the columns {', '.join(missing)}")
    return df


def select_layout(
    df: DataFrame, columns: Iterable[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` in order (all by default), excluding those in ``drop``."""
    selected_columns = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in drop
    ]
    return require_columns(df, selected_columns).selectExpr(
        *map(quoted, selected_columns)
    )


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns by name (a mapping) or by position (a list), after validating ``names`` against the schema."""
    if isinstance(names, Mapping):
        return require_columns(df, names).toDF(
            *(names.get(name, name) for name in df.columns)
        )
    if len(names) != len(df.columns):
        raise LayoutError(f"Expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def fill_sentinels(df: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to string and replace nulls with each column's sentinel value."""
    dtypes = dict(df.dtypes)
    casts = {
        name: col(quoted(name)).cast("string")
        for name in sentinels
        if dtypes[name] != "string"
    }
    return (df.withColumns(casts) if casts else df).fillna(
        {quoted(name): value for name, value in sentinels.items()}
    )


def fill_dashes(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with a dash in the given columns."""
    return fill_sentinels(df, dict.fromkeys(columns, DASH))


def is_date_heading(heading: Column) -> Column:
    """Apply the column name rule of :func:`coerce_date_columns` to headings stored as row values."""
    return heading.rlike("(?i)date")


def coerce_date_columns(
    df: DataFrame,
    formats: Sequence[str],
    columns: Iterable[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse string columns as ``timestamp_ntz``. Invalid values become null, or fail the job if ``strict``.

    By default every column with ``date`` in its name is parsed, which also matches ``Updated By``.
    """
    if columns is None:
        columns = [name for name in df.columns if "date" in name.lower()]

    def parse_column(name: str) -> Column:
        parsed = try_datetime(quoted(name), formats)
        return parsed_or_raise(quoted(name), parsed, "date") if strict else parsed

    return df.withColumns({name: parse_column(name) for name in columns})
