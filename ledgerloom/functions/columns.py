"""Helpers shared by the column expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_like,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since report headers contain spaces, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def fully_matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_unreadable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether parsing failed, meaning the input is non-null but the parsed value is null."""
    return isnotnull(text) & isnull(parsed)


def parsed_or_raise(text: ColumnOrName, parsed: Column, type_name: str) -> Column:
    """Return the parsed value, or fail the job with the offending text if a non-null input failed to parse."""
    parse_error = raise_error(concat(lit(f"Not a valid {type_name}: "), text))
    return when(is_unreadable(text, parsed), parse_error).otherwise(parsed)
