"""Cleaning and normalization of names, codes and free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, as_column


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    text = as_column(text)
    return when(text != "", text)


def first_token(text: ColumnOrName, sep: str = "-") -> Column:
    """Return the untrimmed text before the first separator, or the whole string if there is no separator."""
    return substring_index(text, sep, 1)


def file_format_key(file_name: ColumnOrName, parts: int = 4) -> Column:
    """Return the key for a file's format: the first ``parts`` ``_``-separated tokens of its name before any dot."""
    return substring_index(first_token(file_name, "."), "_", parts)


def scrub_control_chars(text: ColumnOrName) -> Column:
    r"""Replace each tab, line feed and carriage return with a space, including escaped ``\t``, ``\n`` and ``\r``."""
    return regexp_replace(text, r"\\[tnr]|[\t\n\r]", " ")


def space_signs(text: ColumnOrName) -> Column:
    """Insert a space before every ``+`` and ``-`` so that spreadsheets don't interpret the text as a formula."""
    return replace_literals(text, {"+": " +", "-": " -"})


def zero_pad(code: ColumnOrName, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes and nulls are unchanged."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def code_as_text(code: ColumnOrName) -> Column:
    """Cast a code of any type to string, preserving nulls."""
    return as_column(code).cast("string")


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate strings, treating nulls as empty."""
    return concat_ws("", *parts)


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Join the first and last name with a space, treating nulls as empty."""
    return concat_text(first_name, lit(" "), last_name)


def replace_literals(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply literal (non-regex) substring replacements in order."""
    text = as_column(text)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def alpha_slug(text: ColumnOrName) -> Column:
    """Strip everything except Unicode letters, preserving case. Used as the stem of a recipient's file names."""
    return regexp_replace(text, r"\P{L}+", "")


def name_key(name: ColumnOrName) -> Column:
    """Normalize a company name to lowercase letters only, returning null if it has no letters."""
    return null_if_empty(alpha_slug(lower(name)))


def unique_file_stem(name: ColumnOrName) -> Column:
    """Build a short, safe file stem with a hash suffix that keeps it unique even when compared case-insensitively."""
    return concat_ws(
        "-", substring(alpha_slug(name), 1, 40), substring(sha2(name, 256), 1, 24)
    )


def escalation_tier(days: ColumnOrName, messages: Sequence[str]) -> Column:
    """Return the message at 1-based index ``days``, using the last one for all later days; null before day 1."""
    days = as_column(days)
    return when(
        days >= 1,
        get(lit(list(messages)), least(days, lit(len(messages))).cast("int") - 1),
    )
