"""Column expressions for CSV content: decoding bytes, splitting records and fields, and serializing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.functions.text import replace_literals

# A quote opens a quoted field only at the start of the field. Possessive quantifiers prevent backtracking,
# so matching runs in linear time and can't overflow the stack on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def utf8_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8. Null becomes an empty string and invalid sequences become U+FFFD."""
    return coalesce(make_valid_utf8(as_column(content).cast("string")), lit(""))


def csv_records(text: ColumnOrName) -> Column:
    """Split a CSV document into an array of records, skipping empty lines and the byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted, untrimmed fields. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
        unescaped = replace_literals(unquoted, {'""': '"'})
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1),
        parse_field,
    )


def csv_line(fields: ColumnOrName) -> Column:
    """Serialize an array of strings as a newline-terminated CSV record, quoting fields only where needed."""

    def format_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace_literals(field, {'"': '""'}), lit('"'))
        needs_quoting = (
            field.contains(",")
            | field.contains('"')
            | field.contains("\n")
            | field.contains("\r")
        )
        return when(needs_quoting, quoted).otherwise(field)

    return concat(array_join(transform(fields, format_field), ",", ""), lit("\n"))
