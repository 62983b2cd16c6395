"""Dashboard URLs and report file names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, url_encode

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.functions.text import concat_text, replace_literals


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode per RFC 3986: every UTF-8 byte except ASCII letters, digits and ``-._~`` becomes ``%XX``."""
    return replace_literals(url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~"})


def encode_person(name: ColumnOrName) -> Column:
    """Encode ``Last, First`` as a dashboard filter value, dropping commas because they delimit multiple values."""
    return replace_literals(name, {",": "", " ": "%20"})


_ENCODERS = {"strict": percent_encode, "simple": encode_person}


def view_url(
    base_url: str,
    view: ColumnOrName,
    params: Mapping[str, ColumnOrName],
    mode: str = "strict",
    extension: str = "",
) -> Column:
    """Build the URL of a dashboard view under ``base_url``, filtered by ``params``. Nulls are treated as empty.

    ``mode`` selects the encoder: ``strict`` for :func:`percent_encode` or ``simple`` for :func:`encode_person`.
    """
    encode = _ENCODERS[mode]
    filters = [
        concat_text(lit(f"{name}="), encode(value)) for name, value in params.items()
    ]
    return concat(
        lit(base_url),
        view,
        lit(extension + ("?" if params else "")),
        concat_ws("&", *filters),
    )


def report_name(
    prefix: str, *suffix_parts: ColumnOrName, sep: str = "_", extension: str = ".xlsx"
) -> Column:
    """Build a ``prefix_suffix.xlsx`` file name, joining suffix parts (such as start and end dates) with ``sep``."""
    suffix = concat_ws(sep, *(as_column(part).cast("string") for part in suffix_parts))
    return concat(lit(f"{prefix}_"), suffix, lit(extension))
