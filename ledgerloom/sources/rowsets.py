"""Readers for paginated XML rowsets whose column names come from a schema document.

A page has one ``Row`` element per record, whose ``ColumnN`` child holds the field named by the schema's
Nth ``columnHeading``. Each page is resolved against its own schema, so the layout may differ between pulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    expr,
    format_string,
    from_xml,
    get,
    isnotnull,
    isnull,
    lit,
    map_values,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    when,
)

from ledgerloom.functions import (
    ISO_DATE,
    ISO_DATETIME,
    US_DATE,
    null_if_empty,
    try_datetime,
)
from ledgerloom.operators import drop_copies
from ledgerloom.operators.layout import is_date_heading

PAGE_KEY = ("pull_id", "page_no")
DATE_FORMATS = (ISO_DATETIME, ISO_DATE, US_DATE)

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "damaged",
}

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?.*?\?>"

# Matches the prolog (whose BOM, XML declaration and DOCTYPE cannot be nested in an element) and the root start tag.
_DOCUMENT_START_PATTERN = (
    rf"(?s)\A\uFEFF?+(?:<\?xml\s.*?\?>)?+((?:\s|{_COMMENT_OR_PI_PATTERN})*+)(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)?+"
    rf"""((?:\s|{_COMMENT_OR_PI_PATTERN})*+)<([^\s/>!?]++)((?:[^"'/>]++|{_ATTRIBUTE_VALUE_PATTERN})*+)"""
)
_HEADER_PATTERN = (
    rf"(?s){_COMMENT_OR_PI_PATTERN}|<!\[CDATA\[.*?\]\]>"
    rf"|<[^\s<>]++(?:\s++[^\s=<>]++\s*=\s*{_ATTRIBUTE_VALUE_PATTERN})*?\s++(?:[^\s=:<>]++:)?columnHeading\s*=\s*({_ATTRIBUTE_VALUE_PATTERN})"
)


def _parse_xml(xml_col: str, *fields: str) -> Column:
    """Parse an entire XML document, wrapping it first because Spark's parser stops at the end of the root element.

    A sentinel child is inserted into the root to detect a second root of the same name, which would overwrite it.
    """
    expanded_xml = regexp_replace(
        xml_col, f"{_DOCUMENT_START_PATTERN}/>", "$1$2<$3$4></$3>"
    )
    xml_with_sentinel = regexp_replace(
        expanded_xml,
        f"{_DOCUMENT_START_PATTERN}>",
        "$1$2<$3$4><root_mark>1</root_mark>",
    )
    wrapped_xml = concat(
        lit("<landed_text><roots>"),
        xml_with_sentinel,
        lit("</roots><end_mark>1</end_mark></landed_text>"),
    )
    root_ddl = ", ".join(["root_mark: string", *fields])
    return from_xml(
        wrapped_xml,
        f"roots map<string, struct<{root_ddl}>>, end_mark string, damaged string",
        _XML_OPTIONS,
    )


def _has_one_root(parsed: Column) -> Column:
    sentinels = map_values(parsed["roots"])["root_mark"]
    return (
        isnull(parsed["damaged"])
        & isnotnull(parsed["end_mark"])
        & sentinels.eqNullSafe(lit(["1"]))
    )


def is_well_formed(xml_col: str) -> Column:
    """Check whether a column contains exactly one complete XML document with no trailing content."""
    return exists(array(_parse_xml(xml_col)), _has_one_root)


def schema_headings(schema_col: str) -> Column:
    """Extract the ``columnHeading`` attributes at any depth, using the XML parser to resolve entities."""
    attribute_values = array_remove(
        regexp_extract_all(schema_col, lit(_HEADER_PATTERN), 1), ""
    )
    headers_xml = format_string(
        "<all><h text=%s/></all>", array_join(attribute_values, "/><h text=")
    )
    parsed = from_xml(
        headers_xml,
        "h array<struct<_text: string>>",
        {"ignoreSurroundingSpaces": "false"},
    )
    return coalesce(parsed["h"]["_text"], array())


def read_pages(pages_df: DataFrame, headings: Sequence[str] | None = None) -> DataFrame:
    """Parse and deduplicate a batch or streaming DataFrame of pages.

    The two XML columns are replaced by ``headings`` (as requested, defaulting to the page's own), ``rows``
    (each record's values for those headers, null if missing) and ``problem``, which is null unless the
    page is malformed. The raw XML is kept in ``documents`` for malformed pages only. Parsing happens in
    the scan stage, so deduplication shuffles only the requested fields.
    """
    metadata_cols = [
        name for name in pages_df.columns if name not in ("schema_xml", "page_xml")
    ]
    parsed_df = pages_df.withColumns(
        {
            "schema": _parse_xml("schema_xml"),
            "page": _parse_xml("page_xml", "Row: array<map<string, string>>"),
            "own": schema_headings("schema_xml"),
        }
    )
    parse_error = when(~_has_one_root(col("schema")), "unreadable schema").when(
        ~_has_one_root(col("page")), "unreadable page"
    )
    if headings is None:
        selected_headers = col("own")
        field_index_expr = "index"
    else:
        selected_headers = lit(list(headings)).cast("array<string>")
        field_index_expr = "array_position(own, heading) - 1"
    element_names_expr = (
        f"transform(headings, (heading, index) -> concat('Column', {field_index_expr}))"
    )
    records_expr = "map_values(page.roots)[0].Row"
    rows_expr = f"""zip_with({records_expr}, array_repeat({element_names_expr}, size({records_expr})),
        (record, names) -> transform(names, name -> record[name]))"""
    validated_df = parsed_df.withColumns(
        {"problem": parse_error, "headings": selected_headers}
    )
    payload_exprs = [
        f"if(problem IS NULL, {rows_expr}, NULL) AS rows",
        "if(problem IS NULL, NULL, struct(schema_xml, page_xml)) AS documents",
    ]
    return drop_copies(
        validated_df.selectExpr(*metadata_cols, "problem", "headings", *payload_exprs),
        PAGE_KEY,
    )


def ingest_rowset_xml(pages_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with a 1-based ``row_no`` and a string column per ``fields`` entry (column: header).

    Missing and empty fields are null. A malformed page yields a single row with ``problem`` set and no
    field values, so one pass over the XML feeds both the report and its quarantine.
    """
    parsed_df = read_pages(pages_df, list(fields.values())).drop("headings")
    records_df = parsed_df.select("*", posexplode_outer("rows").alias("index", "texts"))
    field_exprs = [
        f"nullif(texts[{index}], '') AS {column}" for index, column in enumerate(fields)
    ]
    records_and_errors_df = records_df.filter(
        "index IS NOT NULL OR problem IS NOT NULL"
    )
    return records_and_errors_df.selectExpr(
        "*", "index + 1 AS row_no", *field_exprs
    ).drop("rows", "index", "texts")


def rowset_cells(parsed: DataFrame, hidden: Sequence[str] = ()) -> DataFrame:
    """Explode :func:`read_pages` output into one row per record and field, parsing date fields based on their header."""
    records_df = parsed.select(
        *PAGE_KEY, "headings", posexplode("rows").alias("index", "texts")
    )
    cells_df = records_df.select(
        "*", posexplode("headings").alias("field_no", "heading")
    )
    visible_df = cells_df.filter(~col("heading").isin(*hidden))
    visible_df = visible_df.withColumn(
        "text_value", null_if_empty(get("texts", "field_no"))
    )
    is_date = is_date_heading(col("heading"))
    return visible_df.select(
        *PAGE_KEY,
        expr("index + 1 AS row_no"),
        "field_no",
        "heading",
        "text_value",
        is_date.alias("is_date"),
        when(is_date, try_datetime("text_value", DATE_FORMATS)).alias("time_value"),
    )


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the malformed pages to quarantine, with their error and raw schema and page XML."""
    return parsed.filter("problem IS NOT NULL").select(
        *PAGE_KEY, "fetched_at", "problem", "documents.*"
    )
