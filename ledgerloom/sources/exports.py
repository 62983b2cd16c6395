"""Readers for dashboard CSV exports. All fields are read as strings, and each row keeps its position in its file.

Files of any size are read in parallel as blocks with arbitrary boundaries. A newline terminates a record only after
an even number of quotes, so a cumulative quote count locates the first record boundary in each block. The bytes
before that boundary are appended to the preceding block, so each resulting chunk contains only complete records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    is_valid_utf8,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    substring_index,
    transform,
    url_decode,
    when,
)

from ledgerloom import storage
from ledgerloom.functions import csv_fields, csv_records, fully_matches, utf8_text
from ledgerloom.functions.columns import quoted
from ledgerloom.operators import (
    LayoutError,
    append_pages,
    first_row,
    lookup_join,
    running_total,
)
from ledgerloom.operators.ordering import POSITION, ROW_ORDER, positions_from_slices
from ledgerloom.sources.tables import load_table, table_path
from ledgerloom.storage import materialize

NO_DATA = "no data"
WRONG_HEADINGS = "wrong headings"

# This encoding maps each byte to one character, so regexes work on blocks that end inside a UTF-8 character.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_BOM_PATTERN = r"\A\xEF\xBB\xBF"
_FIRST_RECORD_PATTERN = r'\A(?:[^"\n]++|"[^"]*+")*+\n'
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)++'
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_BLOCKS_SCHEMA = "file_name string, block_no bigint, block_bytes binary"


def with_row_ordinal(scan_df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``row_ord``, the 1-based row number within the file. Apply directly to a file scan.

    Large files are split across tasks. Each task numbers its own rows, which are then offset by the
    row counts of the preceding splits, so no file has to be processed by a single task.
    """
    with_metadata_df = scan_df.select(
        "*",
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
            "source_file"
        ),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias(ROW_ORDER),
    )
    numbered_df = positions_from_slices(
        materialize(with_metadata_df, "scan"), ["source_file"], "_block"
    )
    return numbered_df.selectExpr(
        "source_file", f"{POSITION} AS row_ord", *map(quoted, scan_df.columns)
    )


def read_file_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a filesystem path as one block per line. A missing path yields an empty DataFrame."""
    if not storage.exists(spark, path):
        return storage.read_parquet(spark, _BLOCKS_SCHEMA, [])
    return with_row_ordinal(spark.read.text(path, lineSep="\n")).select(
        substring_index("source_file", "/", -1).alias("file_name"),
        col("row_ord").alias("block_no"),
        concat("value", lit("\n")).cast("binary").alias("block_bytes"),
    )


def open_blocks(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load a folder's files as blocks from ``export_blocks`` and ``drive_files``, or its directory if neither exists."""
    block_exprs_by_table = {
        "export_blocks": ["block_no", "block_bytes"],
        "drive_files": ["0L AS block_no", "coalesce(file_bytes, X'') AS block_bytes"],
    }
    block_dfs = [
        load_table(spark, data_dir, name)
        .filter(col("folder") == folder)
        .selectExpr("file_name", *exprs)
        for name, exprs in block_exprs_by_table.items()
        if storage.exists(spark, table_path(data_dir, name))
    ]
    return (
        append_pages(*block_dfs)
        if block_dfs
        else read_file_blocks(spark, f"{data_dir}/{folder}")
    )


def _split_record_chunks(blocks_df: DataFrame) -> DataFrame:
    """Return ``file_name``, an ascending ``chunk_no`` and each chunk's non-empty ``records``, one character per byte."""
    block_key = ["file_name", "block_no"]
    text = decode("block_bytes", _BYTE_PRESERVING_ENCODING)

    def find_first_record_end(prefix: str) -> Column:
        match_length = length(
            regexp_extract(concat(lit(prefix), text), _FIRST_RECORD_PATTERN, 0)
        )
        return greatest(match_length - len(prefix), lit(0))

    quote_count = length("block_bytes") - length(replace(text, lit('"')))
    block_stats_df = blocks_df.select(
        *block_key,
        quote_count.alias("quotes"),
        array(find_first_record_end(""), find_first_record_end('"')).alias("ends"),
    )
    quote_totals_df = running_total(
        materialize(block_stats_df, "blocks"),
        "quotes",
        ["file_name"],
        "block_no",
        "quotes_before",
    )
    boundaries_df = quote_totals_df.selectExpr(
        *block_key, "ends[quotes_before % 2] AS cut"
    ).selectExpr("*", "int(cut > 0) AS opens")
    boundaries_df = running_total(
        materialize(boundaries_df, "cuts"),
        "opens",
        ["file_name"],
        "block_no",
        "chunk_no",
    )

    split_expr = "if(cut = 0, array(block_bytes), array(left(block_bytes, cut), substring(block_bytes, cut + 1)))"
    fragments_df = lookup_join(blocks_df, boundaries_df, block_key).selectExpr(
        *block_key, "chunk_no", f"posexplode({split_expr}) AS (half, piece)"
    )
    chunk_text = decode(
        expr("listagg(piece) WITHIN GROUP (ORDER BY block_no)"),
        _BYTE_PRESERVING_ENCODING,
    ).alias("text")
    chunks_df = fragments_df.groupBy(
        "file_name", expr("chunk_no + half AS chunk_no")
    ).agg(chunk_text)
    without_bom = when(
        col("chunk_no") == 0, regexp_replace("text", _BOM_PATTERN, "")
    ).otherwise(col("text"))
    return chunks_df.select(
        "file_name",
        "chunk_no",
        regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0).alias("records"),
    )


def _get_record_error(record: Column) -> Column:
    return when(~is_valid_utf8(record), "not UTF-8").when(
        ~fully_matches(record, f"{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+"),
        "misplaced quote",
    )


def read_export_blocks(
    blocks_df: DataFrame, fields: Mapping[str, str], exact: bool = True
) -> DataFrame:
    """Parse CSV blocks (``block_no``, ``block_bytes``) into one string column per entry in ``fields`` (column: header).

    Columns are resolved from each file's header row, which must contain those headers in any order and, if ``exact``,
    no others. Rows include ``file_name``, ``row_ord`` and the file's ``last_row``. ``problem`` is null for valid rows.
    A malformed record keeps its row number and is flagged ``not UTF-8``, ``misplaced quote`` or ``ragged record``.
    A file that yields no rows is reported as row 0 with ``no data`` or ``wrong headings``. In both cases ``record``
    holds the offending bytes, if any.
    """
    chunks_df = materialize(
        _split_record_chunks(blocks_df).withColumn("size", size("records")), "records"
    )
    expected_headers = lit(list(fields.values()))

    def to_utf8_string(record: Column) -> Column:
        return encode(record, _BYTE_PRESERVING_ENCODING).cast("string")

    header_record = min_by(get("records", 0), when(col("size") > 0, col("chunk_no")))
    files_df = chunks_df.groupBy("file_name").agg(
        to_utf8_string(header_record).alias("first"),
        (F.sum("size") - 1).alias("last_row"),
    )
    files_df = files_df.withColumn(
        "headings", when(isnull(_get_record_error(col("first"))), csv_fields("first"))
    )
    actual_headers = (
        col("headings")
        if exact
        else F.filter(
            "headings", lambda header: array_contains(expected_headers, header)
        )
    )
    headers_match = sort_array(actual_headers).eqNullSafe(sort_array(expected_headers))
    field_indexes = transform(
        expected_headers,
        lambda header: array_position("headings", header).cast("int") - 1,
    )
    files_df = materialize(
        files_df.withColumns(
            {"fits": headers_match, "places": field_indexes, "width": size("headings")}
        ),
        "files",
    )
    file_errors_df = files_df.filter("NOT fits OR last_row < 1").selectExpr(
        "file_name",
        "0L AS row_ord",
        "last_row",
        f"if(fits OR first IS NULL, '{NO_DATA}', '{WRONG_HEADINGS}') AS problem",
        "binary(first) AS record",
    )

    offsets_df = running_total(
        chunks_df.drop("records"), "size", ["file_name"], "chunk_no", "before"
    ).drop("size")
    chunk_metadata_df = offsets_df.join(
        files_df.filter("fits").select("file_name", "last_row", "places", "width"),
        "file_name",
    )
    records_df = lookup_join(
        chunks_df, chunk_metadata_df, ["file_name", "chunk_no"]
    ).select("*", posexplode("records"))
    records_df = records_df.withColumns(
        {"row_ord": expr("before + pos"), "record": to_utf8_string(col("col"))}
    )
    parsed_df = records_df.filter("row_ord > 0").withColumn(
        "texts", csv_fields("record")
    )
    field_count_error = when(size("texts") != col("width"), "ragged record")
    rows_df = parsed_df.withColumn(
        "problem", coalesce(_get_record_error(col("record")), field_count_error)
    ).selectExpr(
        "file_name",
        "row_ord",
        "last_row",
        *(
            f"get(texts, places[{index}]) AS {quoted(column)}"
            for index, column in enumerate(fields)
        ),
        "problem",
        "if(problem IS NULL, NULL, binary(record)) AS record",
    )
    return append_pages(rows_df, file_errors_df)


def scan_export_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[str],
    null_tokens: Sequence[str] = (),
    quarantine: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Read the ``headers`` columns from CSV files of any size and column order, adding ``source_file`` and ``row_ord``.

    Empty fields and ``null_tokens`` become null. Empty files yield no rows. Malformed records and files missing
    a required header are passed to ``quarantine``, or raise ``LayoutError`` if no callback is given.
    """
    fields = {f"field_{index}": header for index, header in enumerate(headers)}
    records_df = materialize(
        read_export_blocks(read_file_blocks(spark, path), fields, exact=False), "export"
    )
    rejected_df = records_df.filter(col("problem") != NO_DATA).select(
        "file_name", "row_ord", "problem", "record"
    )
    if quarantine:
        quarantine(rejected_df)
    elif first_error := first_row(rejected_df.drop("record"), ["file_name", "row_ord"]):
        raise LayoutError(
            f"{first_error.file_name}, record {first_error.row_ord}: {first_error.problem}"
        )
    valid_df = records_df.filter("problem IS NULL").select(
        "file_name", "row_ord", *fields
    )
    return valid_df.replace(["", *null_tokens], None, list(fields)).toDF(
        "source_file", "row_ord", *headers
    )


def ingest_export_files(files_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the CSV in ``file_bytes`` into one string column per entry in ``fields`` (column: header).

    Columns are resolved from each file's header row, which must contain exactly those headers, in any order.
    Rows include ``file_name``, ``row_ord`` and ``is_trailer``. ``problem`` is null for valid rows and
    ``ragged record`` for a record with the wrong field count. A file with no data or mismatched headers yields
    a single row flagged ``no data`` or ``wrong headings``. For flagged rows, ``record`` holds the offending text.
    """
    expected_headers = lit(list(fields.values()))
    file_records_df = files_df.select(
        "file_name", csv_records(utf8_text("file_bytes")).alias("records")
    )
    with_headers_df = file_records_df.withColumn(
        "headings", csv_fields(get("records", 0))
    )
    headers_match = sort_array("headings").eqNullSafe(sort_array(expected_headers))
    validated_df = with_headers_df.select(
        "file_name",
        "records",
        expr("size(records) - 1 AS last_row"),
        when(size("records") == 0, "no data")
        .when(~headers_match, "wrong headings")
        .alias("file_problem"),
        transform(
            expected_headers,
            lambda header: array_position("headings", header).cast("int") - 1,
        ).alias("places"),
    )
    records_to_parse = expr("if(file_problem IS NULL, records, array(get(records, 0)))")
    records_df = validated_df.select(
        "*", posexplode(records_to_parse).alias("row_ord", "record")
    ).drop("records")
    # Row 0 is the header. Keep it only to report the error for a file that yields no data rows.
    rows_df = records_df.filter(
        "row_ord > 0 OR file_problem IS NOT NULL OR last_row = 0"
    )
    error_expr = f"""CASE WHEN row_ord = 0 THEN coalesce(file_problem, 'no data')
        WHEN size(texts) != {len(fields)} THEN 'ragged record' END"""
    return rows_df.withColumn("texts", csv_fields("record")).selectExpr(
        "file_name",
        "CAST(row_ord AS BIGINT)",
        "row_ord = last_row AS is_trailer",
        *(
            f"get(texts, places[{index}]) AS {column}"
            for index, column in enumerate(fields)
        ),
        f"{error_expr} AS problem",
        f"if({error_expr} IS NULL, NULL, record) AS record",
    )
