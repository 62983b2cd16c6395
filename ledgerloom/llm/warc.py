"""Write pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    min_by,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm import warc_records as records
from ledgerloom.llm.frames import settle, utf8_bytes
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sinks.files import write_file_atomic
from ledgerloom.storage import list_names, create_folder, qualify_path

SEGMENT_BYTES = 8192

_CHUNK_BYTES = 4096
_BATCH_BYTES = 4 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

# Maps output columns to the WARC header fields they are copied from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["archive", *_FIELDS, "payload_digest", "error"], pa.string())
    | {"n_segments": pa.int64(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "origin": pa.string(),
        "number": pa.string(),
        "total": pa.string(),
    }
    | {"head": pa.binary(), "block": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_from: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to an empty shared folder, and return each archive's ``file_name`` and size.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Responses use chunked transfer encoding and are
    split into ``continuation`` records after ``segment_bytes``, so page size is unlimited. Null HTML becomes an empty
    payload and a null URL becomes ``about:blank``. Null ids sort lowest. Rows with the same id and payload share a
    record id.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    create_folder(spark, folder)
    output_dir = qualify_path(spark, folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    rows = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        utf8_bytes(html_col).alias("payload"),
    )
    rows = rows.withColumn("content", sha2("payload", 256))
    by_content = rows.where(length("payload") >= revisit_from).groupBy("content")
    originals = (
        by_content.agg(F.max("id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Add the partition id as a column, because a single task may process several partitions.
    rows_to_write = lookup_join(rows, originals, "content", "left").withColumn(
        "part", spark_partition_id()
    )

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = (page for batch in batches for page in batch.to_pylist())
        for partition_id, partition_pages in groupby(
            page_rows, key=lambda page: page["part"]
        ):
            file_name = f"part-{partition_id:05d}.warc.gz"
            members = (
                member
                for page in partition_pages
                for member in _encode_page(page, warc_date, segment_bytes)
            )
            size = write_file_atomic(
                output_dir,
                file_name,
                chain([_encode_warcinfo(file_name, warc_date)], members),
            )
            yield pa.record_batch({"file_name": [file_name], "size_bytes": [size]})

    return settle(
        rows_to_write.mapInArrow(write_partitions, "file_name string, size_bytes long"),
        "archives",
    )


def _encode_warcinfo(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return records.encode_record(
        fields, b"software: ledgerloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_page(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    is_revisit = page["original"] not in (None, page["id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": records.record_id(f"{date}/{page['id']}/{page['content']}"),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or "about:blank"),
        "WARC-Page-ID": (
            None if page["id"] is None else _escape_header_value(str(page["id"]))
        ),
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = records.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = records.record_id(
            f"{date}/{page['original']}/{page['content']}"
        )
    body = b"" if is_revisit else records.encode_chunks(page["payload"], _CHUNK_BYTES)
    return records.encode_segments(fields, _HTTP_HEAD + body, segment_bytes)


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, returning one row per logical record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``captured_at``, ``page_id``, ``refers_to``,
    ``stated_digest``, ``n_segments``, ``payload`` (without transfer encoding), ``payload_digest`` and ``error``.

    Segments may be spread across files in any order. They are grouped by origin id, deduplicated, sorted by number and
    validated against the total length. Only segmented records are shuffled. A record with a missing segment, a length
    or digest mismatch, or malformed framing has an ``error`` and no payload. A corrupt file yields the records before
    the corruption, followed by one error row. Each task holds one compressed file and one record in memory at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    files = reader.load(folder).select("path", "content")
    unsegmented = files.mapInArrow(
        lambda batches: _to_record_batches(
            _read_unsegmented_records(batches), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    segments = files.mapInArrow(
        lambda batches: _to_record_batches(_read_segments(batches), _SEGMENT_SCHEMA),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )

    segment_number = col("number").try_cast("long")
    grouped = segments.groupBy("origin").agg(
        min_by(struct("archive", "head"), segment_number).alias("first"),
        F.max(col("total").try_cast("long")).alias("total"),
        sort_array(collect_set(struct(segment_number.alias("number"), "block"))).alias(
            "segments"
        ),
    )
    reassembled = grouped.mapInArrow(
        lambda batches: _to_record_batches(
            _reassemble_segments(batches), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return unsegmented.unionByName(reassembled)


def _read_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, dict[str, str], bytes | str]]:
    """Yield (path, header, fields, block) per record. A corrupt file ends with an error message in place of a block."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for record in records.read_records(content.as_py()):
                    yield path, *record
            except (ValueError, OSError, EOFError, zlib.error) as exc:
                yield path, b"", {}, f"the archive is damaged: {exc}"


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path, _, fields, block in _read_raw_records(batches):
        if isinstance(block, str):
            yield {"archive": path, "error": block}
        elif "warc-segment-number" not in fields:
            yield _record_metadata(path, fields, 1) | _decode_payload(fields, block)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path, header, fields, block in _read_raw_records(batches):
        if number := fields.get("warc-segment-number"):
            origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
            total = fields.get("warc-segment-total-length")
            yield {
                "archive": path,
                "origin": origin,
                "number": number,
                "total": total,
                "head": header,
                "block": block,
            }


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for group in map(pa.StructScalar.as_py, batch.to_struct_array()):
            first_segment, segments = (
                group["first"] or {"archive": None, "head": b""},
                group["segments"],
            )
            fields = records.parse_fields(first_segment["head"])
            block = b"".join(seg["block"] for seg in segments)
            row = _record_metadata(first_segment["archive"], fields, len(segments)) | {
                "record_id": group["origin"]
            }
            if [seg["number"] for seg in segments] != list(
                range(1, len(segments) + 1)
            ) or group["total"] is None:
                yield row | {"error": "a segment is missing or in conflict"}
            elif len(block) != group["total"]:
                yield row | {"error": "the segments don't add up to the total length"}
            else:
                yield row | _decode_payload(fields, block)


def _record_metadata(path: str, fields: dict[str, str], n_segments: int) -> dict:
    return {"archive": path, "n_segments": n_segments} | {
        name: fields.get(field) for name, field in _FIELDS.items()
    }


def _decode_payload(fields: dict[str, str], block: bytes) -> dict:
    if fields.get("warc-type") == "revisit":
        return {}
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = records.http_payload(block) if is_http else block
    except ValueError as exc:
        return {"error": str(exc)}
    digest = records.payload_digest(payload)
    expected_digest = fields.get("warc-payload-digest", "").upper()
    if (
        re.fullmatch("SHA1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != f"SHA1:{digest}"
    ):
        return {"error": "the payload doesn't have the stated digest"}
    return {"payload": payload, "payload_digest": digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def index_pages(archive_records: DataFrame) -> DataFrame:
    """Build a page index from :func:`read_archives` output, with one row per response or revisit record id.

    Revisits are resolved to their original response: ``payload_bytes`` and ``payload_digest`` describe its payload, and
    ``refers_to`` is its ``page_id``. A revisit whose response is missing has an ``error``.
    """
    metadata_cols = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_digest",
        "n_segments",
        "error",
    ]
    captures = archive_records.where(col("record_type").isin("response", "revisit"))
    captures = captures.select(
        "record_id",
        *metadata_cols,
        length("payload").cast("long").alias("payload_bytes"),
    )
    captures = settle(captures.distinct(), "captures")
    original_agg = F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals = (
        captures.where("payload_digest IS NOT NULL")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(original_agg)
    )
    return lookup_join(captures, originals, "refers_to", "left").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        "n_segments",
        "if(record_type = 'revisit' AND original IS NULL, 'its response is missing', error) AS error",
    )
