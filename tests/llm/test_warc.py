import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.jobs import archived_pages
from ledgerloom.llm.warc import index_pages, read_archives, write_archives
from ledgerloom.llm.warc_records import decode_chunks, encode_chunks
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
NOON = datetime(2024, 5, 6, 12)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, **fields) -> bytes:
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{header}Content-Type:\r\n application/http\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunks(encode_chunks(payload, chunk_size)) == payload


def test_edge_case_pages_round_trip(spark, out_dir):
    tricky_html = "é\r\n0\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = "".join(map(str, range(100_000)))
    rows = [
        (1, "http://a/\r\nWARC-Type: x", tricky_html),
        (2, None, long_html),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    rows += [(4, "u", None), (5, "u", ""), (None, "u", tricky_html)]
    written_files = write_archives(
        documents(spark, rows, PAGES_SCHEMA), out_dir, NOON, segment_bytes=1000
    ).collect()
    assert sorted(path.name for path in Path(out_dir).iterdir()) == sorted(
        row.file_name for row in written_files
    )

    records_df = read_archives(spark, out_dir)
    responses_df = records_df.filter("record_type = 'response'").select(
        "page_id", "payload", "error"
    )
    assert_rows_equal(
        responses_df,
        [
            ("1", tricky_html.encode(), None),
            ("3", long_html.encode(), None),
            ("5", b"", None),
        ],
    )
    expected = []
    for text, response_id, revisit_id in (
        (tricky_html, "1", None),
        (long_html, "3", "2"),
        ("", "5", "4"),
    ):
        size_and_digest = len(text.encode()), digest(text.encode())
        expected += [
            (response_id, *size_and_digest, "response", None),
            (revisit_id, *size_and_digest, "revisit", response_id),
        ]
    assert_rows_equal(index_pages(records_df).select(INDEX_COLUMNS), expected)
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, rows, PAGES_SCHEMA), out_dir, NOON)


def test_archives_are_not_overwritten_when_partitions_outnumber_tasks(spark, out_dir):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    pages_df = spark.range(0, 2 * num_partitions, 1, num_partitions).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_archives(pages_df, out_dir, NOON)
    assert index_pages(read_archives(spark, out_dir)).count() == 2 * num_partitions


def test_small_payloads_are_not_written_as_revisits(spark, out_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(documents(spark, rows, PAGES_SCHEMA), out_dir, NOON, revisit_from=3)
    index_df = index_pages(read_archives(spark, out_dir)).select("page_id", "refers_to")
    assert_rows_equal(index_df, [("1", None), ("2", None), ("3", "4"), ("4", None)])


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # These archives are synthetic, and some records are deliberately corrupt.
    http_response = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    http_response += b"4;x=y\r\nWiki\r\nA\r\npedia, too\r\n0\r\nEnd: 1\r\n\r\n"

    def make_segments(record_id, total_length=len(http_response)):
        continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
        return [
            make_warc_record(
                http_response[:30],
                Type="response",
                Record_ID=record_id,
                Segment_Number=1,
            ),
            make_warc_record(
                http_response[30:60], **continuation_fields, Segment_Number=2
            ),
            make_warc_record(
                http_response[60:],
                **continuation_fields,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        ]

    valid_segments = make_segments("good")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid_segments[2],
                valid_segments[1],
                *make_segments("gap")[::2],
                *make_segments("open")[:2],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join([valid_segments[1], valid_segments[0], *make_segments("long", 5)])
        )
    )
    bad_digest_record = make_warc_record(
        http_response,
        Type="response",
        Record_ID="forged",
        Payload_Digest=f"sha1:{digest(b'x')}",
    )
    (tmp_path / "c.warc").write_bytes(
        bad_digest_record
        + make_warc_record(http_response[:60], Type="response", Record_ID="cut")
        + bad_digest_record[:-30]
    )
    expected = [
        ("good", b"Wikipedia, too", None),
        ("gap", None, "a segment is missing or in conflict"),
        ("open", None, "a segment is missing or in conflict"),
        ("long", None, "the segments don't add up to the total length"),
        ("forged", None, "the payload doesn't have the stated digest"),
        ("cut", None, "the chunked framing is broken"),
        (None, None, "the archive is damaged: a record is cut off"),
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "error"),
        expected,
    )


def test_handles_empty_input(spark, out_dir):
    assert (
        write_archives(documents(spark, [], PAGES_SCHEMA), out_dir, NOON).collect()
        == []
    )
    assert index_pages(read_archives(spark, out_dir)).collect() == []


def test_indexes_sample_pages(spark, data_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_rows(data_dir, "pages")
    }
    last_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if last_id_by_payload[payload] == page_id
                else ("revisit", last_id_by_payload[payload])
            ),
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows_equal(archived_pages(spark, data_dir).select(INDEX_COLUMNS), expected)
