"""Tests for reading CSV exports and control files."""

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from ledgerloom.operators import LayoutError, drop_trailer_rows
from ledgerloom.sources import (
    ingest_export_files,
    read_export_blocks,
    scan_export_csv,
    scan_manifest,
    scan_registry,
)
from ledgerloom.sources.exports import read_file_blocks
from tests.support import assert_rows_equal, make_df, settings

FILES_SCHEMA = "file_name string, file_bytes binary"


@pytest.mark.parametrize("split_size", ["1k", "128m"])
def test_row_positions_are_independent_of_split_size(spark, tmp_path, split_size):
    (tmp_path / "a b+.csv").write_text(
        "N.o,Region\n" + "".join(f"{n:04},NA\n" for n in range(1, 1001))
    )
    (tmp_path / "short.csv").write_text('N.o,Region\n0001,""\n0002,n/a\n0003,x\n')
    (tmp_path / "empty.csv").write_text("")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        df = scan_export_csv(
            spark, str(tmp_path), ["N.o", "Region"], null_tokens=["n/a"]
        )
    body_df = drop_trailer_rows(df, 1).withColumn(
        "source_file", substring_index("source_file", "/", -1)
    )
    expected = [("a b+.csv", n, f"{n:04}", "NA") for n in range(1, 1000)]
    assert_rows_equal(
        body_df,
        expected + [("short.csv", 1, "0001", None), ("short.csv", 2, "0002", None)],
    )


def test_scan_maps_columns_by_header_per_file(spark, tmp_path):
    assert scan_export_csv(spark, str(tmp_path), ["A", "B"]).count() == 0
    for name, text in {
        "a": 'B,A\n1,"2\n,2"\n',
        "b": "A,C,B\n1,2\n3,4,5",
        "c": "A\n1\n",
    }.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(LayoutError, match="b, record 1: ragged record"):
        scan_export_csv(spark, str(tmp_path), ["A", "B"])
    quarantined_dfs = []
    df = scan_export_csv(
        spark, str(tmp_path), ["A", "B"], quarantine=quarantined_dfs.append
    )
    assert_rows_equal(df, [("a", 1, "2\n,2", "1"), ("b", 2, "3", "5")])
    assert_rows_equal(
        *quarantined_dfs,
        [("b", 1, "ragged record", b"1,2"), ("c", 0, "wrong headings", b"A")],
    )


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "N,Note\n" + "".join(f'{n},"x\n{n},y"\n' for n in range(1, 50_001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_file_blocks(spark, str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 4
        )
        df = scan_export_csv(spark, str(tmp_path), ["N", "Note"])
    assert_rows_equal(
        df, [("big.csv", n, str(n), f"x\n{n},y") for n in range(1, 50_001)]
    )


def test_parsing_is_independent_of_block_boundaries(spark):
    # Some of these records are intentionally malformed.
    content = (
        '\ufeff"B",A\r\n\r\n"x\r\n""y"",",é\r\n1,2,3\n\n"",a\rb\na"b"c,d\n'.encode()
        + b'\xff,1\n1,"open\n2,3\n'
    )
    files = {f"by {size}": (content, size) for size in (1, 2, 3, 7, 100)}
    files |= {
        "only headings": (b"A,B", 2),
        "blank": (b"\xef\xbb\xbf\r\n", 1),
        "twice": (b"A,A,B\n1,2,3", 9),
    }
    blocks = [("empty", 5, b"")] + [
        (name, start << 17, data[start : start + size])
        for name, (data, size) in files.items()
        for start in range(0, len(data), size)
    ]
    blocks_df = make_df(
        spark, blocks, "file_name string, block_no long, block_bytes binary"
    ).repartition(3)
    records = read_export_blocks(blocks_df, {"a": "A", "b": "B"}).collect()

    valid_rows = [(1, 6, "é", 'x\r\n"y",'), (3, 6, "a\rb", None)]
    row_errors = [
        (2, "ragged record"),
        (4, "misplaced quote"),
        (5, "not UTF-8"),
        (6, "misplaced quote"),
    ]
    split_files = [name for name in files if name.startswith("by")]
    assert_rows_equal(
        [row[:5] for row in records if not row.problem],
        [(name, *row) for name in split_files for row in valid_rows],
    )
    file_errors = [
        (name, 0, "no data") for name in ("empty", "blank", "only headings")
    ] + [("twice", 0, "wrong headings")]
    assert_rows_equal(
        [(row.file_name, row.row_ord, row.problem) for row in records if row.problem],
        [(name, *row) for name in split_files for row in row_errors] + file_errors,
    )


def test_ingest_maps_columns_by_header_and_reports_errors(spark):
    files = [
        ("good", b'\xef\xbb\xbfB,A\r\n"x\ny",NA\r\n\r\n1,2,3\r\n, a \r\n'),
        ("twice", b"A,B,B\n1,2,3\n"),
        ("headings only", b"A,B\n"),
        ("empty", b""),
        ("null", None),
    ]
    records_df = ingest_export_files(
        make_df(spark, files, FILES_SCHEMA), {"a": "A", "b": "B"}
    )
    assert_rows_equal(
        records_df.filter("problem IS NULL").drop("problem", "record"),
        [("good", 1, False, "NA", "x\ny"), ("good", 3, True, " a ", None)],
    )
    assert_rows_equal(
        records_df.filter("problem IS NOT NULL").select(
            "file_name", "row_ord", "problem"
        ),
        [("good", 2, "ragged record"), ("twice", 0, "wrong headings")]
        + [(name, 0, "no data") for name, _ in files[2:]],
    )


def test_scan_registry_decodes_latin_1_and_skips_invalid_lines(spark):
    text = '1,"Dépôt, x",Y,CAFÉ,03\r\nshort\r\n1,a,N,k,n/a\r\n1,a,N,k,0\r\n1,a,N,k,-1\r\n1,a,N,k,2,more'
    files_df = make_df(
        spark, [("r", text.encode("latin-1")), ("n", None)], FILES_SCHEMA
    )
    assert_rows_equal(scan_registry(files_df), [("r", 1, "CAFÉ", 3), ("r", 6, "k", 2)])


def test_scan_manifest_preserves_line_numbers(spark):
    files_df = make_df(
        spark, [("m", b'"a.csv"\r\n\n a.csv\n'), ("n", None)], FILES_SCHEMA
    )
    assert_rows_equal(scan_manifest(files_df), [("m", 1, "a.csv"), ("m", 3, " a.csv")])
