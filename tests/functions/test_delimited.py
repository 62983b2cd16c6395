import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from ledgerloom.functions import csv_fields, csv_line, csv_records, utf8_text
from tests.support import assert_column_mapping, evaluate_column_function

FIELDS = st.lists(st.text(alphabet='a ,"\r\n\\é😀', max_size=5), min_size=2, max_size=4)


def parse(text):
    return transform(csv_records(text), csv_fields)


def test_parses_records_and_fields(spark):
    cases = {
        "": [],
        "\ufeff": [],
        '\ufeff"a,b"\n\ufeff': [["a,b"], ["\ufeff"]],
        "\n\r\n": [],
        'a,"b\r\n""c""",\r\n\r\n,': [["a", 'b\r\n"c"', None], [None, None]],
        '5" disk, NA \n""': [['5" disk', " NA "], [None]],
    }
    assert_column_mapping(spark, parse, cases)


def test_long_fields_and_records_do_not_overflow_stack(spark):
    [[[long_field], wide_record]] = evaluate_column_function(
        spark, parse, ['"' + 'a""' * 200_000 + '"\n' + "x," * 50_000]
    )
    assert (long_field, len(wide_record)) == ('a"' * 200_000, 50_001)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FIELDS, min_size=30, max_size=60))
def test_reading_and_writing_match_stdlib_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate_column_function(spark, parse, [buffer.getvalue()]) == [
        [[field or None for field in row] for row in records]
    ]
    csv_text = "".join(
        evaluate_column_function(spark, csv_line, records, "array<string>")
    )
    assert list(csv.reader(io.StringIO(csv_text, newline=""))) == records


def test_utf8_text_handles_invalid_bytes_and_null(spark):
    # The second value is synthetic, deliberately invalid UTF-8.
    assert_column_mapping(
        spark, utf8_text, {b"\xc3\xa9": "é", b"a\xffb": "a\ufffdb", None: ""}, "binary"
    )
