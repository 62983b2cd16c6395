import re
from datetime import datetime

from ledgerloom.sources import ingest_rowset_xml, read_pages, rowset_cells, stream_table
from tests.support import assert_rows_equal, make_df, get_executed_plan

SCHEMA_XML = """<?xml version="1.0"?><!-- columnHeading="commented out" -->
    <s><e columnHeading="Hidden"/><deep><e columnHeading='R&amp;D &#233;'/></deep><e columnHeading="Updated By"/></s>"""


def make_pages_df(spark, *documents):
    rows = [
        (1, page_no, schema_xml, page_xml)
        for page_no, schema_xml, page_xml in documents
    ]
    return make_df(
        spark, rows, "pull_id long, page_no int, schema_xml string, page_xml string"
    )


def test_maps_fields_by_header_and_preserves_raw_values(spark):
    page = """<r xmlns="urn:x">
        <Row><Column2>007</Column2><Column1> a &lt; <![CDATA[<b>]]> </Column1></Row>
        <Row><Column1/><Column2> </Column2></Row><Row/>
    </r>\n<!-- end -->"""
    reordered_doc = (
        '<s><e columnHeading="Updated By"/></s>',
        "<r><Row><Column0>x</Column0></Row></r>",
    )
    pages_df = make_pages_df(
        spark,
        (1, SCHEMA_XML, page),
        (1, SCHEMA_XML, page),
        (2, *reordered_doc),
        (3, SCHEMA_XML, "<r/>"),
    )
    assert_rows_equal(
        ingest_rowset_xml(pages_df, {"a": "R&D é", "b": "Updated By"}).select(
            "page_no", "row_no", "a", "b", "problem"
        ),
        [
            (1, 1, " a < <b> ", "007", None),
            (1, 2, None, " ", None),
            (1, 3, None, None, None),
            (2, 1, None, "x", None),
        ],
    )


def test_malformed_page_yields_only_an_error_row(spark):
    valid = "<r><Row><Column0>1</Column0></Row></r>"
    # These documents are intentionally malformed.
    malformed = [
        None,
        "",
        "text",
        valid[:-4],
        valid[:-1],
        valid + "x",
        valid + valid,
        valid.replace("1", "a & b"),
        "<r/>x",
    ]
    malformed += [
        valid + "</r>",
        valid[:-1] + " >junk",
        valid + "</r><Row>",
        valid + "<r/>",
        "<r/>" + valid,
        valid + "<s/>",
    ]
    malformed += [
        "x" + valid,
        " <?xml version='1.0'?>" + valid,
        valid + "<!--",
        "<!-- only a comment -->",
    ]
    bad_schemas = [(-1, None, valid), (-2, SCHEMA_XML[:-2], valid)]
    pages_df = make_pages_df(
        spark,
        *((n, SCHEMA_XML, page) for n, page in enumerate(malformed)),
        *bad_schemas,
    )
    assert_rows_equal(
        ingest_rowset_xml(pages_df, {"a": "Hidden"}).select("row_no", "a", "problem"),
        [(None, None, "unreadable page")] * len(malformed)
        + [(None, None, "unreadable schema")] * 2,
    )


def test_parses_well_formed_xml_with_misleading_end_tags(spark):
    row = "<Row><Column0>1</Column0></Row>"
    nested_schema = '<s><s columnHeading="A"></s><s columnHeading="B"></s></s>'
    misleading_schema = """<s t=' columnHeading="X"'> columnHeading="Y"<e subcolumnHeading="Z" xmlns:p="urn:p"
        p:columnHeading = "A"/><![CDATA[<e columnHeading="A"/>]]></s>"""
    documents = [
        (nested_schema, "<r><Row><Column0><![CDATA[</r>]]></Column0></Row></r>"),
        (nested_schema, f"<r><!-- </r> -->{row}</r ><?done now?>"),
        (
            nested_schema,
            f'\ufeff<?xml version="1.0"?><!-- <x> --><!DOCTYPE r [<!ELEMENT r ANY>]>\n<r a="/>">{row}</r>',
        ),
        (misleading_schema, f'<p:r xmlns:p="urn:p">text{row}</p:r>'),
    ]
    lines_df = ingest_rowset_xml(
        make_pages_df(spark, *((n, *document) for n, document in enumerate(documents))),
        {"a": "A"},
    )
    assert_rows_equal(
        lines_df.select("page_no", "a", "problem"),
        [(0, "</r>", None), *((n, "1", None) for n in (1, 2, 3))],
    )


def test_streaming_page_parsing_uses_no_python_udfs(spark, small_data):
    parsed_df = read_pages(stream_table(spark, small_data, "expense_pages"))
    assert not re.search(
        "Arrow|Pandas|Python", parsed_df._jdf.queryExecution().analyzed().toString()
    )


def test_hidden_fields_preserve_column_indexes_and_dates_are_detected_by_header(spark):
    page = "<r><Row><Column0>id</Column0><Column1>1/5/2021</Column1><Column2>1/5/2021</Column2></Row></r>"
    cells_df = rowset_cells(
        read_pages(make_pages_df(spark, (1, SCHEMA_XML, page), (2, "<s/>", page))),
        hidden=["Hidden"],
    )
    assert_rows_equal(
        cells_df.drop("pull_id", "page_no", "row_no"),
        [
            (1, "R&D é", "1/5/2021", False, None),
            (2, "Updated By", "1/5/2021", True, datetime(2021, 1, 5)),
        ],
    )


def test_filters_do_not_duplicate_page_parsing(spark, small_data):
    lines_df = ingest_rowset_xml(
        spark.read.parquet(f"{small_data}/expense_pages.parquet"), {"a": "ER Number"}
    )
    filtered_df = lines_df.where("problem IS NULL AND a > 'E'")
    assert get_executed_plan(filtered_df).count("StructField(Row,") == 1
