from functools import partial
from urllib.parse import quote

import pytest
from pyspark.sql.functions import concat, lit

from ledgerloom import functions as fn
from tests.support import assert_column_mapping, evaluate_column_function, make_df


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            fn.first_token,
            {
                "100-Cash-US": "100",
                "100 - Cash": "100 ",
                "nodash": "nodash",
                "-x": "",
                None: None,
            },
        ),
        (
            fn.file_format_key,
            {"A_b_c_d_e.v2.xlsx": "A_b_c_d", "a_b.xlsx": "a_b", "a.b_c_d_e_f": "a"},
        ),
        (
            fn.scrub_control_chars,
            {"a\r\nb": "a  b", "C:\\new": "C: ew", "\ta\\x": " a\\x"},
        ),
        (fn.space_signs, {"+A-B": " +A -B", "--": " - -", None: None}),
        (fn.zero_pad, {"42": "00042", "1234567": "1234567", "": "00000", None: None}),
        (
            fn.alpha_slug,
            {"Ré, O2-x": "RéOx", "A%2FB": "AFB", "開発 𠮷 😀": "開発𠮷", "123": ""},
        ),
        (fn.name_key, {"ACME, Inc.": "acmeinc", "É 1": "é", "123": None, None: None}),
        (
            lambda first_name: fn.full_name(first_name, lit("Lee")),
            {None: " Lee", "Sam ": "Sam  Lee"},
        ),
        (
            partial(fn.replace_literals, replacements={".csv": ".xlsx"}),
            {"a.csv.csv": "a.xlsx.xlsx", "acsv": "acsv"},
        ),
        (fn.escape_markup, {'<a> & "b" &amp;': '&lt;a&gt; &amp; "b" &amp;amp;'}),
    ],
)
def test_text_functions(spark, function, cases):
    assert_column_mapping(spark, function, cases)


def test_code_as_text_casts_to_string_and_preserves_null(spark):
    assert_column_mapping(spark, fn.code_as_text, {2739: "2739", None: None}, "int")


def test_escalation_tier_is_capped_at_last_message(spark):
    get_tier = partial(fn.escalation_tier, messages=["a", "b", "c", "d"])
    assert_column_mapping(
        spark,
        get_tier,
        {-1: None, 0: None, 1: "a", 3: "c", 4: "d", 40: "d", None: None},
        "int",
    )


def test_file_stems_are_unique_when_slugs_collide(spark):
    stems = evaluate_column_function(
        spark,
        fn.unique_file_stem,
        ["Team 1", "Team 2", "TEAM 1", "", "../..", "開" * 500],
    )
    assert len({stem.lower() for stem in stems}) == 6
    assert all(
        "/" not in stem and stem[0] not in "._" and len(stem.encode()) < 200
        for stem in stems
    )


def test_percent_encoding_follows_rfc_3986(spark):
    texts = ["".join(map(chr, range(128))), "a b+*~/é開😀", "%7E"]
    assert_column_mapping(
        spark, fn.percent_encode, {text: quote(text, safe="") for text in texts}
    )


def test_view_url_encoding_modes(spark):
    def make_url_builder(mode):
        return lambda name: fn.view_url(
            "/v/", lit("Board"), {"A": name, "B": lit("x")}, mode, ".pdf"
        )

    assert_column_mapping(
        spark,
        make_url_builder("simple"),
        {"Lee, Sam&": "/v/Board.pdf?A=Lee%20Sam&&B=x", None: "/v/Board.pdf?A=&B=x"},
    )
    assert_column_mapping(
        spark,
        make_url_builder("strict"),
        {"Lee, Sam&": "/v/Board.pdf?A=Lee%2C%20Sam%26&B=x"},
    )


def test_report_name_format(spark):
    assert_column_mapping(
        spark,
        lambda part: fn.report_name("R", part, part, sep=" to "),
        {7: "R_7 to 7.xlsx"},
        "int",
    )


def test_html_link_escapes_text_and_href(spark):
    cases = {'a&"<': '<a href="a&amp;&quot;&lt;">a&amp;"&lt;</a>'}
    assert_column_mapping(spark, lambda text: fn.html_link(text, text), cases)


def whole(layout):
    return concat(lit(layout.opening), layout.line(), lit(layout.closing))


def test_renders_html_table_and_list(spark):
    df = make_df(spark, [("", 0, None)], "a string, b int, c string")
    table = fn.HtmlTable(
        {"a": "A&", "b": "B", "c": "C"}, {"border": "1"}, {"b": {"align": "right"}}
    )
    ordered_list = fn.HtmlList("b", ordered=True, attributes={"start": "3"})
    assert df.select(*map(whole, (table, ordered_list))).first() == (
        '<table border="1"><tr><th>A&amp;</th><th align="right">B</th><th>C</th></tr>'
        '<tr><td>&nbsp;</td><td align="right">0</td><td>&nbsp;</td></tr></table>',
        '<ol start="3"><li>0</li></ol>',
    )
