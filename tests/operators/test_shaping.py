"""Tests for the column layout, filter, due-period, summary and pivot operators."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from ledgerloom import operators as ops
from ledgerloom.functions import US_DATE, try_whole_number
from ledgerloom.sources import load_table
from tests.support import assert_rows_equal, make_df, get_executed_plan

MEASURES = [ops.Measure("A", "a"), ops.Measure("B", "b", try_whole_number)]
LONG_FORMAT_SCHEMA = "`key (x.y)` string, measure_name string, measure_value string"


def test_layouts_handle_special_characters_and_report_missing_columns(spark):
    df = make_df(spark, [(1, None, 3)], "`a.b` int, `User (Region)` int, `Index` int")
    assert ops.select_layout(df, ["Index", "a.b"]).first() == (3, 1)
    assert ops.select_layout(df, drop=["Index"]).columns == ["a.b", "User (Region)"]
    assert ops.rename_columns(df, {"a.b": "Index", "Index": "c"}).columns == [
        "Index",
        "User (Region)",
        "c",
    ]
    assert ops.fill_sentinels(df, {"User (Region)": "-1", "a.b": "-"}).first() == (
        "1",
        "-1",
        3,
    )
    assert ops.drop_blank_rows(df, ["a.b", "User (Region)"]).count() == 1
    assert ops.drop_blank_rows(df, ["User (Region)"]).count() == 0
    with pytest.raises(ops.LayoutError, match="lacks the columns x, y"):
        ops.select_layout(df, ["x", "Index", "y"])
    with pytest.raises(ops.LayoutError, match="Expected 2 columns, found 3"):
        ops.rename_columns(df, ["x", "y"])


def test_date_columns_are_inferred_from_names_unless_specified(spark):
    df = make_df(
        spark,
        [("1/5/2021", "Lee", "1/6/2021")],
        "`Submit Date` string, `Updated By` string, due string",
    )
    assert ops.coerce_date_columns(df, [US_DATE]).first() == (
        datetime(2021, 1, 5),
        None,
        "1/6/2021",
    )
    assert ops.coerce_date_columns(
        df, [US_DATE], ["due"], strict=True
    ).first().due == datetime(2021, 1, 6)
    with pytest.raises(PySparkException, match="Not a valid date: Lee"):
        ops.coerce_date_columns(df, [US_DATE], strict=True).collect()


def test_date_range_includes_entire_end_date(spark):
    timestamps = [
        datetime(2021, 1, 1),
        datetime(2021, 1, 15, 23, 59),
        datetime(2021, 1, 16),
        datetime(2020, 12, 31, 23),
    ]
    df = make_df(spark, [(ts,) for ts in [*timestamps, None]], "at timestamp_ntz")
    assert_rows_equal(
        ops.filter_date_range(df, "at", date(2021, 1, 1), date(2021, 1, 15)),
        [(ts,) for ts in timestamps[:2]],
    )


def test_period_is_selected_only_on_due_date_with_predicate_pushdown(spark, small_data):
    table_names = ("fiscal_calendar", "recon_export", "ledger_export")
    calendar_df, recon_df, ledger_df = (
        load_table(spark, small_data, name) for name in table_names
    )
    month, due_df = ops.select_due_month(recon_df, calendar_df, date(2024, 11, 26))
    assert month == "202411" and "EqualTo(period_name,202411)" in get_executed_plan(
        due_df
    )
    assert (
        ops.select_due_month(
            recon_df, calendar_df, date(2024, 11, 28), days_after_close=3
        )[0]
        == "202411"
    )
    assert (
        ops.select_due_fiscal_year(ledger_df, calendar_df, date(2024, 11, 29))[0]
        == 2024
    )

    unloaded_month_close_date = date(2024, 5, 28)
    for select_due_period, facts_df in (
        (ops.select_due_month, recon_df),
        (ops.select_due_fiscal_year, ledger_df),
    ):
        period, due_df = select_due_period(
            facts_df, calendar_df, unloaded_month_close_date
        )
        assert (period, due_df.count(), due_df.schema) == (None, 0, facts_df.schema)


def test_summarize_groups_null_key_with_literal_dash(spark):
    df = make_df(
        spark, [(None, 1), ("-", 2), ("-", None), ("x", None)], "key string, amount int"
    )
    assert_rows_equal(ops.summarize(df, ["key"], "amount"), [("-", 3), ("x", None)])


def test_column_widths_count_code_points_and_include_headers(spark):
    df = make_df(spark, [("😀😀 ", None, 12345)], "a string, `long name` string, n int")
    assert_rows_equal(
        ops.profile_widths(df, 0.5),
        [(1, "a", 3, 3.5), (2, "long name", 0, 9.5), (3, "n", 5, 5.5)],
    )


def test_area_under_roc_counts_ties_as_half(spark):
    df = make_df(
        spark,
        [(0.1, False), (0.5, False), (0.5, True), (1.0, True), (0.0, None)],
        "p double, y boolean",
    )
    assert ops.area_under_roc(df, "p", "y").first() == (4, 0.875)
    assert ops.area_under_roc(df.filter("y"), "p", "y").first() == (2, None)


def test_append_pages_keeps_duplicates(spark):
    first_df = make_df(spark, [(1, 2)], "a int, b int")
    second_df = make_df(spark, [(2, 1)], "b int, a int")
    assert_rows_equal(
        ops.append_pages(first_df, second_df, first_df.select("b")),
        [(1, 2), (1, 2), (None, 2)],
    )


def test_pivot_keeps_null_keys_and_ignores_unknown_measures(spark):
    rows = [
        (None, "A", "1,000"),
        (None, "B", "2"),
        ("k", "A", None),
        ("k", "C", "junk"),
        ("m", None, "1"),
    ]
    wide_df = ops.pivot_measures(make_df(spark, rows, LONG_FORMAT_SCHEMA), MEASURES)
    assert_rows_equal(wide_df, [(None, 1000, 2), ("k", None, None), ("m", None, None)])


def test_pivot_rejects_flags_or_sums_duplicate_measures(spark):
    df = make_df(
        spark, [("k", "A", "1"), ("k", "A", "1"), ("m", "B", "1.5")], LONG_FORMAT_SCHEMA
    )
    with pytest.raises(PySparkException, match="Cannot pivot"):
        ops.pivot_measures(df, MEASURES).count()
    flagged_df = ops.pivot_measures(df, MEASURES, on_duplicate="flag")
    assert_rows_equal(
        flagged_df.select("problem"), [("repeated A",), ("unreadable B",)]
    )
    assert_rows_equal(
        ops.pivot_measures(df, MEASURES, on_duplicate="sum"),
        [("k", 2, None, 2), ("m", None, None, 1)],
    )


def test_trailer_rows_are_identified_by_position_despite_gaps_and_short_files(spark):
    rows = [("a", n) for n in (50, -1, 7, 3, 900)] + [("b", 1), ("b", 2)]
    export_df = make_df(spark, rows, "source_file string, row_ord long").repartition(3)
    assert_rows_equal(ops.drop_trailer_rows(export_df, 3), [("a", -1), ("a", 3)])
    assert_rows_equal(
        ops.drop_trailer_rows(
            export_df.filter("row_ord BETWEEN 3 AND 7"), 3, whole=export_df
        ),
        [("a", 3)],
    )
    assert_rows_equal(ops.trailer_rows(export_df, 1), [("a", 900), ("b", 2)])


def test_area_under_roc_distinguishes_close_scores(spark):
    df = make_df(
        spark,
        [(0.5000001, False), (0.5000002, True), (0.5000003, True)],
        "p double, y boolean",
    )
    assert ops.area_under_roc(df, "p", "y").first() == (3, 1.0)
