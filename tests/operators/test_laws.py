"""Property-based tests for operator invariants."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom import operators as ops
from tests.support import assert_rows_equal, make_df

few_examples = settings(max_examples=6, deadline=None, database=None)

KEYS = st.none() | st.sampled_from(["", "-", " ", "a", "A", "é"])
AMOUNTS = st.none() | st.integers(-(10**16), 10**16).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


@few_examples
@given(st.dictionaries(st.tuples(KEYS, KEYS), st.tuples(AMOUNTS, AMOUNTS), min_size=5))
def test_pivot_restores_wide_rows_from_long_format(spark, amounts_by_key):
    long_rows = [
        (*key, name, None if amount is None else f"{amount:,}")
        for key, amounts in amounts_by_key.items()
        for name, amount in zip("AB", amounts)
    ]
    export_df = make_df(
        spark,
        long_rows,
        "one string, other string, measure_name string, measure_value string",
    )
    wide_df = ops.pivot_measures(
        export_df, [ops.Measure("A", "a"), ops.Measure("B", "b")]
    )
    assert_rows_equal(
        wide_df, [(*key, *amounts) for key, amounts in amounts_by_key.items()]
    )


@few_examples
@given(st.lists(st.tuples(KEYS, AMOUNTS), min_size=5))
def test_summarize_preserves_total(spark, rows):
    summary_rows = ops.summarize(
        make_df(spark, rows, "key string, usd decimal(18,2)"), ["key"], "usd"
    ).collect()
    assert sum(row.usd or 0 for row in summary_rows) == sum(
        amount or 0 for _, amount in rows
    )


@few_examples
@given(
    st.sets(st.tuples(st.sampled_from("abc"), st.integers(-50, 50)), min_size=5),
    st.integers(0, 4),
)
def test_body_and_trailer_rows_are_complementary(spark, rows, trailer_size):
    export_df = make_df(spark, rows, "source_file string, row_ord long")
    body_rows = [
        row
        for row in rows
        if sum(other[0] == row[0] and other > row for other in rows) >= trailer_size
    ]
    assert_rows_equal(ops.drop_trailer_rows(export_df, trailer_size), body_rows)
    assert_rows_equal(ops.trailer_rows(export_df, trailer_size), rows - set(body_rows))
