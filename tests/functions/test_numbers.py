from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException

from ledgerloom.functions import (
    amount_or_zero,
    is_loose_number,
    lenient_amount,
    lenient_float,
    lenient_int,
    parse_amount,
    round_money,
    try_amount,
    try_whole_number,
)
from tests.support import assert_column_mapping, evaluate_column_function


def test_amounts_round_half_away_from_zero(spark):
    cases = {
        "1,234.50": Decimal("1234.50"),
        "2.675": Decimal("2.68"),
        "-0.125": Decimal("-0.13"),
        "999999999999999.995": Decimal("1000000000000000.00"),
        "0.00" + "4" + "9" * 60: Decimal("0.00"),
    }
    assert_column_mapping(spark, try_amount, cases)


def test_invalid_amounts_return_null_or_zero(spark):
    invalid_values = [
        None,
        "",
        "abc",
        " 1",
        "1\n",
        "1.",
        ".5",
        "+1",
        "1e3",
        "(5)",
        "1d",
        "1.2.3",
        "1" * 16,
        "１２",
    ]
    assert_column_mapping(spark, try_amount, dict.fromkeys(invalid_values))
    assert_column_mapping(spark, amount_or_zero, dict.fromkeys(invalid_values, 0))
    assert_column_mapping(
        spark, partial(try_amount, thousands=False), {"1,000": None, "1000": 1000}
    )


def test_parse_amount_raises_on_invalid_input_but_allows_null(spark):
    assert_column_mapping(
        spark,
        partial(parse_amount, scale=3),
        {"1,234.5678": Decimal("1234.568"), None: None},
    )
    with pytest.raises(PySparkException, match="Not a valid amount: abc"):
        evaluate_column_function(spark, parse_amount, ["abc"])


def test_parses_whole_numbers(spark):
    assert_column_mapping(
        spark,
        try_whole_number,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None, "1.0": None},
    )


def test_parses_lenient_floats(spark):
    valid_cases = {" 1,2 34.5": 1234.5, "1e3": 1000, "+.5": 0.5, "7.": 7}
    invalid_values = [
        "(5)",
        "1d",
        "1f",
        "-",
        "  ",
        "NaN",
        "Infinity",
        "0x10",
        "\t1",
        None,
    ]
    assert_column_mapping(
        spark, lenient_float, valid_cases | dict.fromkeys([*invalid_values, "1e999"])
    )
    assert_column_mapping(
        spark,
        is_loose_number,
        dict.fromkeys([*valid_cases, "1e999"], True)
        | dict.fromkeys(invalid_values, False),
    )


def test_lenient_int_distinguishes_null_from_invalid_input(spark):
    cases = {
        "12.9": 12,
        "-12.9": -12,
        None: -1,
        "abc": None,
        " ": None,
        "1e19": None,
        "9223372036854775808": None,
    }
    assert_column_mapping(spark, lenient_int, cases)


def test_lenient_amount_rounds_exact_decimal_value(spark):
    cases = {
        "2.675": Decimal("2.68"),
        "2.6749999999999998": Decimal("2.67"),
        "1 000,5e-1": Decimal("1000.50"),
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e15": None,
        "#REF!": None,
    }
    assert_column_mapping(spark, lenient_amount, cases)


def test_round_money_from_floats(spark):
    assert_column_mapping(
        spark,
        round_money,
        {2.675: Decimal("2.68"), 0.125: Decimal("0.13"), None: None},
        "double",
    )
