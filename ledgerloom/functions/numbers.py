"""Parsing of monetary amounts, counts and codes. Amounts are decimals, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lit,
    replace,
    translate,
    when,
)

from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    fully_matches,
    parsed_or_raise,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# A strict pattern for system-exported amounts, and a lenient one for numbers entered manually in spreadsheets.
_AMOUNT_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
_LENIENT_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def try_amount(text: ColumnOrName, scale: int = 2, thousands: bool = True) -> Column:
    """Parse an amount such as ``-1,234.50``, returning null if invalid. ``thousands=False`` rejects commas."""
    numeric_text = replace(text, lit(",")) if thousands else as_column(text)
    return when(fully_matches(numeric_text, _AMOUNT_PATTERN), numeric_text).try_cast(
        f"decimal({16 + scale},{scale})"
    )


def parse_amount(text: ColumnOrName, scale: int = 2) -> Column:
    """Like :func:`try_amount`, but invalid input fails the job."""
    return parsed_or_raise(text, try_amount(text, scale), "amount")


def amount_or_zero(text: ColumnOrName) -> Column:
    """Like :func:`try_amount`, but null or invalid input returns 0."""
    return coalesce(try_amount(text), lit(0))


def try_whole_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as ``bigint``, returning null for anything else."""
    return when(fully_matches(text, "[0-9]{1,18}"), as_column(text)).cast("bigint")


def _clean_numeric_text(text: ColumnOrName) -> Column:
    cleaned = translate(text, " ,", "")
    return when(fully_matches(cleaned, _LENIENT_NUMBER_PATTERN), cleaned)


def is_loose_number(text: ColumnOrName) -> Column:
    """Check whether the text is numeric after removing spaces and commas."""
    return isnotnull(_clean_numeric_text(text))


def lenient_float(text: ColumnOrName, below: float = float("inf")) -> Column:
    """Parse a manually entered number as ``double``; null if invalid or if its magnitude is at least ``below``."""
    number = _clean_numeric_text(text).cast("double")
    return when(F.abs(number) < below, number)


def lenient_int(
    text: ColumnOrName, missing: int | None = -1, below: float = 2.0**63
) -> Column:
    """Parse a manually entered code, truncating toward zero; ``missing`` if null, null if invalid or out of range."""
    return when(isnull(text), lit(missing)).otherwise(
        lenient_float(text, below).cast("bigint")
    )


def lenient_amount(text: ColumnOrName) -> Column:
    """Parse a manually entered amount, rounding from the decimal string to avoid floating-point error."""
    magnitude = F.abs(lenient_float(text, below=1e15))
    # Treat tiny values as zero: an exponent like e-999999999 is cheap as a float but very expensive as a decimal.
    return round_money(
        when(magnitude < 0.001, lit("0")).when(
            isnotnull(magnitude), _clean_numeric_text(text)
        )
    )


def round_money(number: ColumnOrName) -> Column:
    """Round to two decimal places, half away from zero: 2.675 becomes 2.68."""
    return as_column(number).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum over rows matching ``condition``, defaulting to zero."""
    return coalesce(money_sum(when(condition, as_column(amount))), lit(0))
