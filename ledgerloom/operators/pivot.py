"""Pivot from long to wide format, with one row per key and one column per measure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from ledgerloom.functions import money_sum, try_amount
from ledgerloom.functions.columns import quoted


@dataclass(frozen=True)
class Measure:
    """A measure's name in the export, its column in the wide table, and the parser for its values."""

    name: str
    column: str
    parse: Callable[[Column], Column] = try_amount


def pivot_measures(
    df: DataFrame,
    measures: Sequence[Measure],
    name_col: str = "measure_name",
    value_col: str = "measure_value",
    on_duplicate: str = "error",
) -> DataFrame:
    """Pivot a long table to wide in one aggregation. All other columns form the null-safe grouping key.

    Missing measures are null, and unlisted measures are ignored. ``on_duplicate`` controls how a group
    with a duplicate measure or an unparseable value is handled:

    - ``error`` fails the job.
    - ``flag`` gives the reason in an added column ``problem``, which is null for valid rows.
    - ``sum`` sums the parseable values, and counts the group's rows in ``source_rows``.
    """
    if on_duplicate not in ("error", "flag", "sum"):
        raise ValueError(f"Unknown on_duplicate: {on_duplicate}")
    grouped = df.groupBy(
        *(quoted(name) for name in df.columns if name not in (name_col, value_col))
    )
    is_measure = {
        measure: col(quoted(name_col)) == measure.name for measure in measures
    }
    raw_values = {
        measure: when(is_measure[measure], col(quoted(value_col)))
        for measure in measures
    }
    if on_duplicate == "sum":
        totals = [
            money_sum(measure.parse(raw_values[measure])).alias(measure.column)
            for measure in measures
        ]
        return grouped.agg(*totals, count("*").alias("source_rows"))

    value_exprs, error_exprs = [], []
    for measure in measures:
        value = F.max(measure.parse(raw_values[measure]))
        value_exprs.append(value.alias(measure.column))
        error_exprs.append(
            when(count_if(is_measure[measure]) > 1, f"repeated {measure.name}")
        )
        error_exprs.append(
            when(
                (count(raw_values[measure]) > 0) & isnull(value),
                f"unreadable {measure.name}",
            )
        )
    wide_df = grouped.agg(*value_exprs, coalesce(*error_exprs).alias("problem"))
    if on_duplicate == "flag":
        return wide_df
    # Assert in a filter so that column pruning can't remove the check from the plan.
    return wide_df.filter(
        "assert_true(problem IS NULL, concat('Cannot pivot: ', problem)) IS NULL"
    ).drop("problem")
