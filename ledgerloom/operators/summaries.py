"""Grouped totals and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
)

from ledgerloom.functions import money_sum
from ledgerloom.functions.columns import quoted
from ledgerloom.operators.layout import DASH, fill_sentinels
from ledgerloom.operators.ordering import POSITION, number_rows


def summarize(
    df: DataFrame, keys: Sequence[str], measure: str, fill_value: str = DASH
) -> DataFrame:
    """Sum ``measure`` by string keys. Null keys become ``fill_value`` and are grouped with keys of that value."""
    filled_df = fill_sentinels(df, dict.fromkeys(keys, fill_value))
    return filled_df.groupBy(*map(quoted, keys)).agg(
        money_sum(quoted(measure)).alias(measure)
    )


def longest_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``longest``, an array of each column's maximum string length, per group. Null has length 0."""
    lengths_sql = ", ".join(
        f"coalesce(max(length(CAST({quoted(name)} AS STRING))), 0)" for name in columns
    )
    return df.groupBy(*by).agg(expr(f"array({lengths_sql})").alias("longest"))


def profile_widths(
    df: DataFrame,
    pad: float,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per group and column, with the padded width that fits its longest value and its name."""
    columns = list(columns or (name for name in df.columns if name not in by))
    profile = longest_values(df, columns, by).select(
        *by, posexplode("longest").alias("index", "longest_value")
    )
    name = get(lit(columns), "index")
    return profile.select(
        *by,
        expr("index + 1 AS column_no"),
        name.alias("column_name"),
        "longest_value",
        (greatest("longest_value", length(name)) + pad).alias("column_width"),
    )


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> DataFrame:
    """Return one row with ``cases``, the number of labelled rows, and the exact ``auc``. Tied scores count half.

    The AUC is computed from the rank sum of the positives (Mann-Whitney U), using a fully distributed ranking.
    """
    ranked_df = number_rows(
        df.filter(isnotnull(label_col)).select(probability_col, label_col),
        [probability_col],
    )
    score_stats = ranked_df.groupBy(probability_col).agg(
        count_if(label_col).alias("hits"),
        count_if(~col(label_col)).alias("misses"),
        ((F.min(POSITION) + F.max(POSITION)) / 2).alias("mean_rank"),
    )
    u_statistic = "sum(hits * mean_rank) - sum(hits) / 2 * (sum(hits) + 1)"
    return score_stats.selectExpr(
        "coalesce(sum(hits + misses), 0) AS cases",
        f"try_divide({u_statistic}, double(sum(hits)) * sum(misses)) AS auc",
    )
