"""Historical expense analysis: report backfills, amount percentiles and anomaly scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    log1p,
    percentile,
    percentile_approx,
    posexplode,
    trunc,
    when,
)

from ledgerloom.functions import money_sum
from ledgerloom.operators import fill_dashes, lookup_join
from ledgerloom.plans.expenses.lines import approved_usd, expense_lines, submit_day
from ledgerloom.plans.expenses.report import LINE_KEY
from ledgerloom.sources import load_table
from ledgerloom.storage import materialize

PEER_GROUP_KEYS = ("expense_type", "employee_country")

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# At this accuracy, the quantile sketch's rank error is at most 1/1000 of a group's row count.
_PERCENTILE_ACCURACY = 1000

# Shrinkage prior: the line count at which a group's own statistics get the same weight as its parent group's.
_PRIOR_LINES = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on the spread of log amounts, so small deviations from a flat rate are not flagged as outliers.
_MIN_SPREAD = 0.1


def expense_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every semi-monthly report per business unit, including late-arriving lines."""
    pages = load_table(spark, data_dir, "expense_pages")
    lines = expense_lines(
        pages, "er_number", "business_unit", "submit_date", "approved_amount_usd"
    )
    daily_totals = (
        fill_dashes(lines, "business_unit")
        .withColumns(
            {"submitted": submit_day(), "fetched": col("fetched_at").cast("date")}
        )
        .groupBy("business_unit", "er_number", "submitted", "fetched")
        .agg(count("*").alias("lines"), money_sum(approved_usd()).alias("usd"))
        .withColumn("window_start", trunc("submitted", "quarter"))
    )
    windows = (
        load_table(spark, data_dir, "fiscal_calendar")
        .filter("day(calendar_date) = 15 OR calendar_date = last_day(calendar_date)")
        .selectExpr(
            "trunc(calendar_date, 'quarter') AS window_start",
            "calendar_date AS window_end",
        )
    )
    # A quarter has six windows, so the join fans out each daily total to at most six rows.
    windowed = daily_totals.join(windows, "window_start").filter(
        "submitted <= window_end"
    )
    return windowed.groupBy("window_start", "window_end", "business_unit").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("er_number").alias("report_count"),
        money_sum("usd").alias("approved_usd"),
        expr("sum(if(fetched > window_end, lines, 0)) AS late_lines"),
    )


def _load_priced_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    lines = expense_lines(
        load_table(spark, data_dir, "expense_pages"),
        *columns,
        *PEER_GROUP_KEYS,
        "approved_amount_usd",
    )
    parsed = fill_dashes(lines, *PEER_GROUP_KEYS).select(
        *LINE_KEY, *columns, *PEER_GROUP_KEYS, approved_usd().alias("approved_usd")
    )
    return parsed.filter("approved_usd IS NOT NULL")


def expense_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per expense type and country, for setting spending limits.

    Each task builds a partial quantile sketch, so this scales to groups of any size. The sketch uses doubles, which
    cannot distinguish very large amounts a few cents apart, so a second pass resolves each estimate to a decimal.
    """
    lines = materialize(_load_priced_lines(spark, data_dir).drop(*LINE_KEY), "amounts")
    quantiles = percentile_approx(
        col("approved_usd").cast("double"),
        list(_QUANTILES.values()),
        _PERCENTILE_ACCURACY,
    )
    stats = lines.groupBy(*PEER_GROUP_KEYS).agg(
        count("*").alias("line_count"), quantiles.alias("estimates")
    )

    group_cols = [*PEER_GROUP_KEYS, "line_count"]
    exploded = lookup_join(lines, stats, PEER_GROUP_KEYS).select(
        "*", posexplode("estimates").alias("index", "estimate")
    )
    # All amounts below the estimate are aggregated into one row with a null amount.
    amount = expr("if(double(approved_usd) = estimate, approved_usd, NULL) AS amount")
    counts = (
        exploded.filter("double(approved_usd) <= estimate")
        .groupBy(*group_cols, "index", amount)
        .count()
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "index").orderBy("amount")
    ) - col("count")

    def resolve_quantile(index: int, quantile: float) -> Column:
        candidate = when(col("index") == index, col("amount"))
        return coalesce(
            F.max(when(col("before") < quantile * col("line_count"), candidate)),
            F.min(candidate),
        )

    quantile_cols = (
        resolve_quantile(index, q).alias(name)
        for index, (name, q) in enumerate(_QUANTILES.items())
    )
    return (
        counts.withColumn("before", preceding_count)
        .groupBy(*group_cols)
        .agg(*quantile_cols)
    )


def _peer_group_stats(lines: DataFrame) -> DataFrame:
    """Compute a robust ``centre`` and ``spread`` of log amounts per expense type and country.

    Estimates for small groups are shrunk toward those of their expense type.
    """

    def compute_quartiles(alias: str, *keys: str) -> DataFrame:
        # Rounding log amounts to 1% steps leaves at most 3,500 distinct values, keeping each group's histogram small.
        quartiles = percentile(F.round("size", 2), [0.25, 0.5, 0.75]).alias(alias)
        return lines.groupBy(*keys).agg(quartiles, count("*").alias(f"{alias}_lines"))

    joined = compute_quartiles("own", *PEER_GROUP_KEYS).join(
        compute_quartiles("wide", "expense_type"), "expense_type"
    )
    smoothed = f"zip_with(own, wide, (a, b) -> (own_lines * a + {_PRIOR_LINES} * b) / (own_lines + {_PRIOR_LINES})) AS q"
    spread = f"greatest((q[2] - q[0]) / {_NORMAL_IQR}, {_MIN_SPREAD}) AS spread"
    return joined.selectExpr(*PEER_GROUP_KEYS, smoothed).selectExpr(
        *PEER_GROUP_KEYS, "q[1] AS centre", spread
    )


def score_expenses(lines: DataFrame, threshold: float) -> DataFrame:
    """Add anomaly scores to materialized lines with ``employee_number``, ``PEER_GROUP_KEYS`` and ``approved_usd``."""
    log_amounts = lines.withColumn("size", log1p(F.abs("approved_usd")))
    peer_scores = lookup_join(
        log_amounts,
        materialize(_peer_group_stats(log_amounts), "norms"),
        PEER_GROUP_KEYS,
    )
    peer_scores = peer_scores.withColumn("peer_score", expr("(size - centre) / spread"))
    employee_stats = peer_scores.groupBy("employee_number").agg(
        F.sum("peer_score").alias("score_sum"), count("*").alias("lines")
    )
    # Use a leave-one-out baseline per employee, so an outlier cannot mask itself by shifting the baseline.
    baseline = f"coalesce((score_sum - peer_score) / (lines - 1 + {_PRIOR_LINES}), 0)"
    scored = lookup_join(
        peer_scores, employee_stats, "employee_number", "left"
    ).selectExpr(
        *lines.columns,
        "CAST(expm1(centre) AS DECIMAL(18, 2)) AS typical_usd",
        "round(peer_score, 4) AS peer_score",
        f"round(peer_score - {baseline}, 4) AS employee_score",
    )
    score = expr("greatest(round((peer_score + employee_score) / 2, 4), 0)")
    return scored.withColumns(
        {"anomaly_score": score, "needs_audit": score >= threshold}
    )


def expense_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Score each line with a valid amount by how unusually large it is, to select expense reports for audit.

    ``peer_score`` is the robust z-score of the log amount within its expense type and country;
    refunds are scored by absolute value. ``employee_score`` is that score minus the employee's own
    baseline. ``anomaly_score`` is the mean of the two, floored at 0, and ``needs_audit`` flags
    scores at or above ``threshold``.
    """
    lines = _load_priced_lines(spark, data_dir, "er_number", "employee_number")
    return score_expenses(materialize(lines, "expense-amounts"), threshold)
