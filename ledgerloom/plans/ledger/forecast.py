"""Forecast payables by spend category.

Spend is modelled as a category's share of a total with a linear trend and seasonality within each
fiscal quarter, whose last month is longer and busier. Trend and seasonality are fitted across all
categories, because a single category's monthly history is too short and too noisy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile,
    when,
)

from ledgerloom.functions import MONEY_TOTAL, fully_matches, money_sum
from ledgerloom.plans.ledger.journal import usd_lines
from ledgerloom.plans.run import Run
from ledgerloom.sinks import replacing_period
from ledgerloom.storage import materialize, store

MONTHS_AHEAD = 3

# Exponential decay for estimating a category's share: each month's weight relative to the following month.
_DECAY_RATE = 0.9

# A month is an outlier if it lies this many interquartile ranges outside its category's quartiles.
_OUTLIER_THRESHOLD = 3

# Strength, in months, of the prior that shrinks trend and seasonality towards flat to stabilize short histories.
_PRIOR_MONTHS = 0.25

# A month gets zero weight if its residual exceeds both six times the median absolute residual and this
# fraction of the median monthly total.
_MIN_CLIP_RADIUS = 0.7


def _to_month_index(period: str) -> int:
    return int(period[:4]) * 12 + int(period[4:]) - 1


def fit_monthly_totals(
    totals: dict[int, float], future_months: list[int]
) -> tuple[dict[int, float], list[int]]:
    """Return the expected totals for observed months and ``future_months``, and the list of outlier months.

    Expected totals are relative to the median non-zero month. The fit is iteratively reweighted with Tukey's
    biweight; zero, negative and extreme months get zero weight so they do not bias the other estimates.
    """
    if not totals:
        return dict.fromkeys(future_months, 1.0), []
    months = np.array(list(totals))
    amounts = np.array(list(totals.values()))
    median_total = np.median(amounts[amounts != 0]) if amounts.any() else 0
    scaled = amounts / median_total if median_total else np.ones(len(months))
    centre, level, slope, seasonal = np.median(months), 1.0, 0.0, np.ones(3)

    def trend(month: np.ndarray) -> np.ndarray:
        return np.maximum(level + slope * (month - centre), 0.1)

    for _ in range(8):
        residuals = np.abs(scaled - trend(months) * seasonal[months % 3])
        weights = np.maximum(
            1 - (residuals / max(6 * np.median(residuals), _MIN_CLIP_RADIUS)) ** 2, 0
        ) ** 2 * (scaled > 0)
        design = (
            np.c_[np.ones(len(months)), months - centre] * seasonal[months % 3, None]
        )
        normal_matrix = design.T * weights @ design + _PRIOR_MONTHS * np.diag(
            [0.01, 20]
        )
        level, slope = np.linalg.solve(
            normal_matrix, design.T * weights @ scaled + [0.01 * _PRIOR_MONTHS, 0]
        )
        sum_xy, sum_xx = (
            np.bincount(months % 3, weights * trend(months) * values, 3)
            for values in (scaled, trend(months))
        )
        seasonal = (sum_xy + _PRIOR_MONTHS) / (sum_xx + _PRIOR_MONTHS)
    all_months = np.r_[months, future_months].astype(int)
    return (
        dict(
            zip(
                all_months.tolist(),
                (trend(all_months) * seasonal[all_months % 3]).tolist(),
            )
        ),
        months[weights == 0].tolist(),
    )


def _with_winsorized_spend(history: DataFrame) -> DataFrame:
    """Add ``usual_usd``: ``actual_usd`` clipped to its category's quartile-based outlier bounds."""
    quartiles = percentile("actual_usd", [0.25, 0.75]).over(
        Window.partitionBy("acct_category")
    )
    margin = f"{_OUTLIER_THRESHOLD} * greatest(q[1] - q[0], abs(q[1]) / 2)"
    winsorized = expr(
        f"least(greatest(actual_usd, q[0] - {margin}), q[1] + {margin})"
    ).cast(MONEY_TOTAL)
    return history.withColumn("q", quartiles).withColumn("usual_usd", winsorized)


def forecast_categories(monthly: DataFrame, last_period: str) -> DataFrame:
    """Return the forecast, baseline and actual spend for each category and forecast month.

    ``monthly`` should be materialized and contain ``acct_category``, ``period_name`` and ``actual_usd``.
    """
    history = _with_winsorized_spend(monthly.filter(col("period_name") <= last_period))
    # Safe to collect: one row per month of history, regardless of ledger size.
    period_totals = history.groupBy("period_name").agg(F.sum("usual_usd")).collect()
    totals = {
        _to_month_index(period): float(total) for period, total in sorted(period_totals)
    }
    last_month = _to_month_index(last_period)
    future_months = list(range(last_month + 1, last_month + 1 + MONTHS_AHEAD))
    expected, outlier_months = fit_monthly_totals(totals, future_months)

    inlier_months = totals.keys() - outlier_months
    latest_inlier = max(inlier_months, default=last_month)
    weighted_total = (
        sum(
            _DECAY_RATE ** (latest_inlier - month) * expected[month]
            for month in sorted(inlier_months)
        )
        or 1.0
    )
    month_index = expr(
        "int(left(period_name, 4)) * 12 + int(right(period_name, 2)) - 1"
    )
    weighted_usd = when(month_index.isin(outlier_months), 0).otherwise(
        F.pow(_DECAY_RATE, latest_inlier - month_index) * col("usual_usd")
    )
    categories = history.groupBy("acct_category").agg(
        (F.sum(weighted_usd) / weighted_total).alias("share"),
        (F.sum("actual_usd").cast("double") / max(len(totals), 1)).alias(
            "baseline_usd"
        ),
    )
    periods = lit([f"{month // 12:04d}{month % 12 + 1:02d}" for month in future_months])
    expected_by_period = explode(
        map_from_arrays(periods, lit([expected[month] for month in future_months]))
    )
    forecasts = categories.select(
        "*", expected_by_period.alias("period_name", "expected")
    )
    return forecasts.join(monthly, ["acct_category", "period_name"], "left").selectExpr(
        "acct_category",
        "period_name",
        "round(share * expected, 2) AS forecast_usd",
        "baseline_usd",
        "coalesce(actual_usd, 0) AS actual_usd",
    )


def payables_forecast(
    spark: SparkSession,
    data_dir: str,
    last_period: str = "202408",
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast the three fiscal months after ``last_period`` from payables up to and including that period.

    Each forecast row includes a monthly-average baseline and the actual spend, where available.
    The total absolute errors of the forecast and the baseline are stored with the forecasts.
    """
    monthly = (
        usd_lines(spark, data_dir)
        .filter("union_source = 'AP' AND acct_category IS NOT NULL")
        .filter(fully_matches("period_name", "[0-9]{4}(0[1-9]|1[0-2])"))
        .groupBy("acct_category", "period_name")
        .agg(money_sum("usd").alias("actual_usd"))
    )
    forecasts = forecast_categories(
        materialize(monthly, "monthly-payables"), last_period
    )
    path = Run.start(spark, "payables_forecast", out_dir).path("forecasts")
    with replacing_period(spark, path, "last_period", last_period) as folder:
        stored = store(forecasts, f"{folder}/table")
        errors = stored.selectExpr(
            "sum(abs(forecast_usd - actual_usd)) AS forecast_error",
            "sum(abs(baseline_usd - actual_usd)) AS baseline_error",
        )
        store(
            errors.selectExpr(
                "*", "try_divide(forecast_error, baseline_error) AS error_ratio"
            ),
            f"{folder}/quality",
        )
    return stored
