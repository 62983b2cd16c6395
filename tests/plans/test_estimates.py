"""Validate approximate aggregates, fuzzy matching and models against exact results or held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from ledgerloom.plain_sql import plain_sql
from ledgerloom.plans.counterparties.screening import counterparty_fuzzy_match
from ledgerloom.plans.expenses.analysis import (
    expense_amount_percentiles,
    expense_anomaly_scores,
)
from ledgerloom.plans.ledger.categories import (
    fit_category_model,
    ledger_category_model,
    suggest_categories,
)
from ledgerloom.plans.ledger.forecast import payables_forecast
from ledgerloom.plans.ledger.spend import ledger_distinct_counts
from ledgerloom.plans.reconciliation.risk import (
    reconciliation_late_risk,
    score_late_risk,
)
from ledgerloom.sinks import current_periods, read_periods
from ledgerloom.storage import materialize
from tests.inputs import ARRIVAL_TIME, make_expense_page, make_ledger_file
from tests.support import assert_rows_equal, connect_duckdb, edit_distance, make_df


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


def get_saved_path(spark, out_dir, output_name):
    [path] = current_periods(spark, f"{out_dir}/{output_name}").values()
    return path


def test_percentiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""SELECT coalesce(texts['Expense Type'], '-'), coalesce(texts['Employee Country'], '-'),
            list_sort(list(usd))
        FROM ({plain_sql("expense_lines")}) WHERE usd IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        (expense_type, country): amounts
        for expense_type, country, amounts in connect_duckdb(data_dir)
        .execute(query)
        .fetchall()
    }
    result = expense_amount_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in result} == {
        group: len(amounts) for group, amounts in amounts_by_group.items()
    }
    for row in result:
        amounts, tolerance = amounts_by_group[row[:2]], 0.005 * row.line_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank - tolerance
                <= quantile * row.line_count
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, large_data):
    query = f"""SELECT fiscal_year, coalesce(unit, 'All'), unit IS NULL, count(*),
            count(DISTINCT je_number), count(DISTINCT ap_vendor_number), count(DISTINCT po_number)
        FROM (SELECT *, coalesce(business_unit_id, '-') AS unit FROM ({plain_sql("journal_rows")}))
        GROUP BY GROUPING SETS ((fiscal_year, unit), (fiscal_year))"""
    exact_counts = {
        row[:4]: row[4:] for row in connect_duckdb(large_data).execute(query).fetchall()
    }
    approx_counts = {
        row[:4]: row[4:] for row in ledger_distinct_counts(spark, large_data).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, estimates in approx_counts.items():
        assert estimates == pytest.approx(exact_counts[key], rel=0.05, abs=2)


def test_distinct_counts_distinguish_empty_from_null_and_unit_named_all_from_total(
    spark, data
):
    lines = [
        {"business_unit_id": "All", "je_number": ""},
        {"je_number": ""},
        {"je_number": "1"},
    ]
    data.add("ledger_export", make_ledger_file("a", lines))
    assert_rows_equal(
        ledger_distinct_counts(spark, data.path),
        [
            (2024, "All", False, 1, 1, 0, 0),
            (2024, "-", False, 2, 2, 0, 0),
            (2024, "All", True, 3, 2, 0, 0),
        ],
    )


def test_fuzzy_match_finds_every_pair(spark, data_dir):
    def fetch_match_keys(query):
        names = connect_duckdb(data_dir).execute(query).fetchall()
        return {
            key
            for (name,) in names
            if len(key := "".join(filter(str.isalpha, (name or "").lower()))) >= 8
        }

    company_keys = fetch_match_keys("SELECT company_name FROM counterparties")
    vendor_keys = fetch_match_keys(
        f"SELECT ap_vendor_name FROM ({plain_sql('journal_rows')})"
    )
    pairs = [
        (a, b, edit_distance(a, b))
        for a in company_keys
        for b in vendor_keys
        if abs(len(a) - len(b)) <= 2
    ]
    expected = [pair for pair in pairs if pair[2] in (1, 2)]
    assert expected
    assert_rows_equal(counterparty_fuzzy_match(spark, data_dir), expected)


def test_forecast_outperforms_mean_baseline(spark, large_data, out_dir):
    rows = payables_forecast(spark, large_data, out_dir=out_dir).collect()
    assert {row.period_name for row in rows} == {"202409", "202410", "202411"}
    forecast_error, baseline_error = (
        sum(abs(row[col_index] - float(row.actual_usd)) for row in rows)
        for col_index in (2, 3)
    )
    assert forecast_error <= 0.9 * baseline_error
    metrics = spark.read.parquet(
        get_saved_path(spark, out_dir, "payables_forecast/forecasts") + "/quality"
    ).first()
    assert metrics.error_ratio == pytest.approx(forecast_error / baseline_error)


def test_forecast_ignores_holdout_months_and_handles_short_irregular_history(
    spark, data
):
    def make_spend_line(period, amount, category="Travel"):
        return {
            "period_name": period,
            "measure_value": amount,
            "acct_category": category,
            "union_source": "AP",
        }

    history = [
        make_spend_line("202407", "10"),
        make_spend_line("202408", "-30"),
        make_spend_line("202408", "x", "Events"),
        make_spend_line("202413", "99"),
    ]
    data.add("ledger_export", make_ledger_file("past", history))
    before = payables_forecast(spark, data.path).collect()
    assert all(math.isfinite(row.forecast_usd) for row in before)
    baselines = {
        (row.acct_category, row.baseline_usd, row.actual_usd) for row in before
    }
    assert baselines == {("Travel", -10, 0), ("Events", 0, 0)}

    data.add(
        "ledger_export",
        make_ledger_file(
            "later",
            [make_spend_line("202410", "5000"), make_spend_line("202409", "1", "New")],
        ),
    )
    after = payables_forecast(spark, data.path).collect()
    assert_rows_equal([row[:4] for row in after], [row[:4] for row in before])
    assert [row[:2] for row in after if row.actual_usd] == [("Travel", "202410")]


def test_forecast_captures_trend_and_seasonality_despite_outliers_and_empty_months(
    spark, data
):
    def expected_spend(month_index):
        return (1000 + 20 * month_index) * (2 if month_index % 3 == 2 else 1)

    lines = [
        {
            "period_name": f"{2023 + n // 12}{n % 12 + 1:02}",
            "measure_value": str(expected_spend(n)),
            "acct_category": category,
        }
        for n in range(20)
        for category in "ABCDEF"
    ]
    lines.append(
        {"period_name": "202311", "measure_value": "5,000,000", "acct_category": "A"}
    )
    lines.append(
        {"period_name": "202212", "measure_value": "junk", "acct_category": "A"}
    )
    lines.append({"period_name": "190001", "measure_value": "-5", "acct_category": "C"})
    data.add("ledger_export", make_ledger_file("past", lines), union_source="AP")
    forecasts = (
        payables_forecast(spark, data.path)
        .filter("acct_category = 'B'")
        .orderBy("period_name")
        .collect()
    )
    assert [row.forecast_usd for row in forecasts] == pytest.approx(
        [expected_spend(n) for n in (20, 21, 22)], rel=0.15
    )


def test_category_model_meets_accuracy_threshold_and_can_be_reloaded(
    spark, data_dir, out_dir
):
    rows = ledger_category_model(spark, data_dir, out_dir=out_dir).collect()
    query = f"SELECT source_file, row_ord, acct_category FROM ({plain_sql('usd_lines')}) WHERE fiscal_year >= 2024"
    assert_rows_equal(
        [row[:3] for row in rows], connect_duckdb(data_dir).execute(query).fetchall()
    )
    assert all(row.predicted_category and 0 <= row.confidence <= 1 for row in rows)
    is_correct = [
        row.acct_category == row.predicted_category for row in rows if row.acct_category
    ]
    assert sum(is_correct) / len(is_correct) >= 0.7
    assert read_periods(
        spark, f"{out_dir}/ledger_category_model/quality"
    ).first().accuracy == sum(is_correct) / len(is_correct)

    model_df = spark.read.parquet(
        get_saved_path(spark, out_dir, "ledger_category_model/model")
    )
    schema = "je_line_description string, ap_vendor_number string"
    lines_df = make_df(spark, [("Radio Spot", "new"), ("RADIO SPOT", "new")], schema)
    first, second = suggest_categories(lines_df, model_df).collect()
    assert first[2:] == second[2:]


def test_category_model_uses_rare_vendor_in_large_vocabulary(spark):
    description_expr = "array_join(transform(sequence(0, 99), n -> 'w' || (id DIV 2 * 100 + n)), ' ') AS je_line_description"
    parity_exprs = [
        f"string(id % 2) AS {name}" for name in ("ap_vendor_number", "acct_category")
    ]
    common_df = spark.range(6000).selectExpr(description_expr, *parity_exprs)
    rare_df = make_df(
        spark,
        [(None, "rare", "1"), (None, "other", "0")],
        common_df.schema.toDDL().replace(" NOT NULL", ""),
    )
    predictions_df = suggest_categories(
        rare_df, materialize(fit_category_model(common_df.union(rare_df)), "model")
    )
    expected = [("rare", "1", 0.75), ("other", "0", 0.75)]
    assert_rows_equal(
        predictions_df.select("ap_vendor_number", "predicted_category", "confidence"),
        expected,
    )


def test_percentiles_preserve_precision_of_fifteen_digit_amounts(spark, data):
    amounts = (
        ["123456789012345.68"] * 60
        + ["123456789012345.69"] * 35
        + ["123456789012345.70"] * 5
    )
    lines = [{"Approved Amount (USD)": amount} for amount in amounts]
    data.add("expense_pages", [make_expense_page(1, 1, ARRIVAL_TIME, lines)])
    assert_rows_equal(
        expense_amount_percentiles(spark, data.path),
        [("-", "-", 100, *map(Decimal, sorted(set(amounts))))],
    )


def test_category_model_predicts_null_without_training_rows(spark, data):
    data.add("ledger_export", make_ledger_file("new", [{"acct_category": "Travel"}]))
    assert_rows_equal(
        ledger_category_model(spark, data.path), [("new", 1, "Travel", None, None)]
    )
    data.add(
        "ledger_export",
        make_ledger_file("old", [{"acct_category": "Events"}], fiscal_year=2023),
    )
    assert_rows_equal(
        ledger_category_model(spark, data.path), [("new", 1, "Travel", "Events", 1.0)]
    )


def test_late_risk_ranks_late_reconciliations_higher(spark, data_dir, out_dir):
    result_df = reconciliation_late_risk(spark, data_dir, out_dir=out_dir)
    rows = result_df.collect()
    late_scores, on_time_scores = (
        [row.late_probability for row in rows if row.was_late is label]
        for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in late_scores for b in on_time_scores)
        / len(late_scores)
        / len(on_time_scores)
    )
    assert auc >= 0.68
    assert all(
        0 <= row.late_probability <= 1 and row.period_name >= "202409" for row in rows
    )
    metrics = read_periods(spark, f"{out_dir}/reconciliation_late_risk/quality").first()
    assert metrics.auc == pytest.approx(auc, abs=1e-12)
    model = LogisticRegressionModel.load(
        get_saved_path(spark, out_dir, "reconciliation_late_risk/model")
    )
    assert_rows_equal(score_late_risk(result_df.drop("late_probability"), model), rows)


def test_late_risk_handles_empty_and_single_class_training_data(spark, data):
    data.add(
        "recon_export",
        [{"period_name": "202410", "timeliness": "Late"}, {"period_name": "2024-10"}],
    )
    assert [
        row.late_probability
        for row in reconciliation_late_risk(spark, data.path).collect()
    ] == [0.5]
    data.add("recon_export", [{"period_name": "202401", "timeliness": "On Time"}])
    [row] = reconciliation_late_risk(spark, data.path).collect()
    assert 0 <= row.late_probability < 0.5


def test_anomaly_scores_detect_injected_outlier(spark, data):
    def make_expense_line(employee, expense_type, amount):
        return {
            "Employee Number": employee,
            "Expense Type": expense_type,
            "Approved Amount (USD)": f"{amount:.2f}",
        }

    rng = random.Random(7)
    lines = [
        make_expense_line(f"{n % 20}", "Meals", rng.lognormvariate(3.5, 0.3))
        for n in range(200)
    ]
    lines += [
        make_expense_line(f"{n % 20}", "Airfare", rng.lognormvariate(6.7, 0.3))
        for n in range(200)
    ]
    lines += [make_expense_line("host", "Meals", 80 + n) for n in range(15)]
    lines += [
        make_expense_line("3", "Meals", 900),
        make_expense_line("4", "Meals", 85),
        make_expense_line(None, None, 0),
        {"Approved Amount (USD)": "n/a"},
    ]
    data.add("expense_pages", [make_expense_page(1, 1, datetime(2024, 5, 1), lines)])

    rows = sorted(
        expense_anomaly_scores(spark, data.path).collect(),
        key=lambda row: -row.anomaly_score,
    )
    assert len(rows) == len(lines) - 1
    assert (rows[0].expense_type, rows[0].approved_usd, rows[0].needs_audit) == (
        "Meals",
        900,
        True,
    )
    assert sum(row.needs_audit for row in rows) <= 4
    same_amount_scores = {
        row.employee_number: row.anomaly_score for row in rows if row.approved_usd == 85
    }
    assert same_amount_scores["4"] > same_amount_scores["host"]
