"""Predict a journal line's spend category from its description and vendor.

The naive Bayes model is stored as a table of terms and applied with a join, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
)

from ledgerloom.operators import append_pages, lookup_join
from ledgerloom.plans.ledger.journal import usd_lines
from ledgerloom.plans.run import BUSINESS_DATE, Run
from ledgerloom.storage import materialize

_SMOOTHING = 0.5

# Sentinel term added to every line. Its model rows hold the category-level parameters.
_PRIOR_TERM = ""


def _with_terms(lines: DataFrame) -> DataFrame:
    """Add ``terms``: distinct description tokens, the vendor and the prior term. A null vendor gets its own term."""
    tokens = regexp_extract_all(
        lower(coalesce("je_line_description", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    vendor = concat_ws("", lit("vendor:"), "ap_vendor_number")
    return lines.withColumn(
        "terms", concat(array_distinct(tokens), array(vendor, lit(_PRIOR_TERM)))
    )


def fit_category_model(lines: DataFrame) -> DataFrame:
    """Fit the model, returning one row per observed ``term`` and ``acct_category`` pair with its ``weight``.

    The empty term holds a category's log prior and, in ``per_term``, the normalization penalty applied for each
    in-vocabulary term of a line. ``known`` is 1 on exactly one row of every other term. Training examples are
    deduplicated so that a recurring journal does not dominate its category.
    """
    examples = (
        _with_terms(lines.filter("acct_category IS NOT NULL"))
        .select("acct_category", "terms")
        .distinct()
    )
    pairs = examples.select(explode("terms").alias("term"), "acct_category")
    counts = materialize(pairs.groupBy("term", "acct_category").count(), "term-counts")
    is_feature = col("term") != _PRIOR_TERM
    count = col("count")
    vocab_size = counts.filter(is_feature).select("term").distinct().count()

    is_first = (
        row_number().over(Window.partitionBy("term").orderBy("acct_category")) == 1
    )
    weights = counts.filter(is_feature).withColumns(
        {"weight": log1p(count / _SMOOTHING), "known": is_first.cast("int")}
    )
    priors = counts.groupBy("acct_category").agg(
        lit(_PRIOR_TERM).alias("term"),
        log(F.sum(when(~is_feature, count))).alias("weight"),
        -log(F.sum(when(is_feature, count)) / _SMOOTHING + vocab_size),
    )
    return append_pages(
        weights.drop("count"),
        priors.toDF("acct_category", "term", "weight", "per_term"),
    ).fillna(0)


def suggest_categories(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and its ``confidence``; both are null if the stored ``model`` is empty.

    Identical inputs are scored once. Weights are summed as decimals so the result is independent of row order.
    """
    keyed = _with_terms(lines).withColumn(
        "_input", unhex(md5(array_join("terms", " ")))
    )
    input_terms = (
        keyed.select("_input", "terms")
        .distinct()
        .select("_input", explode("terms").alias("term"))
    )
    sum_exprs = (
        F.sum(col(name).cast("decimal(18, 9)")).alias(name)
        for name in ("weight", "per_term", "known")
    )
    per_category = (
        input_terms.join(model, "term")
        .groupBy("_input", "acct_category")
        .agg(*sum_exprs)
    )
    candidates = sort_array(
        collect_list(struct("acct_category", "weight", "per_term"))
    ).alias("choices")
    per_input = per_category.groupBy("_input").agg(
        candidates, F.sum("known").cast("double").alias("known")
    )
    scores_expr = "transform(choices, choice -> choice.weight + known * choice.per_term) AS scores"
    predictions = per_input.selectExpr(
        "*", scores_expr, "array_max(scores) AS best"
    ).selectExpr(
        "_input",
        "choices[array_position(scores, best) - 1].acct_category AS predicted_category",
        "round(1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)), 6) AS confidence",
    )
    return lookup_join(keyed.drop("terms"), predictions, "_input", "left").drop(
        "_input"
    )


def ledger_category_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_year: int = BUSINESS_DATE.year,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict a category for each line from ``first_scored_year`` on, to help fix missing or incorrect labels.

    The model is trained on earlier years only. It is saved along with its accuracy on the scored lines.
    """
    run = Run.start(spark, "ledger_category_model", out_dir)
    lines = usd_lines(spark, data_dir)
    is_train = col("fiscal_year") < first_scored_year
    scored = suggest_categories(
        lines.filter(~is_train),
        run.store(fit_category_model(lines.filter(is_train)), "model"),
    )
    predictions = run.store(
        scored.select(
            "source_file",
            "row_ord",
            "acct_category",
            "predicted_category",
            "confidence",
        ),
        "suggestions",
    )
    accuracy_expr = "avg(int(acct_category = predicted_category)) AS accuracy"
    run.store(
        predictions.selectExpr("count(acct_category) AS labelled_lines", accuracy_expr),
        "quality",
    )
    return predictions
