"""Late-close risk prediction for reconciliations."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit

from ledgerloom.functions import fully_matches
from ledgerloom.operators import area_under_roc
from ledgerloom.plans.run import Run
from ledgerloom.sources import load_table
from ledgerloom.storage import materialize_observed

FEATURES = ("format_name", "balance_buckets", "preparer", "auto_reconciled")

# L2 regularization strength, as a number of cases. Shrinks preparers with little history toward the mean.
_PRIOR_CASES = 2.0

# Size of the hashed feature vector, independent of data volume.
NUM_HASH_FEATURES = 1 << 16


def _with_features(cases: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(cases)


def fit_late_model(training_df: DataFrame, cases: int) -> LogisticRegressionModel:
    """Fit a logistic regression on hashed categorical features, aggregating identical cases into weighted rows."""
    weighted_df = training_df.groupBy(
        *FEATURES, expr("double(was_late) AS label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_CASES / cases,
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(_with_features(weighted_df))


def score_late_risk(
    cases: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``late_probability``, defaulting to 0.5 when there is no trained model."""
    if model is None:
        return cases.withColumn("late_probability", lit(0.5))
    scored_df = model.transform(_with_features(cases))
    return scored_df.select(
        *cases.columns,
        F.round(vector_to_array("probability")[1], 6).alias("late_probability"),
    )


def reconciliation_late_risk(
    spark: SparkSession,
    data_dir: str,
    first_scored_period: str = "202409",
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of closing late for each reconciliation from ``first_scored_period`` onward.

    The model is trained on earlier months only. It is saved along with its ROC AUC on the
    scored months.
    """
    run = Run.start(spark, "reconciliation_late_risk", out_dir)
    is_historical = col("period_name") < first_scored_period
    is_training_row = is_historical & isnotnull("was_late")
    cases, metrics = materialize_observed(
        load_table(spark, data_dir, "recon_export")
        .filter(fully_matches("period_name", "[0-9]{6}"))
        .select("period_name", "reconciliation_id", *FEATURES, "timeliness")
        .distinct()
        .withColumn(
            "was_late",
            expr("CASE timeliness WHEN 'Late' THEN true WHEN 'On Time' THEN false END"),
        )
        .drop("timeliness"),
        "cases",
        cases=count_if(is_training_row),
    )
    model = None
    if metrics["cases"]:
        with run.output("model") as model_dir:
            fit_late_model(cases.filter(is_training_row), **metrics).save(model_dir)
        # Reload the model to drop its training summary, which would otherwise be serialized into tasks.
        model = LogisticRegressionModel.load(model_dir)
    scored_df = run.store(
        score_late_risk(cases.filter(~is_historical), model), "scores"
    )
    run.store(area_under_roc(scored_df, "late_probability", "was_late"), "quality")
    return scored_df
