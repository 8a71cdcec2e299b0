"""Shared training and scoring helpers for the forecasting models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit


def assemble_features(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML estimators."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)


def fit_predict_probability(
    train_df: DataFrame,
    holdout_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression on boolean ``label_col`` and add ``probability`` to ``holdout_df``.

    Falls back to a smoothed base rate if either class is missing from the training data.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return holdout_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    labelled = assemble_features(train_df, feature_cols).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(labelled)
    scored = model.transform(assemble_features(holdout_df, feature_cols))
    return scored.select(
        *holdout_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_classifier(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the example count, positive count, Brier score and ROC AUC.

    The AUC is null unless both classes are present.
    """
    predictions = scored.select(
        col(label_col).cast("double").alias("label"), "probability"
    )
    metrics = predictions.agg(
        count("*").alias("examples"),
        count_if(col("label") == 1).alias("positives"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    )
    counts, auc = metrics.first(), None
    if 0 < counts.positives < counts.examples:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
    return metrics.withColumn("area_under_roc", lit(auc).cast("double"))
