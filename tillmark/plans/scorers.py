"""Jobs that evaluate logged churn scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import evaluation, outcomes, sketches
from tillmark.sources.inputs import Inputs


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged scores whose 90-day outcome window has closed, with the observed churn label."""
    inputs = Inputs(spark, data_dir)
    return outcomes.with_outcomes(
        outcomes.get_latest_valid_scores(inputs.score_log()), inputs.transactions()
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by exact ROC-AUC, average precision, precision, recall and F1."""
    return evaluation.reported_metrics(score_outcomes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(score_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, with averages and accuracy."""
    return evaluation.classification_report(score_outcomes(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall curves for threshold selection."""
    return evaluation.curve_points(score_outcomes(spark, data_dir))


def approx_monthly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC-AUC to detect performance degradation."""
    return sketches.monthly_roc_auc(score_outcomes(spark, data_dir))
