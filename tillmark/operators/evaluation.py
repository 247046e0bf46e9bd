"""Exact evaluation metrics for churn models.

Inputs have ``model``, ``score`` and ``future_churn`` columns, and all models are evaluated together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from tillmark.functions.numbers import ratio_or_zero
from tillmark.operators.ranking import with_running_sums

THRESHOLD = 0.5
METRICS = ("roc_auc", "pr_auc", "precision", "recall", "f1")
REPORTED_DECIMALS = 4
CLASSES = (0, 1)


def prediction(score: Column) -> Column:
    """Predict 1 for a score strictly above the threshold and 0 for a score at or below it."""
    return (score > THRESHOLD).cast("int")


def curve_points(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per model and distinct score."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _count_by_threshold(scored).select(
        "model",
        col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "total_positives").alias("tpr"),
        try_divide(fp, "total_negatives").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def metrics(scored: DataFrame) -> DataFrame:
    """Compute unrounded ROC-AUC, stepwise average precision, and churn-class precision, recall and F1."""
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    y_pred = prediction(col("score"))
    precision_at_threshold = tp / (tp + col("running_negatives"))
    churn_metrics = class_metrics(
        F.sum(y_pred * positives),
        F.sum(y_pred * (positives + negatives)),
        F.sum(positives),
    )
    return (
        _count_by_threshold(scored)
        .groupBy("model")
        .agg(
            F.sum(positives + negatives).alias("scored_rows"),
            F.sum(positives).alias("positives"),
            roc_auc_from_counts(positives, negatives, tp).alias("roc_auc"),
            ratio_or_zero(
                F.sum(positives * precision_at_threshold), F.sum(positives)
            ).alias("pr_auc"),
            *[metric.alias(name) for name, metric in churn_metrics.items()],
        )
    )


def reported_metrics(scored: DataFrame) -> DataFrame:
    """Return ``metrics`` rounded for reporting."""
    return metrics(scored).withColumns(
        {name: F.round(name, REPORTED_DECIMALS) for name in METRICS}
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the four confusion matrix cells for each model, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("row_count"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _confusion_counts(scored).select("model", inline(array(*cells)))


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    support = [
        _confusion_cell(actual, 0) + _confusion_cell(actual, 1) for actual in CLASSES
    ]
    total = support[0] + support[1]
    retained, churned = [
        class_metrics(
            _confusion_cell(c, c),
            _confusion_cell(0, c) + _confusion_cell(1, c),
            support[c],
        )
        for c in CLASSES
    ]

    def build_row(label: str, values: dict[str, Column], count: Column) -> Column:
        return struct(
            lit(label).alias("label"),
            *[m.alias(n) for n, m in values.items()],
            count.alias("support"),
        )

    rows = array(
        build_row("0", retained, support[0]),
        build_row("1", churned, support[1]),
        build_row(
            "macro avg",
            {name: (retained[name] + churned[name]) / 2 for name in retained},
            total,
        ),
        build_row(
            "weighted avg",
            {
                n: (retained[n] * support[0] + churned[n] * support[1]) / total
                for n in retained
            },
            total,
        ),
    )
    return _confusion_counts(scored).select(
        "model",
        inline(rows),
        ((_confusion_cell(0, 0) + _confusion_cell(1, 1)) / total).alias("accuracy"),
    )


def class_metrics(
    true_positives: Column, predicted_count: Column, actual_count: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class from its counts; undefined metrics default to 0."""
    return {
        "precision": ratio_or_zero(true_positives, predicted_count),
        "recall": ratio_or_zero(true_positives, actual_count),
        "f1": ratio_or_zero(2 * true_positives, predicted_count + actual_count),
    }


def roc_auc_from_counts(
    positives: Column, negatives: Column, positives_at_or_above: Column
) -> Column:
    """Aggregate per-score class counts into ROC-AUC; null if either class is missing."""
    concordant_pairs = F.sum(negatives * (positives_at_or_above - positives / 2))
    return try_divide(
        concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
    )


def _count_by_threshold(scored: DataFrame) -> DataFrame:
    """Count each class at, and at or above, each distinct score. Aggregating first collapses ties of any size."""
    counts = scored.groupBy("model", "score").agg(
        count_if(col("future_churn") == 1).alias("positives"),
        count_if(col("future_churn") == 0).alias("negatives"),
    )
    return with_running_sums(counts, "model", desc("score"), ["positives", "negatives"])


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"actual_{actual}_predicted_{predicted}")


def _confusion_counts(scored: DataFrame) -> DataFrame:
    y_true = col("future_churn")
    y_pred = prediction(col("score"))
    counts = [
        count_if((y_true == actual) & (y_pred == predicted)).alias(
            f"actual_{actual}_predicted_{predicted}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return scored.groupBy("model").agg(*counts)
