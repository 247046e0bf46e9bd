import numpy as np
import pytest

from tests.support import collect_by_key, pairwise_auc, table
from tillmark.operators import evaluation

SCORED_SCHEMA = "model string, score double, future_churn int"


def test_metrics_match_reference_formulas(spark, as_on_a_cluster):
    rng = np.random.default_rng(5)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.random(900).round(2))
    labels = (rng.random(900) < scores).astype(int)
    metrics = evaluation.metrics(
        table(spark, [("m", *pair) for pair in zip(scores, labels)], SCORED_SCHEMA)
    ).first()
    precision = labels[scores > 0.5].mean()
    recall = (scores[labels == 1] > 0.5).mean()
    assert metrics.roc_auc == pytest.approx(pairwise_auc(scores, labels))
    assert metrics.pr_auc == pytest.approx(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
    assert metrics[-3:] == pytest.approx(
        (precision, recall, 2 / (1 / precision + 1 / recall))
    )


def test_metrics_handle_constant_scores_and_single_class_labels(spark):
    rows = [
        ("constant", 0.5, 0),
        ("constant", 0.5, 1),
        ("no_churn", 0.9, 0),
        ("all_churn", 0.9, 1),
    ]
    metrics_by_model = collect_by_key(
        evaluation.metrics(table(spark, rows, SCORED_SCHEMA)), "model"
    )
    assert metrics_by_model["constant"][3:] == (0.5, 0.5, 0, 0, 0)
    assert metrics_by_model["no_churn"][3:] == (None, 0, 0, 0, 0)
    assert metrics_by_model["all_churn"][3:] == (None, 1, 1, 1, 1)
