"""Churn model tests. Most ensembles use few trees to exercise the same code paths in seconds."""

import json
import threading
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from tests.brute_force import exact_logistic_probabilities
from tests.support import pairwise_auc
from tillmark.operators.splitting import TemporalSplit
from tillmark.plans import churn
from tillmark.plans.upstream import churn_panel


def to_sorted_pandas(df):
    return df.toPandas().sort_values(["t0", "customer_id"], ignore_index=True)


@pytest.fixture(scope="module")
def panel(spark, medium_shop):
    return churn_panel(spark, medium_shop)


@pytest.fixture(scope="module")
def split(panel):
    return TemporalSplit.of(panel)


def test_full_grid_search_meets_min_auc_for_every_model_family(spark, medium_shop):
    trials = churn.churn_grid_search(spark, medium_shop).collect()
    best_aucs = [trial.val_roc_auc for trial in trials if trial.is_best]
    assert len(trials) == 18 and len(best_aucs) == 3 and min(best_aucs) >= 0.68


@pytest.mark.parametrize(
    "job", [churn.churn_random_forest, churn.churn_gradient_boosting]
)
def test_full_size_ensembles_meet_min_auc_on_holdout(spark, medium_shop, job):
    scored_pdf = job(spark, medium_shop).toPandas()
    assert (
        len(scored_pdf) >= 2000
        and pairwise_auc(scored_pdf.probability, scored_pdf.future_churn) >= 0.68
    )


def test_fits_and_scores_with_high_cardinality_region(panel, split):
    region = (xxhash64("t0", "customer_id", "copy") % 10_000).cast("string")
    expanded_df = panel.withColumn(
        "copy", explode(sequence(lit(1), lit(12)))
    ).withColumn("region", region)
    model = churn.fit_on_train_and_val(expanded_df, churn.LOGISTIC_REGRESSION)
    scored_pdf = model.score(split.test.of(expanded_df).filter("copy = 1")).toPandas()
    assert len(model.encoding.labels["region"]) > 19_500
    assert pairwise_auc(scored_pdf.probability, scored_pdf.future_churn) > 0.68


def test_logistic_regression_converges_to_exact_solution(
    spark, medium_shop, panel, split
):
    actual = to_sorted_pandas(churn.churn_logistic_regression(spark, medium_shop))
    expected = exact_logistic_probabilities(
        to_sorted_pandas(split.before_test.of(panel)),
        to_sorted_pandas(split.test.of(panel)),
    )
    assert actual.probability.to_numpy() == pytest.approx(expected, abs=0.001)
    assert (actual.prediction == (actual.probability > 0.5)).all()


def test_logistic_regression_handles_constant_feature_and_unseen_category(
    spark, odd_data
):
    panel_df = churn_panel(spark, odd_data).withColumn("n_returns", lit(3))
    periods = TemporalSplit.of(panel_df)
    test_df = periods.test.of(panel_df).withColumn("region", lit("never seen"))
    actual = to_sorted_pandas(
        churn.fit_on_train_and_val(panel_df, churn.LOGISTIC_REGRESSION).score(test_df)
    )
    expected = exact_logistic_probabilities(
        to_sorted_pandas(periods.before_test.of(panel_df)), to_sorted_pandas(test_df)
    )
    assert actual.probability.to_numpy() == pytest.approx(expected, abs=0.001)


def test_rolling_origin_validation_has_no_label_leakage(
    spark, medium_shop, panel, split
):
    pdf = to_sorted_pandas(panel)
    folds = churn.churn_rolling_origin_validation(spark, medium_shop).collect()
    assert [fold.test_t0 for fold in folds] == split.test.dates
    for fold in folds:
        train_pdf = pdf[pdf.t0 <= fold.test_t0 - timedelta(90)]
        test_pdf = pdf[pdf.t0 == fold.test_t0]
        auc = pairwise_auc(
            exact_logistic_probabilities(train_pdf, test_pdf), test_pdf.future_churn
        )
        expected = (
            train_pdf.t0.nunique(),
            len(train_pdf),
            len(test_pdf),
            test_pdf.future_churn.mean(),
            auc,
        )
        assert fold[1:6] == pytest.approx(expected, abs=0.001)
        assert fold.mean_roc_auc == pytest.approx(
            sum(other.roc_auc for other in folds) / len(folds)
        )
