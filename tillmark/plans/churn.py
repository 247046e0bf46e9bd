"""Jobs that train, compare and apply churn models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.types import ArrayType

from tillmark.functions.dates import date_literal
from tillmark.models import selection
from tillmark.models.churn import ChurnModel
from tillmark.models.classifiers import (
    GradientBoosting,
    LogisticRegression,
    RandomForest,
    Setting,
)
from tillmark.models.fitting import top_features
from tillmark.models.selection import GRID, ChampionBy, Comparison
from tillmark.operators import evaluation, panel, rfm
from tillmark.operators.ranking import with_position
from tillmark.operators.splitting import TemporalSplit
from tillmark.plans.panel import build_churn_panel
from tillmark.plans.upstream import (
    PANEL,
    StoredTables,
    churn_panel,
    load_customers,
    build_latest_features_and_date,
    history,
)
from tillmark.sources import schemas
from tillmark.sources.literals import literal_table
from tillmark.sources.schemas import BIGINT, DATE, DOUBLE, INT, STRING, columns
from tillmark.sources.scratch import materialize, scratch_scope
from tillmark.sources.store import Store

logger = logging.getLogger(__name__)

# Default hyperparameters for each model family, used when no grid search is run.
LOGISTIC_REGRESSION = LogisticRegression(c=0.01)
RANDOM_FOREST = RandomForest(n_estimators=400, max_depth=6)
GRADIENT_BOOSTING = GradientBoosting(n_estimators=300, learning_rate=0.05, max_depth=3)
TOP_FEATURES = 12

RESULTS = "churn_model_results"
SCORES = "churn_scores"
METRICS = "churn_model_metrics"
_RUN_FIGURES = columns(
    methodology=STRING,
    prediction_window_days=INT,
    min_history_days=INT,
    snapshot_stride_days=INT,
    n_snapshots=BIGINT,
    train_rows=BIGINT,
    val_rows=BIGINT,
    test_rows=BIGINT,
)
_CLASS_REPORT = columns(
    label=STRING, precision=DOUBLE, recall=DOUBLE, f1=DOUBLE, support=BIGINT
)
METRICS_SCHEMA = columns(
    _RUN_FIGURES,
    test_period=ArrayType(DATE),
    future_churn_rate_overall=DOUBLE,
    results=ArrayType(selection.RESULTS),
    champion_model=STRING,
    champion_classification_report_test=columns(
        accuracy=DOUBLE, classes=ArrayType(_CLASS_REPORT)
    ),
)
CHAMPION_ROC_AUC = "get(filter(results, entry -> entry.model = champion_model), 0).roc_auc AS champion_roc_auc"


@scratch_scope()
def train_churn_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[Setting] = GRID,
    champion_by: ChampionBy = "test",
    max_fitting_rows: int | None = None,
) -> DataFrame:
    """Tune and compare three model families on the stored panel, and save the champion with its metrics."""
    store = Store(spark, out_dir)
    if stored_tables := StoredTables.find(spark, data_dir):
        panel_df = stored_tables.panel()
    elif store.has(PANEL):
        panel_df = store.read(PANEL, schemas.PANEL)
    else:
        panel_df = build_churn_panel(spark, data_dir, store.folder)
    return save_training(panel_df, store, grid, champion_by, max_fitting_rows)


def churn_metrics_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[Setting] = GRID,
) -> DataFrame:
    """Train the churn models and return the key metrics from the run's JSON metrics document."""
    store = Store(spark, out_dir)
    train_churn_models(spark, data_dir, store.folder, grid)
    return store.document_table(METRICS, METRICS_SCHEMA).selectExpr(
        *_RUN_FIGURES.names,
        "test_period[0] AS test_start",
        "test_period[1] AS test_end",
        "future_churn_rate_overall",
        "size(results) AS n_results",
        "champion_model",
        CHAMPION_ROC_AUC,
        "champion_classification_report_test.accuracy AS champion_accuracy",
    )


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced logistic regression on earlier snapshots and predict churn for the test period."""
    return predict_test_period(churn_panel(spark, data_dir), LOGISTIC_REGRESSION)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest on earlier snapshots and predict churn for the test period."""
    return predict_test_period(churn_panel(spark, data_dir), RANDOM_FOREST)


def churn_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on earlier snapshots and predict churn for the test period."""
    return predict_test_period(churn_panel(spark, data_dir), GRADIENT_BOOSTING)


def churn_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[Setting] = GRID,
    max_fitting_rows: int | None = None,
) -> DataFrame:
    """Evaluate each hyperparameter setting on the validation period and flag the best per model family."""
    return selection.grid_search(churn_panel(spark, data_dir), grid, max_fitting_rows)


def churn_rolling_origin_validation(
    spark: SparkSession, data_dir: str, setting: Setting = LOGISTIC_REGRESSION
) -> DataFrame:
    """Backtest model stability by refitting before each test snapshot on the data available at that time."""
    return selection.rolling_origin(churn_panel(spark, data_dir), setting)


def churn_feature_importance(
    spark: SparkSession, data_dir: str, setting: Setting = RANDOM_FOREST
) -> DataFrame:
    """Fit a churn model and return its 12 most important features."""
    model = fit_on_train_and_val(churn_panel(spark, data_dir), setting)
    return top_features(spark, model.importances(), TOP_FEATURES)


@scratch_scope()
def score_active_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setting: Setting = RANDOM_FOREST,
) -> DataFrame:
    """Rank currently active customers by churn risk with the saved model, fitting ``setting`` if none is saved."""
    store = Store(spark, out_dir)
    customers = load_customers(spark, data_dir)
    transactions = history(spark, data_dir, out_dir)
    if not ChurnModel.is_saved(store):
        fit_on_train_and_val(
            materialize(panel.build_from_history(transactions, customers)), setting
        ).save(store)
    return store.write(
        SCORES,
        rank_by_churn_risk(
            *build_latest_features_and_date(transactions, customers),
            ChurnModel.load(store),
        ),
    )


def rank_by_churn_risk(
    features: DataFrame, obs_date: date | None, model: ChurnModel
) -> DataFrame:
    predictions = model.score(features.filter(rfm.is_active_buyer())).withColumn(
        "obs_date", date_literal(obs_date)
    )
    scores = predictions.select(
        "customer_id",
        "obs_date",
        "value_tier",
        "region",
        "recency_days",
        "monetary",
        "probability",
        "prediction",
    )
    ranked_scores = with_position(
        materialize(scores), [desc("probability"), asc("customer_id")]
    )
    return ranked_scores.select(*scores.columns, col("position").alias("risk_rank"))


def fit_on_train_and_val(panel_df: DataFrame, setting: Setting) -> ChurnModel:
    """Fit a model with the given hyperparameters on the panel's training and validation periods."""
    return ChurnModel.fit(setting, panel_df, TemporalSplit.of(panel_df).before_test)


def predict_test_period(panel_df: DataFrame, setting: Setting) -> DataFrame:
    split = TemporalSplit.of(panel_df)
    predictions = ChurnModel.fit(setting, panel_df, split.before_test).score(
        split.test.of(panel_df)
    )
    return predictions.select(
        "t0", "customer_id", "future_churn", "probability", "prediction"
    )


def save_training(
    panel_df: DataFrame,
    store: Store,
    grid: Sequence[Setting] = GRID,
    champion_by: ChampionBy = "test",
    max_fitting_rows: int | None = None,
) -> DataFrame:
    """Compare model families and save the champion, its diagnostics, the JSON metrics and the results table."""
    spark = store.spark
    comparison = selection.compare_families(
        panel_df, grid, champion_by, max_fitting_rows
    )
    champion = comparison.champion
    logger.info("champion: %s; %s", champion.family, comparison.split)
    champion.save(store)
    champion_scores = comparison.test_scores.filter(col("model") == champion.family)
    stored_tables = store.write_all(
        {
            "churn_confusion_matrix": evaluation.confusion_matrix(champion_scores),
            "churn_class_report": evaluation.classification_report(champion_scores),
            "churn_roc_points": evaluation.curve_points(comparison.test_scores),
            "churn_feature_importance": top_features(
                spark, champion.importances(), TOP_FEATURES
            ),
            RESULTS: literal_table(
                spark,
                [result.values() for result in comparison.results],
                selection.RESULTS,
            ),
        }
    )
    store.write_document(
        METRICS,
        _build_metrics_document(comparison, stored_tables["churn_class_report"]),
        METRICS_SCHEMA,
    )
    return stored_tables[RESULTS].orderBy("model")


def _build_metrics_document(comparison: Comparison, class_report: DataFrame) -> dict:
    split = comparison.split
    class_metrics = [row.asDict() for row in sorted(class_report.collect())]
    return {
        "methodology": "time_based_future_churn",
        "prediction_window_days": panel.PREDICTION_DAYS,
        "min_history_days": panel.MIN_HISTORY_DAYS,
        "snapshot_stride_days": panel.STRIDE_DAYS,
        "n_snapshots": len(split.whole.snapshots),
        **{f"{name}_rows": period.rows for name, period in split.periods().items()},
        "test_period": [split.test.first, split.test.last],
        "future_churn_rate_overall": round(
            split.whole.churn_rate, evaluation.REPORTED_DECIMALS
        ),
        "results": comparison.results,
        "champion_model": comparison.champion.family,
        "champion_classification_report_test": {
            "accuracy": class_metrics[0]["accuracy"],
            "classes": class_metrics,
        },
    }
