"""Jobs that compute customer behaviour features, churn flags and RFM scores."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tillmark.concurrency import map_concurrently
from tillmark.functions.dates import date_literal
from tillmark.operators import features, rfm
from tillmark.operators.cleaning import date_range
from tillmark.plans.upstream import (
    FEATURES,
    current_features,
    load_customers,
    build_latest_features_and_date,
    history,
)
from tillmark.sources.inputs import Inputs
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.store import Store

logger = logging.getLogger(__name__)

FEATURES_SUMMARY = "customer_features_summary"
DEFAULT_AS_OF = date(2024, 6, 30)
MIGRATION_DAYS = 90


@scratch_scope()
def build_customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save each customer's features, churn flag and RFM scores as of the latest transaction date."""
    return save_features(
        history(spark, data_dir, out_dir),
        load_customers(spark, data_dir),
        Store(spark, out_dir),
    )


def customer_features_as_of(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's features as of a past date."""
    return features.as_of(
        history(spark, data_dir), load_customers(spark, data_dir), as_of
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's features as of their scoring dates, to explain or replay past decisions."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.score_log().withColumnRenamed("scored_on", "as_of")
    features_df = features.at_dates(
        history(spark, data_dir), inputs.customers(), requests
    )
    return features_df.withColumnRenamed("as_of", "scored_on")


def current_churn_by_tier_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current churn by value tier and home region."""
    return rfm.churn_by_tier_and_region(current_features(spark, data_dir))


def rfm_migration(
    spark: SparkSession, data_dir: str, days: int = MIGRATION_DAYS
) -> DataFrame:
    """Count RFM score transitions, churn and reactivations over the last ``days`` days of the history."""
    transactions = history(spark, data_dir)
    customers = load_customers(spark, data_dir)
    _, obs_date = date_range(transactions)
    snapshot_dates = [obs_date and obs_date - timedelta(days), obs_date]
    states = map_concurrently(
        spark,
        lambda as_of: rfm.build_customer_state(transactions, customers, as_of),
        snapshot_dates,
    )
    return rfm.score_migration(*states)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries to avoid a global sort."""
    rfm_metrics = current_features(spark, data_dir).select(
        "customer_id", "recency_days", "frequency", "monetary"
    )
    return rfm.with_approximate_scores(rfm_metrics)


def save_features(
    transactions: DataFrame, customers: DataFrame, store: Store
) -> DataFrame:
    return save_scored_features(
        *build_latest_features_and_date(transactions, customers), store
    )


def save_scored_features(
    features_df: DataFrame, obs_date: date | None, store: Store
) -> DataFrame:
    """Save the features with RFM scores, plus a summary row of observation date, customer count and churn rate."""
    stored_features = store.write(FEATURES, rfm.with_scores(features_df))
    summary = stored_features.agg(
        date_literal(obs_date).alias("obs_date"),
        count("*").alias("customers"),
        avg("is_churned").alias("churn_rate"),
    )
    logger.info(
        "customer features: %s", store.write(FEATURES_SUMMARY, summary).first().asDict()
    )
    return stored_features
