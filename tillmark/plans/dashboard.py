"""Jobs that publish the dashboard tables from stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, inline

from tillmark.functions.numbers import sum_or_zero
from tillmark.operators import segments
from tillmark.plans import churn, forecast
from tillmark.plans.segments import segment_customers
from tillmark.plans.upstream import SEGMENTS, StoredTables
from tillmark.sources import schemas
from tillmark.sources.history import History
from tillmark.sources.store import Store

FOLDER = "dashboard"


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard tables from the results in ``out_dir`` and return the headline KPIs.

    Without ``out_dir`` there are no stored results, so customer segmentation runs first in a scratch directory.
    """
    store = Store(spark, out_dir)
    if out_dir is None:
        segment_customers(spark, data_dir, store.folder)
    return publish(store)


def publish(store: Store) -> DataFrame:
    """Write the dashboard tables and return the headline KPIs.

    Requires a stored segment table and prefers the refreshed version. Metrics of untrained models are null.
    """
    history = History.find(store)
    segments_store = StoredTables(history).latest_store(SEGMENTS) if history else store
    customers = segments_store.read(SEGMENTS, schemas.SEGMENTS)
    churn_metrics = store.document_table(churn.METRICS, churn.METRICS_SCHEMA)
    forecast_metrics = store.document_table(forecast.METRICS, forecast.METRICS_SCHEMA)
    kpis = customers.agg(
        count("*").alias("customers"),
        sum_or_zero("monetary").alias("total_revenue"),
        count_if(col("is_churned") == 0).alias("active_customers"),
        avg("is_churned").alias("churn_rate"),
    ).withColumns(
        {
            "champion_model": churn_metrics.select("champion_model").scalar(),
            "champion_roc_auc": churn_metrics.selectExpr(
                churn.CHAMPION_ROC_AUC
            ).scalar(),
            "forecast_improvement_pct": forecast_metrics.select(
                "improvement_vs_baseline_pct"
            ).scalar(),
        }
    )
    tables = {
        "headline": kpis,
        "segment_mix": segments.count_by_segment(customers),
        "segment_profile": segments.profile_segments(customers),
        "segment_scatter": segments.select_scatter_data(customers),
        "at_risk_worklist": segments.get_at_risk_customers(customers),
        "model_comparison": churn_metrics.select(inline("results")),
    }
    return store.within(FOLDER).write_all(tables)["headline"]
