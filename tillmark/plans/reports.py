"""Recurring reports built only from the stored tables and saved model in an output directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.concurrency import map_concurrently
from tillmark.functions.numbers import sum_or_zero
from tillmark.models.churn import ChurnModel
from tillmark.operators import cohorts, panel, revenue, rfm, series
from tillmark.operators.cleaning import date_range
from tillmark.plans.churn import rank_by_churn_risk
from tillmark.plans.upstream import StoredTables
from tillmark.sources.history import History
from tillmark.sources.scratch import scratch_scope
from tillmark.sources.store import Store

FOLDER = "reports"


def _retention(tables: StoredTables) -> DataFrame:
    return cohorts.retention_matrix(tables.transactions(), tables.customers())


def _churn_scores(tables: StoredTables) -> DataFrame:
    _, as_of_date = date_range(tables.transactions())
    return rank_by_churn_risk(
        tables.features(), as_of_date, ChurnModel.load(tables.history.store)
    )


def _panel_summary(tables: StoredTables) -> DataFrame:
    return panel.summarize_by_snapshot(
        tables.panel(), panel.Snapshots.spanning(*date_range(tables.transactions()))
    )


# Maps each report name to its builder and the column summed for its control total.
REPORTS = {
    "monthly_category_net_revenue": (
        lambda t: revenue.monthly_category_net(t.transactions()),
        "net_revenue",
    ),
    "customer_revenue_ranks": (
        lambda t: revenue.customer_ranks(t.transactions()),
        "total_orders",
    ),
    "daily_revenue_series": (
        lambda t: series.daily_revenue(t.transactions()),
        "revenue",
    ),
    "cohort_retention_matrix": (_retention, "active_customers"),
    "current_churn_by_tier_region": (
        lambda t: rfm.churn_by_tier_and_region(t.features()),
        "churned_customers",
    ),
    "score_active_customers": (_churn_scores, "monetary"),
    "churn_panel_summary": (_panel_summary, "churners"),
}


@scratch_scope()
def report_from_stored_tables(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    """Write all recurring reports, or the one named by ``only``, to ``data_dir`` without recleaning or refitting."""
    if only is not None and only not in REPORTS:
        raise ValueError(
            f"no report is named {only!r}; choose from {', '.join(REPORTS)}"
        )
    store = Store(spark, data_dir)
    tables = StoredTables(History.load(store))

    def run_report(name: str) -> DataFrame:
        build_report, control_column = REPORTS[name]
        return (
            store.within(FOLDER)
            .write(name, build_report(tables))
            .agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                sum_or_zero(control_column).cast("double").alias("control_total"),
            )
        )

    return reduce(
        DataFrame.union,
        map_concurrently(spark, run_report, [only] if only else REPORTS),
    )
