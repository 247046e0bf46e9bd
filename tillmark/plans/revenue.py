"""Revenue, ranking and retention analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import cohorts, revenue, sketches
from tillmark.plans.upstream import load_customers, load_dated_lines, history
from tillmark.sources.inputs import Inputs


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, active customers, average order value and growth for each month."""
    return revenue.monthly_trend(history(spark, data_dir))


def top_customers_by_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue, with their rank and decile among all purchasing customers."""
    return revenue.top_customers(history(spark, data_dir))


def customer_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rank and decile of each purchasing customer."""
    return revenue.customer_ranks(history(spark, data_dir))


def revenue_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer decile to show revenue concentration."""
    return revenue.decile_totals(history(spark, data_dir))


def category_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its share of the total."""
    return revenue.category_shares(history(spark, data_dir))


def monthly_category_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, returns and net revenue by month and category."""
    return revenue.monthly_category_net(history(spark, data_dir))


def rfm_raw_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value per purchasing customer, even if not in the customer table."""
    return revenue.rfm_components(history(spark, data_dir))


def monthly_signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates 1, 3 and 6 months after signup for the first 18 monthly cohorts."""
    return cohorts.early_cohort_retention(
        load_dated_lines(spark, data_dir), load_customers(spark, data_dir)
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention matrix of active customers and revenue by signup cohort and months since signup."""
    return cohorts.retention_matrix(
        history(spark, data_dir), load_customers(spark, data_dir)
    )


def approx_monthly_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct orders and active customers from raw transactions, by region and overall."""
    return sketches.monthly_actives(Inputs(spark, data_dir).transactions())


def approx_daily_active_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 90-day and cumulative counts of distinct purchasing customers for each day."""
    return sketches.daily_active_base(Inputs(spark, data_dir).transactions())
