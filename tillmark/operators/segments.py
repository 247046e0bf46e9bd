"""Rule-based customer segment labels and segment reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillmark.functions.numbers import double_literal
from tillmark.operators.quantiles import column_quantiles

# Maps segment names to rules; the first match wins. Rules compare a group's means with the medians of all customers.
SEGMENT_RULES = {
    "At Risk / Lapsed": "avg_recency_days > 1.5 * median_recency_days AND avg_monetary < median_monetary",
    "VIP / Champions": "avg_monetary >= 2 * median_monetary AND avg_frequency >= median_frequency",
    "Loyal Regulars": "avg_frequency >= median_frequency AND avg_recency_days <= median_recency_days",
    "Low-Engagement / New": "avg_frequency < 0.5 * median_frequency AND avg_monetary < 0.5 * median_monetary",
}
DEFAULT_SEGMENT = "Steady / Average"
MEASURES = ("recency_days", "frequency", "monetary")
AT_RISK_LIMIT = 25


def compute_medians(
    features: DataFrame, feature_cols: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact median of each given column."""
    quantile_results = column_quantiles(
        features, [col(name) for name in feature_cols], [0.5]
    )
    return {
        name: quantiles.values[0]
        for name, quantiles in zip(feature_cols, quantile_results)
    }


def feature_statistics(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return one row per feature with its mean, population standard deviation, exact median, min and max."""
    stat_structs = [
        struct(
            lit(name).alias("feature"),
            count("*").alias("customers"),
            avg(name).alias("mean"),
            stddev_pop(name).alias("std"),
            double_literal(median).alias("median"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name, median in compute_medians(features, feature_cols).items()
    ]
    return features.agg(array(*stat_structs).alias("rows")).select(inline("rows"))


def label_groups(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the size and average metrics of each customer group and assign its ``segment`` label."""
    median_columns = {
        f"median_{name}": double_literal(median)
        for name, median in compute_medians(features, MEASURES).items()
    }
    matches = [when(expr(rule), name) for name, rule in SEGMENT_RULES.items()]
    return (
        features.groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            *[mean.alias(name) for name, mean in _averages().items()],
        )
        .withColumns(median_columns)
        .withColumn("segment", coalesce(*matches, lit(DEFAULT_SEGMENT)))
        .drop(*median_columns)
    )


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return the size, share and average metrics of each of the five segments, highest average spend first."""
    customer_count = count("*")
    return (
        segmented.groupBy("segment")
        .agg(
            customer_count.alias("customers"),
            (customer_count / F.sum(customer_count).over(Window.partitionBy())).alias(
                "customer_share"
            ),
            *[F.round(mean, 2).alias(name) for name, mean in _averages().items()],
        )
        .orderBy(desc("avg_monetary"), "segment")
    )


def count_by_segment(segmented: DataFrame) -> DataFrame:
    """Count the customers in each segment, largest first."""
    return (
        segmented.groupBy("segment")
        .agg(count("*").alias("customers"))
        .orderBy(desc("customers"), "segment")
    )


def select_scatter_data(segmented: DataFrame) -> DataFrame:
    """Select the customer columns for a scatter plot of spend against order count."""
    return segmented.select("customer_id", "segment", "value_tier", "region", *MEASURES)


def get_at_risk_customers(
    segmented: DataFrame, limit: int = AT_RISK_LIMIT
) -> DataFrame:
    """Return the non-churned customers with the lowest RFM scores."""
    at_risk = (
        segmented.filter("is_churned = 0")
        .orderBy("rfm_score", "customer_id")
        .limit(limit)
    )
    return at_risk.select(
        "customer_id", "segment", "value_tier", "region", *MEASURES, "rfm_score"
    )


def _averages() -> dict[str, Column]:
    return {f"avg_{name}": avg(name) for name in MEASURES} | {
        "churn_rate": avg("is_churned")
    }
