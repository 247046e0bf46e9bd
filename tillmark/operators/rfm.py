"""Churn flag, RFM (recency, frequency, monetary) scores and related reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tillmark.functions.numbers import round_money, sum_or_zero
from tillmark.operators import features as customer_features
from tillmark.operators.ranking import with_position
from tillmark.sources.scratch import materialize

# Retail has no cancellation event, so churn is defined as more than this many days without a purchase.
CHURN_DAYS = 90
QUINTILES = 5
SKETCH_ACCURACY = 10_000


def build_customer_state(
    transactions: DataFrame, customers: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Build features, churn flag and RFM scores for all customers signed up by ``as_of_date``."""
    return with_scores(customer_features.as_of(transactions, customers, as_of_date))


def with_churn_flag(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "is_churned", (col("recency_days") > CHURN_DAYS).cast("int")
    )


def is_active_buyer() -> Column:
    """Match customers who have purchased and not yet churned; only they are eligible for churn prediction."""
    return (col("frequency") >= 1) & (col("recency_days") <= CHURN_DAYS)


def with_scores(features: DataFrame) -> DataFrame:
    """Add the churn flag and exact quintile scores; ties are broken by customer ID.

    A single sort of a narrow projection finds the twelve quintile boundary rows. Each customer is scored by
    comparison with those boundaries, so the wide feature rows are neither sorted nor joined.
    """
    features = materialize(features)
    num_customers = features.count()
    measures = _measures()
    stacked = features.select(
        posexplode(array(*measures.values())).alias("measure", "value"), "customer_id"
    )
    boundary_positions = {
        name: [
            index * num_customers + position
            for position in _quintile_end_positions(num_customers)
        ]
        for index, name in enumerate(measures)
    }
    boundary_rows = (
        with_position(stacked, [col(name) for name in stacked.columns])
        .filter(
            col("position").isin(
                [
                    position
                    for positions in boundary_positions.values()
                    for position in positions
                ]
            )
        )
        .collect()
    )
    boundary_by_position = {row.position: row for row in boundary_rows}

    def exceeds_boundary(value: Column, position: int) -> Column:
        boundary = boundary_by_position[position]
        return (value > boundary.value) | (
            (value == boundary.value) & (col("customer_id") > boundary.customer_id)
        )

    boundary_checks = {
        name: [
            exceeds_boundary(value, position) for position in boundary_positions[name]
        ]
        for name, value in measures.items()
    }
    return _with_quintile_scores(with_churn_flag(features), boundary_checks)


def with_approximate_scores(features: DataFrame) -> DataFrame:
    """Add RFM scores from approximate quintile boundaries, without sorting. Equal values get the same score."""
    features = materialize(features)
    num_customers = features.count()
    measures = _measures()
    probabilities = [
        (position - 0.5) / num_customers
        for position in _quintile_end_positions(num_customers)
    ]
    sketches = [
        percentile_approx(value, probabilities, SKETCH_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    boundaries = (
        features.agg(*sketches).first()
        if num_customers
        else dict.fromkeys(measures, ())
    )
    return _with_quintile_scores(
        features,
        {
            name: [value > boundary for boundary in boundaries[name]]
            for name, value in measures.items()
        },
    )


def churn_by_tier_and_region(features: DataFrame) -> DataFrame:
    """Summarise churn counts, churn rate and historical spend by value tier and home region."""
    churned = col("is_churned") == 1
    return (
        with_churn_flag(features)
        .groupBy("value_tier", "region")
        .agg(
            count("*").alias("customers"),
            count_if(col("frequency") == 0).alias("never_purchased"),
            count_if(churned).alias("churned_customers"),
            avg("is_churned").alias("churn_rate"),
            F.sum("monetary").alias("monetary"),
            sum_or_zero(when(churned, col("monetary"))).alias("churned_monetary"),
        )
    )


def score_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count current customers by previous and current RFM score, with newly churned and reactivated counts."""
    previous_scores = previous.selectExpr(
        "customer_id", "rfm_score AS previous_rfm_score", "is_churned AS was_churned"
    )
    return (
        current.join(previous_scores, "customer_id", "left")
        .groupBy("previous_rfm_score", "rfm_score")
        .agg(
            count("*").alias("customers"),
            count_if(col("is_churned") > col("was_churned")).alias("newly_churned"),
            count_if(col("is_churned") < col("was_churned")).alias("won_back"),
        )
    )


def _measures() -> dict[str, Column]:
    return {
        "recency": col("recency_days"),
        "frequency": col("frequency"),
        "monetary": round_money("monetary"),
    }


def _quintile_end_positions(num_customers: int) -> list[int]:
    """Return the last 1-based position of each quintile except the top one, splitting 1..n into equal intervals."""
    return [
        quintile * (num_customers - 1) // QUINTILES + 1
        for quintile in range(1, QUINTILES)
        if num_customers
    ]


def _with_quintile_scores(
    features: DataFrame, boundary_checks: Mapping[str, list[Column]]
) -> DataFrame:
    quintile = {
        name: sum((check.cast("int") for check in checks), lit(1))
        for name, checks in boundary_checks.items()
    }
    scores = {
        "r_score": QUINTILES + 1 - quintile["recency"],
        "f_score": quintile["frequency"],
        "m_score": quintile["monetary"],
    }
    return features.withColumns(scores).withColumn(
        "rfm_score", expr("r_score + f_score + m_score")
    )
