"""Join logged churn scores to observed customer outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    floor,
    lit,
    max_by,
    unix_date,
    when,
)

from tillmark.operators.cleaning import latest_date, filter_raw_purchases
from tillmark.operators.panel import PREDICTION_DAYS


def get_latest_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score per model, customer and date, ignoring error codes (values outside [0, 1])."""
    valid_scores = score_log.filter(col("score").between(0, 1))
    return valid_scores.groupBy("model", "customer_id", "scored_on").agg(
        max_by("score", "log_id").alias("score")
    )


def with_outcomes(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the scores whose label window is complete, with the ``future_churn`` label added.

    Dates are bucketed into periods as long as the window, so a window spans the end of one period and the start of the
    next. The last purchase in the former and the first in the latter determine the label, so one equi-join is enough.
    """
    matured_scores = scores.filter(
        date_add("scored_on", PREDICTION_DAYS) <= latest_date(raw)
    )
    in_period = col("periods_back") == 0
    day = col("order_date")
    boundary_dates = (
        filter_raw_purchases(raw)
        .withColumn("periods_back", explode(lit([0, 1])))
        .groupBy(
            "customer_id", (_period_index(day) - col("periods_back")).alias("period")
        )
        .agg(
            F.max(when(in_period, day)).alias("last_in_period"),
            F.min(when(~in_period, day)).alias("first_in_next"),
        )
    )
    has_purchase = expr(
        f"last_in_period > scored_on OR datediff(first_in_next, scored_on) <= {PREDICTION_DAYS}"
    )
    return (
        matured_scores.withColumn("period", _period_index(col("scored_on")))
        .join(boundary_dates, ["customer_id", "period"], "left")
        .select(
            *scores.columns, when(has_purchase, 0).otherwise(1).alias("future_churn")
        )
    )


def _period_index(day: Column) -> Column:
    return floor(unix_date(day) / PREDICTION_DAYS)
