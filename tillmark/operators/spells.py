"""Sessionize each customer's purchases into activity spells, split at gaps longer than the churn threshold.

An order may span multiple dates and spells. It is counted once per spell, on the date that has no earlier date
for that order within the spell. Orders are therefore pre-aggregated into *steps*: order counts per customer,
date and previous date of the same order. Steps are additive, and their number per customer is bounded by the
date range regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lag, lit, when

from tillmark.operators.rfm import CHURN_DAYS

_STEP_KEYS = ("customer_id", "day", "order_seen_on")


def order_steps(order_days: DataFrame) -> DataFrame:
    """Build steps from mostly deduplicated (``customer_id``, ``order_id``, ``order_date``) purchase rows."""
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id", "order_id").orderBy("order_date")
    )
    return aggregate_steps(
        order_days.select("customer_id", "order_date", previous_date, lit(1)).toDF(
            *_STEP_KEYS, "orders"
        )
    )


def aggregate_steps(steps: DataFrame) -> DataFrame:
    """Sum the order counts per step and drop steps that net to zero."""
    return (
        steps.groupBy(*_STEP_KEYS)
        .agg(F.sum("orders").alias("orders"))
        .filter("orders != 0")
    )


def build_activity_spells(steps: DataFrame) -> DataFrame:
    """Build one row per activity spell from aggregated steps."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    new_spell_start = when(
        datediff("day", "previous_day") <= CHURN_DAYS, None
    ).otherwise(col("day"))
    already_counted = col("order_seen_on") >= col("spell_start")
    return (
        steps.withColumn("previous_day", lag("day").over(customer_window))
        .withColumns(
            {
                "spell_start": F.max(new_spell_start).over(customer_window),
                "first_day": F.min("day").over(customer_window),
            }
        )
        .groupBy("customer_id", "spell_start")
        .agg(
            F.max("day").alias("spell_end"),
            count_if(~col("day").eqNullSafe(col("previous_day"))).alias(
                "purchase_days"
            ),
            F.sum(when(already_counted, 0).otherwise(col("orders"))).alias("orders"),
            (F.min("first_day") < col("spell_start")).alias("is_comeback"),
        )
    )
