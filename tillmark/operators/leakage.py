"""Measure temporal data leakage in each snapshot of a churn panel.

Dates cannot leak by construction. Prices can: cleaning computes its outlier fences over the full history, so a
snapshot's monetary features depend slightly on later prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, explode, get

from tillmark.functions.numbers import double_literal
from tillmark.operators import panel as churn_panel
from tillmark.operators.cleaning import (
    QUARTILES,
    CleaningRun,
    PriceFences,
    clamp_price,
    raw_price,
    filter_raw_purchases,
)
from tillmark.operators.panel import PREDICTION_DAYS, Snapshots
from tillmark.operators.quantiles import series_quantiles
from tillmark.sources.scratch import materialize

CHANGE_TOLERANCE = 0.001


def audit(cleaning: CleaningRun, panel: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Report each snapshot's feature and label dates, and how many rows point-in-time fences would change."""
    panel = materialize(
        panel.select(
            "t0",
            "customer_id",
            "last_purchase",
            "recency_days",
            "frequency",
            "future_churn",
        )
    )
    churn_panel.validate_rows(panel)
    fences = fences_as_of(cleaning.lines, snapshots)
    join_keys = ["snapshot", "customer_id"]
    return (
        panel.withColumn("snapshot", snapshots.next_number(col("t0")))
        .join(_label_dates(cleaning.lines, snapshots), join_keys, "left")
        .join(_monetary_changes(cleaning, snapshots, fences), join_keys, "left")
        .groupBy("t0", "snapshot")
        .agg(
            count("*").alias("panel_rows"),
            F.max("last_purchase").alias("latest_feature_date"),
            F.min("first_label_date").alias("first_label_date"),
            F.max("last_label_date").alias("last_label_date"),
            _value_for_snapshot([fence.upper for fence in fences]).alias(
                "upper_fence_as_of"
            ),
            count_if(F.abs("change") > CHANGE_TOLERANCE).alias("rows_changed"),
        )
        .drop("snapshot")
        .orderBy("t0")
    )


def fences_as_of(lines: DataFrame, snapshots: Snapshots) -> list[PriceFences]:
    """Compute point-in-time price fences for each snapshot, using only lines up to its date."""
    first_seen = snapshots.date_of(snapshots.next_number(col("order_date"))).alias(
        "first_seen"
    )
    counts = materialize(
        lines.groupBy(first_seen, "unit_price").agg(count("*").alias("weight"))
    )
    snapshot = explode(snapshots.numbers_between(col("first_seen")))
    prices = counts.select(
        snapshot.alias("series"), col("unit_price").alias("value"), "weight"
    )
    return [
        PriceFences(*quartiles.values)
        for quartiles in series_quantiles(prices, snapshots.count, QUARTILES)
    ]


def _label_dates(lines: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return each customer's first and last purchase dates within each snapshot's label window."""
    snapshot_indices = snapshots.numbers_between(
        date_sub("order_date", PREDICTION_DAYS), date_sub("order_date", 1)
    )
    return (
        filter_raw_purchases(lines)
        .withColumn("snapshot", explode(snapshot_indices))
        .groupBy("snapshot", "customer_id")
        .agg(
            F.min("order_date").alias("first_label_date"),
            F.max("order_date").alias("last_label_date"),
        )
    )


def _monetary_changes(
    cleaning: CleaningRun, snapshots: Snapshots, fences: list[PriceFences]
) -> DataFrame:
    """Compute the change in spend per customer and snapshot when point-in-time fences replace full-history ones."""
    price = raw_price()
    defined_fences = [
        fence for fence in (*fences, cleaning.fences) if fence.upper is not None
    ]
    tightest_lower = double_literal(
        max((fence.lower for fence in defined_fences), default=None)
    )
    tightest_upper = double_literal(
        min((fence.upper for fence in defined_fences), default=None)
    )
    as_of_price = clamp_price(
        price,
        _value_for_snapshot([f.lower for f in fences]),
        _value_for_snapshot([f.upper for f in fences]),
    )
    return (
        filter_raw_purchases(cleaning.lines)
        .filter(~price.between(tightest_lower, tightest_upper))
        .withColumn("snapshot", explode(snapshots.numbers_between(col("order_date"))))
        .groupBy("snapshot", "customer_id")
        .agg(
            F.sum(col("quantity") * (as_of_price - cleaning.fences.clamp(price))).alias(
                "change"
            )
        )
    )


def _value_for_snapshot(values: list[float | None]) -> Column:
    return get(array(*map(double_literal, values)), col("snapshot"))
