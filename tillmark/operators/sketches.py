"""Approximate aggregations using mergeable sketches, for inputs where exact results need too large a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    unix_date,
    when,
    xxhash64,
)

from tillmark.functions.dates import month_label, month_start
from tillmark.operators import cleaning
from tillmark.operators.evaluation import roc_auc_from_counts
from tillmark.operators.rfm import CHURN_DAYS, SKETCH_ACCURACY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Approximating each class with this many quantiles bounds the ROC-AUC error at about 1 / AUC_QUANTILES.
AUC_QUANTILES = 500


def price_fences(raw: DataFrame) -> DataFrame:
    """Estimate price quartiles and IQR outlier fences over deduplicated lines, in one pass with no materialization."""
    price = cleaning.raw_price()
    quartiles = percentile_approx(price, cleaning.QUARTILES, SKETCH_ACCURACY)
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    fence_margin = cleaning.FENCE_WIDTH * (q3 - q1)
    return (
        cleaning.distinct_lines(raw.filter(price.isNotNull()))
        .agg(count("*").alias("prices"), quartiles.alias("quartiles"))
        .select(
            "prices",
            q1.alias("q1"),
            q3.alias("q3"),
            when(q1 < fence_margin, 0.0)
            .otherwise(q1 - fence_margin)
            .alias("lower_fence"),
            (q3 + fence_margin).alias("upper_fence"),
        )
    )


def monthly_actives(raw: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per month and region. Rows with a null region hold the monthly totals."""
    return (
        cleaning.filter_raw_purchases(raw)
        .groupBy(
            month_start("order_date").alias("month"),
            cleaning.filled_region().alias("region"),
        )
        .agg(
            _distinct_sketch("order_id").alias("orders"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
        .withColumn("region", explode(array("region", lit(None))))
        .groupBy(month_label("month").alias("month"), "region")
        .agg(
            _estimate_distinct_count(hll_union_agg("orders")).alias("orders"),
            _estimate_distinct_count(hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def daily_active_base(raw: DataFrame) -> DataFrame:
    """Estimate active (non-churned) and cumulative buyer counts for every calendar day.

    The scan is reduced to one sketch per day, so the windows merge sketches instead of customer rows.
    """
    day_window = Window.orderBy("day_number")
    day = col("day_number")
    sketches = (
        raw.groupBy(unix_date("order_date").alias("day_number"))
        .agg(_distinct_sketch("customer_id", col("quantity") >= 0).alias("buyers"))
        .withColumn("until", coalesce(lead(day).over(day_window) - 1, day))
        .select(posexplode(sequence(day, "until")).alias("gap", "day_number"), "buyers")
        .select("day_number", when(col("gap") == 0, col("buyers")).alias("buyers"))
    )
    merged = hll_union_agg("buyers", allowDifferentLgConfigK=True)
    return sketches.select(
        date_from_unix_date(day).alias("date"),
        _estimate_distinct_count(
            merged.over(day_window.rangeBetween(-CHURN_DAYS, Window.currentRow))
        ).alias("active_customers"),
        _estimate_distinct_count(merged.over(day_window)).alias("customers_to_date"),
    )


def monthly_roc_auc(outcomes: DataFrame) -> DataFrame:
    """Estimate ROC-AUC per model and month from evenly spaced quantiles of each class's scores.

    Quantiles adapt to the score distribution, so the estimate stays accurate even for tightly clustered scores.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})"
    )
    churned = col("future_churn") == 1
    score = col("score")

    def estimate_quantiles(in_class: Column) -> Column:
        return coalesce(
            percentile_approx(when(in_class, score), probabilities, SKETCH_ACCURACY),
            array(),
        )

    group_cols = ["model", "month", "scored_rows", "positives", "mean_score"]
    is_positive = (col("slot") < size("churner_scores")).cast("int")
    score_counts = (
        outcomes.groupBy("model", month_label("scored_on").alias("month"))
        .agg(
            count("*").alias("scored_rows"),
            count_if(churned).alias("positives"),
            avg(score).alias("mean_score"),
            estimate_quantiles(churned).alias("churner_scores"),
            estimate_quantiles(~churned).alias("stayer_scores"),
        )
        .select(
            "*",
            posexplode(concat("churner_scores", "stayer_scores")).alias(
                "slot", "score"
            ),
        )
        .groupBy(*group_cols, "score")
        .agg(
            F.sum(is_positive).alias("churners"),
            F.sum(1 - is_positive).alias("stayers"),
        )
        .withColumn(
            "above",
            F.sum("churners").over(
                Window.partitionBy("model", "month").orderBy(score.desc())
            ),
        )
    )
    roc_auc = roc_auc_from_counts(col("churners"), col("stayers"), col("above"))
    return score_counts.groupBy(group_cols).agg(roc_auc.alias("roc_auc"))


def _distinct_sketch(column: str, condition: Column | None = None) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = xxhash64(column)
    return hll_sketch_agg(
        hashed if condition is None else when(condition, hashed), HLL_PRECISION_BITS
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
