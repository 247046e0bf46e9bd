"""Data quality checks that count failing rows in the raw inputs without modifying them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillmark.functions.numbers import sum_or_zero

# Maps each check name to its failure condition.
LINE_CHECKS = {
    "null_category": "category IS NULL",
    "null_region": "region IS NULL",
    "null_price": "unit_price IS NULL OR isnan(unit_price)",
    "nonpositive_price": "unit_price <= 0",
    "zero_quantity": "quantity = 0",
}
CUSTOMER_CHECKS = {
    "null_value_tier": "value_tier IS NULL",
    "null_signup_date": "signup_date IS NULL",
    "null_home_region": "region IS NULL",
    "no_lines": "lines IS NULL",
}


def run_input_checks(
    raw: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per check with its checked and failed row counts.

    Lines are pre-aggregated before each join, so high-volume products or customers never become hot keys.
    """
    line_count = col("lines")
    unmatched_count = when(isnull("listed"), col("lines"))
    failure_counts = [
        count_if(expr(condition)).alias(name) for name, condition in LINE_CHECKS.items()
    ]
    per_product = raw.groupBy("product_id").agg(
        count("*").alias("lines"), *failure_counts
    )
    per_customer_day = raw.groupBy("customer_id", "order_date").agg(
        count("*").alias("lines")
    )
    per_customer = per_customer_day.groupBy("customer_id").agg(
        F.sum("lines").alias("lines")
    )
    before_signup_count = when(col("order_date") < col("signup_date"), line_count)

    product_results = _aggregate_checks(
        per_product.join(
            products.selectExpr("product_id", "true AS listed"), "product_id", "left"
        ),
        line_count,
        {name: col(name) for name in LINE_CHECKS}
        | {"unknown_product": unmatched_count},
    )
    buyer_results = _aggregate_checks(
        per_customer_day.join(
            customers.selectExpr("*", "true AS listed"), "customer_id", "left"
        ),
        line_count,
        {"unknown_customer": unmatched_count, "before_signup": before_signup_count},
    )
    customer_results = _aggregate_checks(
        customers.join(per_customer, "customer_id", "left"),
        lit(1),
        {name: when(expr(condition), 1) for name, condition in CUSTOMER_CHECKS.items()},
    )
    return product_results.union(buyer_results).union(customer_results)


def _aggregate_checks(
    df: DataFrame, checked_count: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Sum checked and failed row counts in a single aggregation, then unpivot to one row per check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(checked_count).alias("rows_checked"),
            sum_or_zero(failed_count).alias("rows_failed"),
        )
        for name, failed_count in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
