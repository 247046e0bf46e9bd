"""Point-in-time customer behaviour features, excluding any activity after the as-of date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lit,
    size,
    when,
)

from tillmark.functions.dates import date_literal, month_label
from tillmark.operators import activity
from tillmark.operators.partitioning import aggregate_per_customer
from tillmark.sources import schemas

DAYS_PER_MONTH = 30

# SQL expressions that derive each feature from a customer's totals on `as_of`. Totals are null for customers with
# no activity. For customers with no purchases, recency is measured from signup and returns are ignored.
_FEATURE_EXPRESSIONS = {
    "frequency": "coalesce(frequency, 0)",
    "monetary": "coalesce(monetary, 0)",
    "avg_basket_value": "coalesce(try_divide(monetary, frequency), 0)",
    "n_categories": "coalesce(n_categories, 0)",
    "n_line_items": "coalesce(n_line_items, 0)",
    "recency_days": "datediff(as_of, coalesce(last_purchase, signup_date))",
    "tenure_days": "coalesce(datediff(last_purchase, first_purchase), 0)",
    "purchase_span_days": "span",
    "purchase_rate": f"coalesce({DAYS_PER_MONTH} * frequency / greatest(span, 1), 0)",
    "n_returns": "if(frequency > 0, n_returns, 0)",
    "return_rate": "coalesce(try_divide(n_returns, frequency), 0)",
    "spend_last_30d": "coalesce(spend_last_30d, 0)",
    "spend_trend_ratio": (
        f"coalesce(try_divide(spend_last_30d, {DAYS_PER_MONTH} * monetary / greatest(span, {DAYS_PER_MONTH})), 0)"
    ),
}


def from_totals(totals: DataFrame, *passthrough: str) -> DataFrame:
    """Compute features from rows containing a customer record, an ``as_of`` date and the totals on that date.

    Customers who had not signed up by ``as_of`` are excluded.
    """
    feature_exprs = [
        f"{_FEATURE_EXPRESSIONS.get(name, name)} AS {name}"
        for name in schemas.FEATURES.names
    ]
    signed_up = totals.filter("signup_date <= as_of").withColumn(
        "span", datediff("as_of", "first_purchase")
    )
    return signed_up.selectExpr(*passthrough, *feature_exprs)


def as_of(
    transactions: DataFrame, customers: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Compute one feature row per customer signed up by ``as_of_date``, including those with no purchases."""
    cutoff = date_literal(as_of_date)
    is_recent = datediff(cutoff, "order_date") < activity.RECENT_DAYS

    def mask_returns(column: str) -> Column:
        return when(~col("is_return"), col(column))

    def aggregate_totals(
        lines: DataFrame, count_distinct: Callable[[Column], Column]
    ) -> DataFrame:
        return lines.groupBy("customer_id").agg(
            F.min(mask_returns("order_date")).alias("first_purchase"),
            F.max(mask_returns("order_date")).alias("last_purchase"),
            count_distinct(mask_returns("order_id")).alias("frequency"),
            F.sum(mask_returns("line_revenue")).alias("monetary"),
            count_distinct(mask_returns("category")).alias("n_categories"),
            count(mask_returns("line_revenue")).alias("n_line_items"),
            count_if("is_return").alias("n_returns"),
            F.sum(when(is_recent, mask_returns("line_revenue"))).alias(
                "spend_last_30d"
            ),
        )

    history = transactions.filter(col("order_date") <= cutoff)
    # The month filter is redundant with the date filter, but enables partition pruning on month-partitioned tables.
    # Skip it for other inputs, which would have to format every row's date on every pass.
    if any("/order_year_month=" in path for path in transactions.inputFiles()):
        history = history.filter(col("order_year_month") <= month_label(cutoff))
    totals = aggregate_per_customer(
        history,
        gathered=lambda lines: aggregate_totals(
            lines, lambda value: size(collect_set(value)).cast("bigint")
        ),
        spread=lambda lines: aggregate_totals(lines, F.count_distinct),
    )
    return from_totals(
        customers.join(totals, "customer_id", "left").withColumn("as_of", cutoff)
    )


def from_running_totals(totals: DataFrame, day: Column, *passthrough: str) -> DataFrame:
    """Like ``from_totals``, but derive 30-day spend from the ``recent`` array. Assumes no activity after ``day``."""
    return from_totals(
        totals.withColumn("as_of", day).withColumn(
            "spend_last_30d", activity.recent_spend()
        ),
        *passthrough,
    )


def at_dates(
    transactions: DataFrame, customers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute one feature row per distinct ``(customer_id, as_of)`` in ``requests``.

    Requests are unioned with the customer's activity as zero-valued entries, which avoids a join with transactions.
    """
    request_entries = activity.to_activity_entries(requests, col("as_of")).withColumn(
        "asked", lit(True)
    )
    entries = (
        activity.entries(transactions)
        .withColumn("asked", lit(False))
        .union(request_entries)
    )
    recent_window = activity.customer_date_window().rangeBetween(
        1 - activity.RECENT_DAYS, Window.currentRow
    )
    totals = activity.with_running_totals(
        activity.aggregate_by_day(entries, F.max("asked").alias("asked")),
        spend_last_30d=F.sum("spend").over(recent_window),
    )
    return from_totals(
        totals.filter("asked")
        .withColumnRenamed("day", "as_of")
        .join(customers, "customer_id"),
        "as_of",
    )
