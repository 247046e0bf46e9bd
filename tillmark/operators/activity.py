"""Customer activity modelled as dated, additive entries.

Distinct order and category counts are not additive over time, but counts of their first purchases are. With one
entry per first purchase, a customer's totals on any date are plain sums, and each customer aggregates to at most one
row per calendar day regardless of line count. Panels, point-in-time lookups and incremental refreshes build on this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tillmark.operators.cleaning import filter_purchases
from tillmark.operators.partitioning import Aggregator, aggregate_per_customer
from tillmark.sources.schemas import BIGINT, DATE, DOUBLE, STRING, columns

AMOUNTS = columns(
    purchase_lines=BIGINT,
    priced_lines=BIGINT,
    return_lines=BIGINT,
    spend=DOUBLE,
    new_orders=BIGINT,
    new_categories=BIGINT,
)
SCHEMA = columns(columns(customer_id=STRING, day=DATE), AMOUNTS)

RECENT_DAYS = 30


def entries(transactions: DataFrame) -> DataFrame:
    """Build one entry per line, plus one for each customer's first purchase in each order and category."""
    orders = to_activity_entries(
        get_first_purchases(transactions, "order_id"), col("day"), new_orders=lit(1)
    )
    categories = to_activity_entries(
        get_first_purchases(transactions, "category"), col("day"), new_categories=lit(1)
    )
    return build_line_entries(transactions).union(orders).union(categories)


def build_colocated_entries(transactions: DataFrame) -> DataFrame:
    """Build entries with the same sums as ``entries``, avoiding a shuffle if the input is partitioned by customer."""

    def is_first_purchase(column: str) -> Column:
        sort_order = [asc_nulls_last("is_return"), asc_nulls_last("order_date")]
        row_number = F.row_number().over(
            Window.partitionBy("customer_id", column).orderBy(sort_order)
        )
        return (
            (row_number == 1) & col("is_return").eqNullSafe(False) & isnotnull(column)
        )

    first_purchase_flags = {
        "new_orders": is_first_purchase("order_id"),
        "new_categories": is_first_purchase("category"),
    }
    return build_line_entries(transactions, **first_purchase_flags)


def summarise_days(
    transactions: DataFrame, summary: Aggregator = lambda days: days
) -> DataFrame:
    """Aggregate transactions into daily activity per customer, then apply the optional ``summary`` aggregator."""
    return aggregate_per_customer(
        transactions,
        gathered=lambda lines: summary(
            aggregate_by_day(build_colocated_entries(lines))
        ),
        spread=lambda lines: summary(aggregate_by_day(entries(lines))),
    )


def build_line_entries(transactions: DataFrame, **amounts: Column) -> DataFrame:
    """Build one entry per transaction line from its line-level amounts and any additional ``amounts``."""
    is_purchase = ~col("is_return")
    spend = when(is_purchase, col("line_revenue"))
    return to_activity_entries(
        transactions,
        col("order_date"),
        purchase_lines=is_purchase,
        priced_lines=spend.isNotNull(),
        return_lines=~is_purchase,
        spend=coalesce(spend, lit(0.0)),
        **amounts,
    )


def build_first_purchase_adjustments(
    incoming: DataFrame, existing: DataFrame, amount_column: str
) -> DataFrame:
    """Build the delta entries that reconcile ``incoming`` first purchases with already counted ``existing`` ones.

    A new key adds 1 on its day. A purchase earlier than the existing one moves the count to the earlier day.
    """
    join_keys = [name for name in incoming.columns if name != "day"]
    deltas_expr = "inline(array(struct(day AS on_day, 1 AS step), struct(known_day AS on_day, -1 AS step)))"
    adjustments = (
        incoming.join(existing.withColumnRenamed("day", "known_day"), join_keys, "left")
        .filter("known_day IS NULL OR day < known_day")
        .selectExpr("customer_id", deltas_expr)
        .filter("on_day IS NOT NULL")
    )
    return to_activity_entries(
        adjustments, col("on_day"), **{amount_column: col("step")}
    )


def to_activity_entries(table: DataFrame, day: Column, **amounts: Column) -> DataFrame:
    """Convert each row to an activity entry, defaulting unspecified amounts to 0."""
    amount_columns = [
        amounts.get(field.name, lit(0)).cast(field.dataType).alias(field.name)
        for field in AMOUNTS
    ]
    return table.select("customer_id", day.alias("day"), *amount_columns)


def get_first_purchases(transactions: DataFrame, column: str) -> DataFrame:
    """Return the first purchase ``day`` for each customer and non-null value of ``column``."""
    purchases = filter_purchases(transactions).filter(isnotnull(column))
    return purchases.groupBy("customer_id", column).agg(
        F.min("order_date").alias("day")
    )


def aggregate_by_day(activity: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum entries to one row per customer and day, with any extra aggregates."""
    return activity.groupBy("customer_id", "day").agg(
        *[F.sum(name).alias(name) for name in AMOUNTS.names], *extra_aggs
    )


def totals(activity: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each customer's totals over all entries, with any extra aggregates."""
    return activity.groupBy("customer_id").agg(
        *[total.alias(name) for name, total in _totals().items()], *extra_aggs
    )


def merge_partial_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``totals`` into one row per customer, with any extra aggregates."""
    date_aggs = {"first_purchase": F.min, "last_purchase": F.max}
    merge_aggs = [date_aggs.get(name, F.sum)(name).alias(name) for name in _totals()]
    return partial_totals.groupBy("customer_id").agg(*merge_aggs, *extra_aggs)


def recent_spend() -> Column:
    """Sum spend over the 30 days ending on ``as_of``, from the ``recent`` array of (day, spend) up to that date."""
    spend_in_window = f"if(datediff(as_of, entry.day) < {RECENT_DAYS}, entry.spend, 0)"
    return expr(f"aggregate(recent, 0D, (total, entry) -> total + {spend_in_window})")


def customer_date_window() -> WindowSpec:
    """Return a per-customer, date-ordered window for ``with_running_totals``; range frames are measured in days."""
    return Window.partitionBy("customer_id").orderBy("day_number")


def with_running_totals(days: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add each customer's end-of-day running totals, and any extra columns over ``customer_date_window``."""
    cumulative_window = customer_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: total.over(cumulative_window) for name, total in _totals().items()
    }
    return days.withColumn("day_number", unix_date("day")).withColumns(
        running_totals | extra_columns
    )


def purchase_day() -> Column:
    """Return the entry's day if it includes a purchase, otherwise null."""
    return when(col("purchase_lines") > 0, col("day"))


def _totals() -> dict[str, Column]:
    return {
        "first_purchase": F.min(purchase_day()),
        "last_purchase": F.max(purchase_day()),
        "frequency": F.sum("new_orders"),
        "monetary": F.sum("spend"),
        "n_categories": F.sum("new_categories"),
        "n_line_items": F.sum("priced_lines"),
        "n_returns": F.sum("return_lines"),
    }
