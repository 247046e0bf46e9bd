"""Revenue by month, category and customer. Window functions here run only over months, deciles or the top N rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    rank,
    row_number,
    try_divide,
    when,
)

from tillmark.functions.dates import month_label, month_start
from tillmark.functions.numbers import round_money, sum_or_zero, round_ratio
from tillmark.operators.cleaning import latest_date, filter_purchases
from tillmark.operators.ranking import tile, with_position, with_rank
from tillmark.sources.scratch import materialize

DECILES = 10
TOP_CUSTOMERS = 20


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate purchase revenue, order count and buyer count for each month with purchases."""
    return (
        filter_purchases(transactions)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("line_revenue").alias("revenue"),
            count_distinct("order_id").alias("orders"),
            count_distinct("customer_id").alias("active_customers"),
        )
        .withColumn("month", month_label("month"))
    )


def with_growth(month_totals: DataFrame) -> DataFrame:
    """Add average order value and revenue growth relative to the previous available month."""
    revenue = col("revenue")
    previous_revenue = lag(revenue).over(Window.orderBy("month"))
    return month_totals.withColumns(
        {
            "avg_order_value": round_ratio(revenue / col("orders")),
            "mom_growth_pct": round_ratio(
                try_divide(100 * (revenue - previous_revenue), previous_revenue)
            ),
        }
    )


def monthly_trend(transactions: DataFrame) -> DataFrame:
    return with_growth(monthly_totals(transactions)).orderBy("month")


def category_shares(transactions: DataFrame) -> DataFrame:
    """Return each category's purchase revenue and percentage of the total, largest first."""
    categories = (
        filter_purchases(transactions)
        .groupBy("category")
        .agg(F.sum("line_revenue").alias("category_revenue"))
    )
    total = categories.agg(F.sum("category_revenue")).scalar()
    share = round_ratio(try_divide(100 * col("category_revenue"), total))
    return categories.withColumn("pct_of_total_revenue", share).orderBy(
        desc("category_revenue"), "category"
    )


def monthly_category_net(transactions: DataFrame) -> DataFrame:
    """Compute gross, returned and net revenue per month and category, with the share of monthly gross revenue."""
    is_return = col("is_return")
    revenue = col("line_revenue")
    category_totals = materialize(
        transactions.groupBy(month_start("order_date").alias("month"), "category").agg(
            count_if(~is_return).alias("purchase_lines"),
            count_if(is_return).alias("return_lines"),
            round_money(sum_or_zero(when(~is_return, revenue))).alias("gross_revenue"),
            round_money(sum_or_zero(when(is_return, -revenue))).alias(
                "returned_revenue"
            ),
            round_money(sum_or_zero(revenue)).alias("net_revenue"),
        )
    )
    # Free-text categories can make a month too large for a window, so broadcast the totals (one row per month).
    month_totals = category_totals.groupBy("month").agg(
        F.sum("gross_revenue").alias("month_gross")
    )
    return (
        category_totals.join(broadcast(month_totals), "month")
        .withColumns(
            {
                "month": month_label("month"),
                "gross_share": try_divide("gross_revenue", "month_gross"),
            }
        )
        .drop("month_gross")
    )


def rfm_components(transactions: DataFrame) -> DataFrame:
    """Compute days since the last purchase, order count and total spend for each buyer."""
    return (
        filter_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_purchase"),
            count_distinct("order_id").alias("frequency"),
            F.round(round_money(F.sum("line_revenue")), 2).alias("monetary"),
        )
        .select(
            "customer_id",
            datediff(latest_date(transactions), "last_purchase").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_ranks(transactions: DataFrame) -> DataFrame:
    """Return each buyer's revenue, order count, rank and decile. Tied buyers share a rank."""
    return _select_ranking_columns(
        with_rank(
            _aggregate_by_buyer(transactions), "compared_revenue", _revenue_desc_order()
        )
    )


def top_customers(transactions: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top rows of ``customer_ranks``. Ranking them requires only those rows and the total buyer count."""
    buyers = materialize(_aggregate_by_buyer(transactions))
    top_buyers = buyers.orderBy(_revenue_desc_order()).limit(limit)
    ranked = top_buyers.withColumns(
        {
            "rank": rank()
            .over(Window.orderBy(desc("compared_revenue")))
            .cast("bigint"),
            "position": row_number().over(Window.orderBy(_revenue_desc_order())),
            "total_rows": buyers.agg(count("*")).scalar(),
        }
    )
    return _select_ranking_columns(ranked.orderBy("position"))


def decile_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue per revenue decile, with individual and cumulative revenue shares."""
    buyers = with_position(_aggregate_by_buyer(transactions), _revenue_desc_order())
    deciles = buyers.groupBy(_decile()).agg(
        count("*").alias("customers"),
        F.sum("total_orders").alias("orders"),
        sum_or_zero("total_revenue").alias("revenue"),
        F.min("total_revenue").alias("min_revenue"),
        F.max("total_revenue").alias("max_revenue"),
    )
    cumulative_window = Window.orderBy("revenue_decile")
    total = F.sum("revenue").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return deciles.withColumns(
        {
            "revenue_share": try_divide("revenue", total),
            "cumulative_share": try_divide(
                F.sum("revenue").over(cumulative_window), total
            ),
        }
    )


def _aggregate_by_buyer(transactions: DataFrame) -> DataFrame:
    return (
        filter_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.sum("line_revenue").alias("total_revenue"),
            count_distinct("order_id").alias("total_orders"),
        )
        .withColumn("compared_revenue", round_money("total_revenue"))
    )


def _revenue_desc_order() -> list[Column]:
    return [desc("compared_revenue"), asc("customer_id")]


def _decile() -> Column:
    return tile(col("position"), col("total_rows"), DECILES).alias("revenue_decile")


def _select_ranking_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "customer_id",
        "total_revenue",
        "total_orders",
        col("rank").alias("revenue_rank"),
        _decile(),
    )
