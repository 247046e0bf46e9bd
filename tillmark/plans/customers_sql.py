"""DuckDB SQL equivalents of the customer jobs, run against views named after the input tables.

The feature queries favour clarity over speed: each (customer, date) pair is joined to all line items up to that date.
"""

from tillmark.plans.cleaning_sql import CLEAN_TRANSACTIONS
from tillmark.plans.revenue_sql import LAST_DAY


def point_in_time_features_query(transactions_sql: str, customer_dates_sql: str) -> str:
    """Build a query returning ``as_of`` and the features on that date for customer rows with an ``as_of`` column."""
    return f"""
    SELECT as_of, customer_id, value_tier, signup_date, region, last_purchase, first_purchase, frequency, monetary,
           coalesce(monetary / nullif(frequency, 0), 0) AS avg_basket_value, n_categories, n_line_items,
           (as_of - coalesce(last_purchase, signup_date))::INTEGER AS recency_days,
           coalesce(last_purchase - first_purchase, 0)::INTEGER AS tenure_days,
           (as_of - first_purchase)::INTEGER AS purchase_span_days,
           30 * frequency / greatest(purchase_span_days, 1) AS purchase_rate,
           CASE WHEN frequency > 0 THEN returned ELSE 0 END AS n_returns,
           coalesce(returned / nullif(frequency, 0), 0) AS return_rate, spend_last_30d,
           coalesce(spend_last_30d / (30 * nullif(monetary, 0) / greatest(purchase_span_days, 30)), 0)
               AS spend_trend_ratio
    FROM (
        SELECT as_of, c.customer_id, value_tier, signup_date, c.region,
               max(order_date) FILTER (NOT is_return) AS last_purchase,
               min(order_date) FILTER (NOT is_return) AS first_purchase,
               count(DISTINCT order_id) FILTER (NOT is_return) AS frequency,
               coalesce(sum(line_revenue) FILTER (NOT is_return), 0) AS monetary,
               count(DISTINCT category) FILTER (NOT is_return) AS n_categories,
               count(line_revenue) FILTER (NOT is_return) AS n_line_items,
               count(*) FILTER (is_return) AS returned,
               coalesce(sum(line_revenue) FILTER (NOT is_return AND order_date > as_of - 30), 0) AS spend_last_30d
        FROM ({customer_dates_sql}) c
        LEFT JOIN ({transactions_sql}) t ON t.customer_id = c.customer_id AND order_date <= as_of
        WHERE signup_date <= as_of GROUP BY ALL
    )
    """


def features_as_of_query(
    as_of_sql: str,
    transactions_sql: str = CLEAN_TRANSACTIONS,
    customers_sql: str = "FROM customers_raw",
) -> str:
    customer_dates_sql = f"SELECT *, {as_of_sql} AS as_of FROM ({customers_sql})"
    return f"SELECT * EXCLUDE (as_of) FROM ({point_in_time_features_query(transactions_sql, customer_dates_sql)})"


def rfm_scores_query(features_sql: str) -> str:
    def build_quintile_sql(metric_sql: str) -> str:
        row_number_sql = f"row_number() OVER (ORDER BY {metric_sql}, customer_id)"
        return f"greatest(1, ceil(5 * ({row_number_sql} - 1) / nullif(count(*) OVER () - 1, 0)))::INTEGER"

    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_score
    FROM (SELECT *, (recency_days > 90)::INTEGER AS is_churned, 6 - {build_quintile_sql("recency_days")} AS r_score,
                 {build_quintile_sql("frequency")} AS f_score, {build_quintile_sql("round(monetary, 4)")} AS m_score
          FROM ({features_sql}))
    """


CUSTOMER_FEATURES_AS_OF = features_as_of_query("DATE '2024-06-30'")

BUILD_CUSTOMER_FEATURES = rfm_scores_query(features_as_of_query(LAST_DAY))

_SCORED_CUSTOMERS = """
SELECT * FROM customers_raw JOIN (SELECT DISTINCT customer_id, scored_on AS as_of FROM score_log) USING (customer_id)
"""
POINT_IN_TIME_FEATURES = f"""
SELECT as_of AS scored_on, * EXCLUDE (as_of) FROM ({point_in_time_features_query(CLEAN_TRANSACTIONS, _SCORED_CUSTOMERS)})
"""

CURRENT_CHURN_BY_TIER_REGION = f"""
SELECT value_tier, region, count(*) AS customers, count(*) FILTER (frequency = 0) AS never_purchased,
       count(*) FILTER (is_churned = 1) AS churned_customers, avg(is_churned) AS churn_rate,
       sum(f.monetary) AS monetary, sum(f.monetary * is_churned) AS churned_monetary
FROM ({BUILD_CUSTOMER_FEATURES}) f GROUP BY 1, 2
"""

RFM_MIGRATION = f"""
SELECT was.rfm_score AS previous_rfm_score, now.rfm_score, count(*) AS customers,
       count(*) FILTER (was.is_churned = 0 AND now.is_churned = 1) AS newly_churned,
       count(*) FILTER (was.is_churned = 1 AND now.is_churned = 0) AS won_back
FROM ({BUILD_CUSTOMER_FEATURES}) now LEFT JOIN ({rfm_scores_query(features_as_of_query(f"{LAST_DAY} - 90"))}) was USING (customer_id)
GROUP BY 1, 2
"""
