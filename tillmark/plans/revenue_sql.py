"""DuckDB SQL equivalents of the revenue analyses, run against views named after the input tables."""

from tillmark.plans.cleaning_sql import CLEAN_TRANSACTIONS, PURCHASES

LAST_DAY = "(SELECT max(order_date) FROM transactions_raw)"


def round_to_two_decimals(expr: str) -> str:
    return f"round(({expr})::DECIMAL(30, 8), 2)::DOUBLE"


def monthly_trend_query(transactions_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (previous), {round_to_two_decimals("revenue / orders")} AS avg_order_value,
           {round_to_two_decimals("100 * (revenue - previous) / nullif(previous, 0)")} AS mom_growth_pct
    FROM (
        SELECT strftime(order_date, '%Y-%m') AS month, sum(line_revenue) AS revenue,
               count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
               lag(sum(line_revenue)) OVER (ORDER BY min(order_date)) AS previous
        FROM ({transactions_sql}) WHERE NOT is_return GROUP BY 1
    )
    """


MONTHLY_REVENUE_TREND = monthly_trend_query(CLEAN_TRANSACTIONS)

CUSTOMER_REVENUE_RANKS = f"""
SELECT *, rank() OVER (ORDER BY round(total_revenue, 4) DESC NULLS LAST) AS revenue_rank,
       ntile(10) OVER (ORDER BY round(total_revenue, 4) DESC NULLS LAST, customer_id)::INTEGER AS revenue_decile
FROM (SELECT customer_id, sum(line_revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders
      FROM ({PURCHASES}) GROUP BY ALL)
"""

TOP_CUSTOMERS_BY_REVENUE_RANK = f"SELECT * FROM ({CUSTOMER_REVENUE_RANKS}) ORDER BY revenue_rank, customer_id LIMIT 20"

REVENUE_BY_DECILE = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       sum(revenue) OVER (ORDER BY revenue_decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT revenue_decile, count(*) AS customers, sum(total_orders)::BIGINT AS orders,
             coalesce(sum(total_revenue), 0) AS revenue, min(total_revenue) AS min_revenue,
             max(total_revenue) AS max_revenue
      FROM ({CUSTOMER_REVENUE_RANKS}) GROUP BY ALL)
"""

CATEGORY_SHARE_OF_REVENUE = f"""
WITH bought AS ({PURCHASES})
SELECT category, sum(line_revenue) AS category_revenue,
       {round_to_two_decimals("100 * category_revenue / nullif((SELECT sum(line_revenue) FROM bought), 0)")}
           AS pct_of_total_revenue
FROM bought GROUP BY category
"""

MONTHLY_CATEGORY_NET_REVENUE = f"""
SELECT *, gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY month), 0) AS gross_share
FROM (SELECT order_year_month AS month, category, count(*) FILTER (NOT is_return) AS purchase_lines,
             count(*) FILTER (is_return) AS return_lines,
             round(coalesce(sum(line_revenue) FILTER (NOT is_return), 0), 4) AS gross_revenue,
             round(coalesce(-sum(line_revenue) FILTER (is_return), 0), 4) AS returned_revenue,
             round(gross_revenue - returned_revenue, 4) AS net_revenue
      FROM ({CLEAN_TRANSACTIONS}) GROUP BY 1, 2)
"""

RFM_RAW_COMPONENTS = f"""
SELECT customer_id, ({LAST_DAY} - max(order_date))::INTEGER AS recency_days, count(DISTINCT order_id) AS frequency,
       round(sum(line_revenue)::DECIMAL(30, 4), 2)::DOUBLE AS monetary
FROM ({PURCHASES}) GROUP BY 1
"""

_COHORT_MEMBERS = """
SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
       count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
FROM customers_raw WHERE signup_date IS NOT NULL
"""
_MEMBER_PURCHASES = f"""
SELECT *, date_diff('month', signup_date, order_date) AS age FROM ({PURCHASES}) JOIN ({_COHORT_MEMBERS}) USING (customer_id)
"""
_RETENTION_COLUMNS = ", ".join(
    f"count(DISTINCT customer_id) FILTER (age = {months}) / cohort_size AS retention_m{months}"
    for months in (1, 3, 6)
)

MONTHLY_SIGNUP_COHORT_RETENTION = f"""
SELECT cohort_month, cohort_size, {_RETENTION_COLUMNS} FROM ({_MEMBER_PURCHASES}) GROUP BY 1, 2 ORDER BY 1 LIMIT 18
"""

COHORT_RETENTION_MATRIX = f"""
WITH triangle AS (
    SELECT DISTINCT cohort_month, cohort_size, unnest(range(date_diff('month', signup_date, {LAST_DAY}) + 1)) AS age
    FROM ({_COHORT_MEMBERS})
)
SELECT cohort_month, age::INTEGER AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(line_revenue), 0) AS revenue,
       active_customers / cohort_size AS retention
FROM triangle LEFT JOIN ({_MEMBER_PURCHASES}) USING (cohort_month, cohort_size, age) GROUP BY 1, 2, 3
"""

# The exact counts that the two sketch-based jobs estimate.
EXACT_MONTHLY_ACTIVES = """
SELECT month, place AS region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month, coalesce(region, 'Unknown') AS place
      FROM transactions_raw WHERE quantity >= 0)
GROUP BY GROUPING SETS ((month, place), (month))
"""

EXACT_DAILY_ACTIVE_BASE = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
    FROM transactions_raw
)
SELECT date, count(DISTINCT customer_id) FILTER (order_date >= date - 90) AS active_customers,
       count(DISTINCT customer_id) AS customers_to_date
FROM calendar
LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM transactions_raw WHERE quantity >= 0) ON order_date <= date
GROUP BY date
"""
