"""DuckDB SQL batch queries that compute the final results of the streaming jobs from full tables."""

from tillmark.plans.cleaning_sql import FENCES, LINE_COLUMNS_SQL, clean_lines_query
from tillmark.plans.customers_sql import point_in_time_features_query
from tillmark.plans.ingest_sql import CLASSIFIED_LINES
from tillmark.plans.refresh_sql import LAST_MERGED_DAY, MERGE_FEED_INTO_CLEAN
from tillmark.plans.revenue_sql import LAST_DAY

STREAM_CSV_FOLDER = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (is_valid IS NULL) AS skipped_lines, count(*) FILTER (NOT is_valid) AS rejected_lines,
       coalesce(sum(quantity) FILTER (is_valid), 0)::BIGINT AS net_quantity,
       min(order_date) FILTER (is_valid) AS first_date, max(order_date) FILTER (is_valid) AS last_date
FROM export_lines LEFT JOIN (SELECT *, reason IS NULL AS is_valid FROM ({CLASSIFIED_LINES})) USING (file_name, line_no)
GROUP BY file_name
"""

_DISTINCT_FEED_LINES = f"SELECT {LINE_COLUMNS_SQL}, min(received_at) AS first_received_at FROM transaction_feed GROUP BY ALL"
STREAM_CLEAN_LINES = clean_lines_query(
    _DISTINCT_FEED_LINES, FENCES, ", first_received_at"
)

STREAM_DAILY_REVENUE = f"""
SELECT order_date, region, count(*) FILTER (NOT late) AS lines,
       coalesce(sum(line_revenue) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS late_lines,
       coalesce(sum(line_revenue) FILTER (late), 0) AS late_revenue
FROM (SELECT *, first_received_at::DATE > order_date + 7 AS late FROM ({STREAM_CLEAN_LINES}) WHERE NOT is_return)
GROUP BY ALL
"""

STREAM_TIER_REVENUE = f"""
SELECT order_year_month AS month, value_tier, coalesce(sum(line_revenue), 0) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
FROM ({STREAM_CLEAN_LINES}) LEFT JOIN customers_raw USING (customer_id) WHERE NOT is_return GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, min(order_date) FILTER (NOT is_return) AS first_purchase,
       max(order_date) FILTER (NOT is_return) AS last_purchase,
       ({LAST_MERGED_DAY} - last_purchase)::INTEGER AS recency_days,
       count(DISTINCT order_id) FILTER (NOT is_return) AS frequency,
       coalesce(sum(line_revenue) FILTER (NOT is_return), 0) AS monetary, count(*) FILTER (is_return) AS n_returns
FROM ({MERGE_FEED_INTO_CLEAN}) GROUP BY customer_id HAVING frequency > 0
"""

STREAM_ACTIVITY_SPELLS = f"""
WITH bought AS (FROM transactions_raw WHERE quantity >= 0),
gaps AS (
    SELECT *, coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), 0) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM bought)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM gaps
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end,
       count(DISTINCT order_date) AS purchase_days, count(DISTINCT order_id) AS orders, spell > 0 AS is_comeback,
       {LAST_DAY} > spell_end + 90 AS has_lapsed
FROM bought JOIN numbered USING (customer_id, order_date) GROUP BY customer_id, spell
"""

# Input features for the streaming churn scores.
_FEED_CUSTOMERS = """
SELECT * FROM customers_raw
JOIN (SELECT customer_id, max(order_date) AS as_of FROM merged GROUP BY 1 HAVING count(first_received_at) > 0)
USING (customer_id)
"""
FEATURES_AT_LAST_DELIVERY = f"""
WITH merged AS ({MERGE_FEED_INTO_CLEAN})
SELECT * FROM ({point_in_time_features_query("FROM merged", _FEED_CUSTOMERS)}) WHERE frequency > 0
"""
