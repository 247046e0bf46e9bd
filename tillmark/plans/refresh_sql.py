"""DuckDB SQL equivalents of the refresh jobs. Each result is fully recomputed, without using stored state."""

from tillmark.plans.cleaning_sql import FENCES, LINE_COLUMNS_SQL, clean_lines_query
from tillmark.plans.customers_sql import (
    BUILD_CUSTOMER_FEATURES,
    features_as_of_query,
    rfm_scores_query,
)
from tillmark.plans.panel_sql import BUILD_CHURN_PANEL, panel_query
from tillmark.plans.revenue_sql import monthly_trend_query

_ALL_LINES = f"""
SELECT {LINE_COLUMNS_SQL}, CASE WHEN count(*) = count(received_at) THEN min(received_at) END AS first_received_at
FROM (FROM transactions_raw UNION ALL BY NAME FROM transaction_feed) GROUP BY ALL
"""
MERGE_FEED_INTO_CLEAN = clean_lines_query(_ALL_LINES, FENCES, ", first_received_at")
LAST_MERGED_DAY = f"(SELECT max(order_date) FROM ({_ALL_LINES}))"

UPSERT_CUSTOMERS = """
SELECT customer_id, value_tier, signup_date, region, updated_at,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN customer_id IN (SELECT customer_id FROM customers_raw) THEN 'updated' ELSE 'inserted' END AS origin
FROM (FROM customers_raw UNION ALL BY NAME FROM customer_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""

REFRESH_MONTHLY_REVENUE = f"""
WITH merged AS ({MERGE_FEED_INTO_CLEAN})
SELECT * FROM ({monthly_trend_query("FROM merged")})
JOIN (SELECT order_year_month AS month, count(first_received_at) AS added_lines,
             CASE added_lines WHEN count(*) THEN 'new' WHEN 0 THEN 'kept' ELSE 'restated' END AS status
      FROM merged WHERE NOT is_return GROUP BY 1) USING (month)
"""

REFRESH_CUSTOMER_FEATURES = rfm_scores_query(
    features_as_of_query(LAST_MERGED_DAY, MERGE_FEED_INTO_CLEAN, UPSERT_CUSTOMERS)
)

EXTEND_CHURN_PANEL = f"""
SELECT now.*, was.future_churn AS previous_future_churn
FROM ({panel_query(MERGE_FEED_INTO_CLEAN)}) now LEFT JOIN ({BUILD_CHURN_PANEL}) was USING (t0, customer_id)
"""

_HEADLINE = f"SELECT count(*) FILTER (is_churned = 0) AS active FROM ({REFRESH_CUSTOMER_FEATURES})"
_IS_NEW_CUSTOMER = (
    f"customer_id NOT IN (SELECT customer_id FROM ({BUILD_CUSTOMER_FEATURES}))"
)
_LABEL_CHANGES = (
    "previous_future_churn IS NULL",
    "previous_future_churn != future_churn",
)
# Stage name -> (query, new-row predicate, revised-row predicate, column to sum).
_STAGES = {
    "merge_feed_into_clean": (
        MERGE_FEED_INTO_CLEAN,
        "first_received_at IS NOT NULL",
        "false",
        "line_revenue",
    ),
    "upsert_customers": (
        UPSERT_CUSTOMERS,
        "origin = 'inserted'",
        "origin = 'updated'",
        None,
    ),
    "refresh_monthly_revenue": (
        REFRESH_MONTHLY_REVENUE,
        "status = 'new'",
        "status = 'restated'",
        "revenue",
    ),
    "refresh_customer_features": (
        REFRESH_CUSTOMER_FEATURES,
        _IS_NEW_CUSTOMER,
        "false",
        "monetary",
    ),
    "extend_churn_panel": (EXTEND_CHURN_PANEL, *_LABEL_CHANGES, "future_churn"),
    "assign_saved_segments": (
        REFRESH_CUSTOMER_FEATURES,
        _IS_NEW_CUSTOMER,
        "false",
        "frequency",
    ),
    "publish_dashboard_tables": (_HEADLINE, "false", "false", "active"),
}
CHANGES_BY_REFRESH_STAGE = "\nUNION ALL\n".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, count(*) FILTER ({new_predicate}) AS new_rows,
           count(*) FILTER ({revised_predicate}) AS revised_rows,
           {f"coalesce(sum({sum_column}), 0)" if sum_column else "NULL"}::DOUBLE AS total
    FROM ({stage_sql})
    """
    for stage, (
        stage_sql,
        new_predicate,
        revised_predicate,
        sum_column,
    ) in _STAGES.items()
)

ROWS_BY_TABLE_AND_MONTH = f"""
SELECT 'transactions' AS table_name, order_year_month AS month, count(*) AS row_count,
       count(first_received_at) AS delivered_rows, max(first_received_at) AS latest_at,
       coalesce(sum(line_revenue), 0) AS net_revenue
FROM ({MERGE_FEED_INTO_CLEAN}) GROUP BY ALL
UNION ALL
SELECT 'customers', strftime(signup_date, '%Y-%m'), count(*), count(updated_at), max(updated_at), NULL
FROM ({UPSERT_CUSTOMERS}) GROUP BY ALL
"""
