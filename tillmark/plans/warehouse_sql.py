"""DuckDB SQL equivalents of the warehouse jobs, run against views named after the input tables."""

from tillmark.plans import revenue_sql
from tillmark.plans.cleaning_sql import CLEAN_TRANSACTIONS

LOAD_WAREHOUSE_TABLES = f"""
SELECT 'transactions' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers,
       min(order_date) AS first_date, max(order_date) AS last_date, coalesce(sum(line_revenue), 0) AS net_revenue
FROM ({CLEAN_TRANSACTIONS})
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id), min(signup_date), max(signup_date), NULL
FROM customers_raw
"""

_ANALYSES = {
    "monthly_revenue_trend": (revenue_sql.MONTHLY_REVENUE_TREND, "revenue"),
    "top_customers_by_revenue_rank": (
        revenue_sql.TOP_CUSTOMERS_BY_REVENUE_RANK,
        "total_revenue",
    ),
    "category_share_of_revenue": (
        revenue_sql.CATEGORY_SHARE_OF_REVENUE,
        "category_revenue",
    ),
    "monthly_signup_cohort_retention": (
        revenue_sql.MONTHLY_SIGNUP_COHORT_RETENTION,
        "cohort_size",
    ),
    "rfm_raw_components": (revenue_sql.RFM_RAW_COMPONENTS, "frequency"),
}
RUN_NAMED_ANALYSES = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS analysis, count(*) AS row_count,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE {sql})) AS column_names,
           coalesce(sum({control_column}), 0)::DOUBLE AS control_total
    FROM ({sql})
    """ for name, (sql, control_column) in _ANALYSES.items())

REGION_NET_REVENUE = f"SELECT region, sum(line_revenue) AS net_revenue FROM ({CLEAN_TRANSACTIONS}) GROUP BY region"
_STATEMENTS = {name: sql for name, (sql, _) in _ANALYSES.items()} | {
    "region_net_revenue": REGION_NET_REVENUE
}
RUN_ANALYST_SQL_FILE = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS analysis, row_key, column_name, "value"
    FROM (SELECT row_key, COLUMNS(* EXCLUDE row_key)::DOUBLE FROM ({sql}) AS cells (row_key))
    UNPIVOT INCLUDE NULLS ("value" FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    """ for name, sql in _STATEMENTS.items())
