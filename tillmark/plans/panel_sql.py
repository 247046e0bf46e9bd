"""DuckDB SQL equivalents of the churn panel jobs, run against views named after the input tables."""

from tillmark.models.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tillmark.plans.cleaning_sql import (
    CLAMPED_PRICE,
    CLEAN_TRANSACTIONS,
    DISTINCT_LINES,
    fences_query,
)
from tillmark.plans.customers_sql import point_in_time_features_query


def snapshots_query(transactions_sql: str, stride: int = 45) -> str:
    return f"""
    SELECT unnest(generate_series(min(order_date) + 180, max(order_date) - 90, INTERVAL {stride} DAY))::DATE AS t0
    FROM ({transactions_sql})
    """


def panel_query(transactions_sql: str, stride: int = 45) -> str:
    customer_dates_sql = f"SELECT c.*, t0 AS as_of FROM customers_raw c, ({snapshots_query('FROM history', stride)})"
    return f"""
    WITH history AS ({transactions_sql})
    SELECT as_of AS t0, * EXCLUDE (as_of),
           (NOT EXISTS (FROM history h WHERE h.customer_id = f.customer_id AND NOT is_return
                        AND order_date > as_of AND order_date <= as_of + 90))::INTEGER AS future_churn
    FROM ({point_in_time_features_query("FROM history", customer_dates_sql)}) f WHERE frequency >= 1 AND recency_days <= 90
    """


_SNAPSHOTS = snapshots_query("FROM transactions_raw")
BUILD_CHURN_PANEL = panel_query(CLEAN_TRANSACTIONS)
WEEKLY_CHURN_PANEL = panel_query(CLEAN_TRANSACTIONS, stride=7)

CHURN_PANEL_SUMMARY = f"""
SELECT t0, row_number() OVER (ORDER BY t0)::INTEGER AS snapshot_no, t0 + 90 AS window_end,
       count(customer_id) AS panel_rows, count(*) FILTER (future_churn = 1) AS churners,
       avg(future_churn) AS churn_rate, count(*) FILTER (t0 = entered) AS new_customers
FROM ({_SNAPSHOTS})
LEFT JOIN (SELECT *, min(t0) OVER (PARTITION BY customer_id) AS entered FROM ({BUILD_CHURN_PANEL})) USING (t0)
GROUP BY t0
"""

CHURN_PANEL_OVERVIEW = f"""
SELECT count(*) AS panel_rows, count(DISTINCT t0) AS snapshots, count(DISTINCT customer_id) AS customers,
       avg(future_churn) AS churn_rate
FROM ({BUILD_CHURN_PANEL})
"""

_KNOWN_LINES = (
    f"SELECT * FROM ({_SNAPSHOTS}) JOIN ({DISTINCT_LINES}) ON order_date <= t0"
)
PANEL_LEAKAGE_AUDIT = f"""
WITH audited AS (
    SELECT t0, customer_id, monetary, upper_fence, max(order_date) FILTER (order_date <= t0) AS last_known,
           min(order_date) FILTER (order_date > t0 AND order_date <= t0 + 90) AS first_label,
           max(order_date) FILTER (order_date > t0 AND order_date <= t0 + 90) AS last_label,
           coalesce(sum(quantity * {CLAMPED_PRICE}) FILTER (order_date <= t0), 0) AS honest_monetary
    FROM ({BUILD_CHURN_PANEL})
    JOIN ({fences_query(_KNOWN_LINES, "t0,")}) USING (t0)
    JOIN ({DISTINCT_LINES}) USING (customer_id)
    WHERE quantity >= 0 GROUP BY ALL
)
SELECT t0, count(*) AS panel_rows, max(last_known) AS latest_feature_date, min(first_label) AS first_label_date,
       max(last_label) AS last_label_date, any_value(upper_fence) AS upper_fence_as_of,
       count(*) FILTER (abs(honest_monetary - monetary) > 0.001) AS rows_changed
FROM audited GROUP BY t0
"""

SPLIT_PANEL = f"""
SELECT * EXCLUDE (place, dates),
       CASE WHEN place <= greatest(1, dates * 6 // 10) THEN 'train'
            WHEN place <= greatest(1, dates * 6 // 10) + greatest(1, dates * 2 // 10) THEN 'val'
            ELSE 'test' END AS split
FROM (SELECT *, dense_rank() OVER (ORDER BY t0) AS place, count(DISTINCT t0) OVER () AS dates
      FROM ({BUILD_CHURN_PANEL}))
"""

TEMPORAL_SPLIT = f"SELECT t0, customer_id, future_churn, split FROM ({SPLIT_PANEL})"

TEMPORAL_SPLIT_SUMMARY = f"""
SELECT split, count(DISTINCT t0) AS snapshots, min(t0) AS first_t0, max(t0) AS last_t0, count(t0) AS panel_rows,
       avg(future_churn) AS churn_rate
FROM (SELECT unnest(['train', 'val', 'test']) AS split) LEFT JOIN ({SPLIT_PANEL}) USING (split) GROUP BY split
"""

MAJORITY_BASELINE = f"""
SELECT 'baseline_majority_class' AS model, predicted_class, test_rows, 0.5::DOUBLE AS roc_auc,
       round(churners / test_rows, 4) AS pr_auc, round(predicted_class * churners / test_rows, 4) AS "precision",
       (predicted_class * sign(churners))::DOUBLE AS recall,
       round(predicted_class * 2 * churners / (churners + test_rows), 4) AS f1
FROM (SELECT (avg(future_churn) FILTER (split = 'train') > 0.5)::INTEGER AS predicted_class,
             count(*) FILTER (split = 'test') AS test_rows, sum(future_churn) FILTER (split = 'test') AS churners
      FROM ({SPLIT_PANEL}))
"""

_SCALED = ", ".join(
    f"({name} - (SELECT avg({name}) FROM fitting)) "
    f"/ (SELECT CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END FROM fitting) AS z_{name}"
    for name in NUMERIC_FEATURES
)
_CATEGORY_LEVELS = ", ".join(
    f"list(DISTINCT {name} ORDER BY {name} NULLS LAST) AS {name}_slots"
    for name in CATEGORICAL_FEATURES
)
_ONE_HOT_COLUMNS = ", ".join(
    f"list_transform({name}_slots, lambda slot: (slot IS NOT DISTINCT FROM {name})::INTEGER) AS {name}_onehot"
    for name in CATEGORICAL_FEATURES
)
CHURN_DESIGN_MATRIX = f"""
WITH panel AS ({SPLIT_PANEL}), fitting AS (FROM panel WHERE split = 'train')
SELECT t0, customer_id, split, future_churn,
       CASE WHEN split = 'train'
            THEN count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, future_churn))
       END AS class_weight,
       {_SCALED}, {_ONE_HOT_COLUMNS}
FROM panel, (SELECT {_CATEGORY_LEVELS} FROM fitting)
"""
