"""DuckDB SQL equivalents of the non-clustering segment jobs, run against views named after the input tables."""

from tillmark.models.segmentation import CLUSTER_FEATURES
from tillmark.plans.customers_sql import BUILD_CUSTOMER_FEATURES

_SCALED = ", ".join(
    f"CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0 "
    f"ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z_{name}"
    for name in CLUSTER_FEATURES
)
SCALED_CLUSTER_FEATURES = (
    f"SELECT customer_id, {_SCALED} FROM ({BUILD_CUSTOMER_FEATURES})"
)

CLUSTER_FEATURE_STATS = f"WITH features AS ({BUILD_CUSTOMER_FEATURES})" + "\nUNION ALL\n".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS customers, avg(x) AS mean, stddev_pop(x) AS std,
           quantile_cont(x, 0.5) AS median, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM features)
    """ for name in CLUSTER_FEATURES
)

RFM_CELL_SEGMENTS = f"""
WITH features AS ({BUILD_CUSTOMER_FEATURES})
SELECT r_score, f_score, m_score, count(*) AS customers, avg(recency_days) AS avg_recency_days,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary, avg(is_churned) AS churn_rate,
       CASE WHEN avg_recency_days > 1.5 * r AND avg_monetary < m THEN 'At Risk / Lapsed'
            WHEN avg_monetary >= 2 * m AND avg_frequency >= f THEN 'VIP / Champions'
            WHEN avg_frequency >= f AND avg_recency_days <= r THEN 'Loyal Regulars'
            WHEN avg_frequency < 0.5 * f AND avg_monetary < 0.5 * m THEN 'Low-Engagement / New'
            ELSE 'Steady / Average' END AS segment
FROM features, (SELECT median(recency_days) AS r, median(frequency) AS f, median(monetary) AS m FROM features)
GROUP BY r_score, f_score, m_score, r, f, m
"""
