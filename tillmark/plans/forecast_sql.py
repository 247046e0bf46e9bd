"""DuckDB SQL equivalents of the revenue time series jobs, run against views named after the input tables."""

from tillmark.plans.cleaning_sql import PURCHASES

_MAPE = "avg(abs(greatest(revenue, 1) - greatest(lag_7, 1)) / greatest(revenue, 1))"


def series_features_query(series_sql: str, partition_clause: str = "") -> str:
    lag_columns = ", ".join(
        f"lag(revenue, {lag_days}) OVER days AS lag_{lag_days}"
        for lag_days in (1, 7, 14, 28)
    )
    rolling_columns = ", ".join(
        f"CASE WHEN row_number() OVER days > {window_days} THEN {agg_function}(revenue) "
        f"OVER (days ROWS BETWEEN {window_days} PRECEDING AND 1 PRECEDING) END AS rolling_{stat_name}_{window_days}"
        for window_days in (7, 14, 30)
        for stat_name, agg_function in (("mean", "avg"), ("std", "stddev_samp"))
    )
    return f"""
    SELECT *, (isodow(date) - 1)::INTEGER AS dow, month(date)::INTEGER AS month,
           (isodow(date) >= 6)::INTEGER AS is_weekend, dayofyear(date)::INTEGER AS day_of_year, {lag_columns}, {rolling_columns},
           list_avg([lag_7, lag_14, lag(revenue, 21) OVER days, lag_28]) AS same_dow_avg_4wk,
           (month(date) >= 11)::INTEGER AS is_holiday_season, revenue - lag_7 AS target_residual,
           CASE WHEN row_number() OVER days <= 30 THEN 'warmup'
                WHEN date > max(date) OVER () - 60 THEN 'test' ELSE 'train' END AS split
    FROM ({series_sql}) WINDOW days AS ({partition_clause} ORDER BY date)
    """


DAILY_REVENUE_SERIES = f"""
WITH bought AS ({PURCHASES})
SELECT date, coalesce(sum(line_revenue), 0) AS revenue
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date FROM bought)
LEFT JOIN bought ON order_date = date GROUP BY date
"""

DAILY_SERIES_FEATURES = series_features_query(DAILY_REVENUE_SERIES)

SEASONAL_NAIVE_ERRORS = f"""
SELECT count(*) AS days, min(date) AS first_date, max(date) AS last_date, avg(abs(revenue - lag_7)) AS mae,
       {_MAPE} AS mape
FROM ({DAILY_SERIES_FEATURES}) WHERE split = 'test'
"""

_KEYED_SERIES = f"""
WITH bought AS ({PURCHASES}),
calendar AS (
    SELECT category, region,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM bought), INTERVAL 1 DAY))::DATE AS date
    FROM bought GROUP BY category, region
)
SELECT c.category, c.region, date, round(coalesce(sum(line_revenue), 0), 4) AS revenue
FROM calendar c
LEFT JOIN bought b ON b.category IS NOT DISTINCT FROM c.category AND b.region = c.region AND order_date = date
GROUP BY ALL
"""
KEYED_SERIES_FEATURES = series_features_query(
    _KEYED_SERIES, "PARTITION BY category, region"
)

NAIVE_ERRORS_BY_PRODUCT = f"""
WITH bought AS ({PURCHASES}),
days AS (
    SELECT product_id, region, age, round(coalesce(sum(line_revenue), 0), 4) AS revenue
    FROM (SELECT DISTINCT product_id, region, unnest(range(67)) AS age FROM bought)
    LEFT JOIN (SELECT *, max(order_date) OVER () - order_date AS age FROM bought) USING (product_id, region, age)
    GROUP BY ALL
)
SELECT product_id, region, sum(revenue) AS holdout_revenue, avg(abs(revenue - lag_7)) AS mae, {_MAPE} AS mape
FROM (SELECT *, lead(revenue, 7) OVER (PARTITION BY product_id, region ORDER BY age) AS lag_7 FROM days)
WHERE age < 60 GROUP BY ALL
"""
