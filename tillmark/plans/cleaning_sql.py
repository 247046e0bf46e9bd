"""DuckDB SQL equivalents of the cleaning jobs, run against views named after the input tables."""

LINE_COLUMNS_SQL = "order_id, customer_id, order_date, product_id, category, quantity, unit_price, region"
PRICE = "CASE WHEN NOT isnan(unit_price) THEN unit_price END"
CLAMPED_PRICE = f"CASE WHEN {PRICE} IS NOT NULL THEN greatest(least(unit_price, upper_fence), lower_fence) END"
OUTSIDE = f"coalesce({PRICE} < lower_fence OR {PRICE} > upper_fence, false)"


def fences_query(lines_sql: str, group_columns: str = "") -> str:
    """Build a query for the price quartiles and IQR fences of deduplicated line items.

    Each column in ``group_columns`` must be followed by a comma.
    """
    return f"""
    SELECT *, CASE WHEN q1 IS NOT NULL THEN greatest(q1 - 3 * (q3 - q1), 0) END AS lower_fence,
           q3 + 3 * (q3 - q1) AS upper_fence
    FROM (SELECT {group_columns} quantile_cont({PRICE}, 0.25) AS q1, quantile_cont({PRICE}, 0.75) AS q3
          FROM ({lines_sql}) GROUP BY ALL)
    """


def with_normalized_category(lines_sql: str) -> str:
    return rf"""
    WITH untidy AS ({lines_sql}),
    spellings AS (
        SELECT category AS spelling,
               string_split(regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS letters
        FROM (SELECT DISTINCT category FROM untidy WHERE category IS NOT NULL)
    ),
    tidied AS (
        SELECT spelling, coalesce(array_to_string(list_transform(letters, lambda letter, i:
                   CASE WHEN i > 1 AND regexp_matches(letters[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')
                        THEN lower(letter) ELSE upper(letter) END), ''), '') AS tidy_category
        FROM spellings
    )
    SELECT untidy.*, tidy_category FROM untidy LEFT JOIN tidied ON category = spelling
    """


def clean_lines_query(lines_sql: str, fences_sql: str, extra_columns: str = "") -> str:
    """Build a query that cleans deduplicated line items using the given price fences.

    Each column in ``extra_columns`` must be preceded by a comma.
    """
    return f"""
    SELECT order_id, customer_id, order_date, product_id, tidy_category AS category,
           abs(line.quantity) AS quantity, {CLAMPED_PRICE} AS unit_price, coalesce(region, 'Unknown') AS region,
           line.quantity < 0 AS is_return, line.quantity * {CLAMPED_PRICE} AS line_revenue,
           strftime(order_date, '%Y-%m') AS order_year_month {extra_columns}
    FROM ({with_normalized_category(lines_sql)}) line, ({fences_sql})
    """


DISTINCT_LINES = (
    f"SELECT {LINE_COLUMNS_SQL}, count(*) AS copies FROM transactions_raw GROUP BY ALL"
)
FENCES = fences_query(DISTINCT_LINES)
CLEAN_TRANSACTIONS = clean_lines_query(DISTINCT_LINES, FENCES)
PURCHASES = f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE NOT is_return"

CLEANING_AUDIT_REPORT = f"""
SELECT coalesce(sum(copies), 0)::BIGINT AS rows_in, count(*) AS rows_out,
       rows_in - rows_out AS duplicates_removed,
       count(*) FILTER (quantity < 0) AS negative_quantity_rows_fixed,
       count(*) FILTER (region IS NULL) AS region_nulls_filled,
       count(*) FILTER ({OUTSIDE}) AS outliers_capped,
       coalesce(100 * duplicates_removed / nullif(rows_in, 0), 0) AS pct_removed
FROM ({DISTINCT_LINES}), ({FENCES})
"""

CLEANING_CHANGE_LOG = f"""
SELECT {LINE_COLUMNS_SQL}, copies - 1 AS copies_removed, quantity < 0 AS is_return, region IS NULL AS region_filled,
       tidy_category IS DISTINCT FROM category AS category_changed, {OUTSIDE} AS price_capped,
       tidy_category AS clean_category, {CLAMPED_PRICE} AS clean_unit_price
FROM ({with_normalized_category(DISTINCT_LINES)}), ({FENCES})
WHERE copies_removed > 0 OR is_return OR region_filled OR category_changed OR price_capped
"""

PRICE_FENCES = f"""
WITH prices AS (SELECT {PRICE} AS price FROM ({DISTINCT_LINES}))
SELECT (SELECT count(price) FROM prices) AS prices, q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM prices WHERE price < lower_fence) AS prices_below,
       (SELECT count(*) FROM prices WHERE price > upper_fence) AS prices_above
FROM ({FENCES})
"""

CAPPED_PRICES_BY_PRODUCT = f"""
WITH hit AS (
    SELECT product_id, upper_fence, count(*) AS lines, count(*) FILTER ({OUTSIDE}) AS capped_lines,
           round(sum(quantity * (unit_price - {CLAMPED_PRICE})) FILTER ({OUTSIDE}), 4) AS revenue_removed
    FROM ({DISTINCT_LINES}), ({FENCES})
    WHERE quantity >= 0 GROUP BY ALL HAVING capped_lines > 0
)
SELECT product_id, lines, capped_lines, revenue_removed, unit_price AS list_price,
       unit_price > upper_fence AS list_price_above_fence
FROM hit LEFT JOIN products USING (product_id)
"""

_LINE_CHECKS = {
    "null_category": "category IS NULL",
    "null_region": "region IS NULL",
    "null_price": f"{PRICE} IS NULL",
    "nonpositive_price": "unit_price <= 0",
    "zero_quantity": "quantity = 0",
    "unknown_customer": "customer_id NOT IN (SELECT customer_id FROM customers_raw)",
    "unknown_product": "product_id NOT IN (SELECT product_id FROM products)",
    "before_signup": "order_date < (SELECT signup_date FROM customers_raw c WHERE c.customer_id = t.customer_id)",
}
_CUSTOMER_CHECKS = {
    "null_value_tier": "value_tier IS NULL",
    "null_signup_date": "signup_date IS NULL",
    "null_home_region": "region IS NULL",
    "no_lines": "customer_id NOT IN (SELECT customer_id FROM transactions_raw)",
}
VALIDATE_RAW_INPUTS = "\nUNION ALL\n".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed "
    f"FROM (SELECT {failure_condition} AS failed FROM {table} t)"
    for table, checks in (
        ("transactions_raw", _LINE_CHECKS),
        ("customers_raw", _CUSTOMER_CHECKS),
    )
    for check_name, failure_condition in checks.items()
)
