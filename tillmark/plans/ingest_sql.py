"""DuckDB SQL equivalents of the CSV ingestion jobs, run against views named after the input tables."""

from tillmark.plans.cleaning_sql import (
    LINE_COLUMNS_SQL,
    clean_lines_query,
    fences_query,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HEADER = LINE_COLUMNS_SQL.replace(" ", "")

CLASSIFIED_LINES = rf"""
WITH records AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS record FROM export_lines
),
split AS (
    SELECT *, list_transform(regexp_extract_all(record || ',', '{_FIELD_PATTERN},', 1), lambda field:
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM records WHERE record NOT IN ('', '{_HEADER}')
)
SELECT file_name, line_no, line_text,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS order_id,
       f[2] AS customer_id,
       CASE WHEN regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[3] >= '0001'
            THEN try_cast(f[3] AS DATE) END AS order_date,
       f[4] AS product_id, f[5] AS category,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') THEN try_cast(f[7] AS DOUBLE) END AS unit_price,
       f[8] AS region,
       CASE WHEN NOT regexp_full_match(record, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'quoting'
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN order_id IS NULL THEN 'order_id'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN order_date IS NULL THEN 'order_date'
            WHEN product_id IS NULL THEN 'product_id'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN unit_price IS NULL AND f[7] IS NOT NULL THEN 'unit_price' END AS reason
FROM split
"""

INGEST_TRANSACTION_CSV = f"SELECT file_name, line_no, {LINE_COLUMNS_SQL} FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL"

REJECTED_CSV_LINES = f"SELECT file_name, line_no, line_text, reason FROM ({CLASSIFIED_LINES}) WHERE reason IS NOT NULL"

_DISTINCT_VALID = f"SELECT DISTINCT {LINE_COLUMNS_SQL} FROM ({INGEST_TRANSACTION_CSV})"
CLEAN_CSV_EXPORT = clean_lines_query(_DISTINCT_VALID, fences_query(_DISTINCT_VALID))

LOAD_CSV_BY_HEADER = """
SELECT order_id, customer_id, order_date, product_id, category, quantity, unit_price, line.region,
       value_tier, signup_date, customer.region AS home_region
FROM transactions_raw line FULL JOIN customers_raw customer USING (customer_id)
"""
