"""DuckDB SQL equivalents of the score evaluation jobs, run against views named after the input tables."""

from tillmark.plans.revenue_sql import LAST_DAY

SCORE_OUTCOMES = f"""
SELECT model, customer_id, scored_on, score,
       (NOT EXISTS (FROM transactions_raw t WHERE t.customer_id = s.customer_id AND quantity >= 0
                    AND order_date > scored_on AND order_date <= scored_on + 90))::INTEGER AS future_churn
FROM (FROM score_log WHERE score BETWEEN 0 AND 1
      QUALIFY row_number() OVER (PARTITION BY model, customer_id, scored_on ORDER BY log_id DESC) = 1) s
WHERE scored_on + 90 <= {LAST_DAY}
"""

ROC_CURVE_POINTS = f"""
SELECT DISTINCT model, score AS threshold, sum(future_churn) OVER flagged::BIGINT AS true_positives,
       sum(1 - future_churn) OVER flagged::BIGINT AS false_positives,
       sum(future_churn) OVER flagged / nullif(sum(future_churn) OVER scored, 0) AS tpr,
       sum(1 - future_churn) OVER flagged / nullif(sum(1 - future_churn) OVER scored, 0) AS fpr,
       avg(future_churn) OVER flagged AS "precision"
FROM ({SCORE_OUTCOMES})
WINDOW scored AS (PARTITION BY model), flagged AS (PARTITION BY model ORDER BY score DESC)
"""


def ranked_outcomes_query(partition_by: str) -> str:
    """Build a query adding each outcome's mean rank (for rank-sum ROC-AUC) and the precision at its score."""
    return f"""
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(future_churn) OVER (PARTITION BY {partition_by} ORDER BY score DESC) AS precision_here
    FROM (SELECT *, strftime(scored_on, '%Y-%m') AS month FROM ({SCORE_OUTCOMES}))
    WINDOW rising AS (PARTITION BY {partition_by} ORDER BY score)
    """


_COUNTS = "count(*) AS scored_rows, sum(future_churn)::BIGINT AS positives"
_ROC_AUC = """
(sum(mean_rank * future_churn) - positives * (positives + 1) / 2) / nullif(positives * (scored_rows - positives), 0)
"""

CLASSIFIER_METRICS = f"""
SELECT model, scored_rows, positives, round(auc, 4) AS roc_auc, round(average_precision, 4) AS pr_auc,
       round(p, 4) AS "precision", round(r, 4) AS recall, round(coalesce(2 * p * r / nullif(p + r, 0), 0), 4) AS f1
FROM (SELECT model, {_COUNTS}, {_ROC_AUC} AS auc,
             coalesce(avg(precision_here) FILTER (future_churn = 1), 0) AS average_precision,
             coalesce(avg(future_churn) FILTER (score > 0.5), 0) AS p,
             coalesce(avg((score > 0.5)::INTEGER) FILTER (future_churn = 1), 0) AS r
      FROM ({ranked_outcomes_query("model")}) GROUP BY model)
"""

CONFUSION_MATRIX = f"""
SELECT model, actual, predicted,
       count(*) FILTER (future_churn = actual AND (score > 0.5)::INTEGER = predicted) AS row_count
FROM ({SCORE_OUTCOMES}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model, class, coalesce(avg((future_churn = class)::INTEGER) FILTER (guess = class), 0) AS p,
           coalesce(avg((guess = class)::INTEGER) FILTER (future_churn = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (future_churn = class) AS n,
           avg((guess = future_churn)::INTEGER) AS accuracy
    FROM (SELECT *, (score > 0.5)::INTEGER AS guess FROM ({SCORE_OUTCOMES})), (VALUES (0), (1)) two(class)
    GROUP BY model, class
)
SELECT model, class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1, n AS support, accuracy FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy) FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT,
       max(accuracy)
FROM classes GROUP BY model
"""

# The exact metrics that the sketch-based monitoring job estimates.
EXACT_MONTHLY_ROC_AUC = f"""
SELECT model, month, {_COUNTS}, avg(score) AS mean_score, {_ROC_AUC} AS roc_auc
FROM ({ranked_outcomes_query("model, month")}) GROUP BY model, month
"""
