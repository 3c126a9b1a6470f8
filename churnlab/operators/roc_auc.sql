-- Exact AUC of each stored model against customer labels, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH scored AS (
    SELECT s.customer_id, s.model_name, c.churn_flag AS actual, s.predicted_churn, s.churn_probability
    FROM churn_scores s JOIN customers c ON s.customer_id = c.customer_id
    WHERE s.churn_probability IS NOT NULL AND c.churn_flag IS NOT NULL
),
g AS (SELECT model_name, churn_probability AS sc, COUNT(*) FILTER (WHERE actual = 1) AS pos, COUNT(*) FILTER (WHERE actual = 0) AS neg FROM scored GROUP BY 1, 2),
r AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_name ORDER BY sc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM g),
a AS (SELECT model_name, CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
             CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN CAST(SUM(pos * (2 * neg_before + neg)) AS DOUBLE) / (CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE) * 2) END AS auc
      FROM r GROUP BY 1)
SELECT model_name, positives, negatives, auc FROM a
