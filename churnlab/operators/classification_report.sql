-- Precision, recall, F1 and support per stored model, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH scored AS (
    SELECT s.customer_id, s.model_name, c.churn_flag AS actual, s.predicted_churn, s.churn_probability
    FROM churn_scores s JOIN customers c ON s.customer_id = c.customer_id
    WHERE s.churn_probability IS NOT NULL AND c.churn_flag IS NOT NULL
),
c AS (SELECT model_name,
        COUNT(*) FILTER (WHERE actual = 0 AND predicted_churn = 0) AS tn,
        COUNT(*) FILTER (WHERE actual = 0 AND predicted_churn = 1) AS fp,
        COUNT(*) FILTER (WHERE actual = 1 AND predicted_churn = 0) AS fn,
        COUNT(*) FILTER (WHERE actual = 1 AND predicted_churn = 1) AS tp
      FROM scored WHERE predicted_churn IS NOT NULL GROUP BY 1),
m AS (SELECT model_name, tn + fp AS s0, tp + fn AS s1, tn + fp + tp + fn AS n,
        CASE WHEN (tn + fn) > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r0,
        CASE WHEN (tp + fp) > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN (tp + fn) > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS r1,
        CASE WHEN (tn + fp + tp + fn) > 0 THEN CAST(tn + tp AS DOUBLE) / (tn + fp + tp + fn) ELSE 0.0 END AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM m)
SELECT model_name, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'weighted avg', CASE WHEN (n) > 0 THEN CAST(p0 * s0 + p1 * s1 AS DOUBLE) / (n) ELSE 0.0 END, CASE WHEN (n) > 0 THEN CAST(r0 * s0 + r1 * s1 AS DOUBLE) / (n) ELSE 0.0 END, CASE WHEN (n) > 0 THEN CAST(f0 * s0 + f1 * s1 AS DOUBLE) / (n) ELSE 0.0 END, CAST(n AS BIGINT) FROM f
