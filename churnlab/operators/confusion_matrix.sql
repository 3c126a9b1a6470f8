-- Actual versus predicted counts per stored model, written for DuckDB at the clock 2025-01-01 00:00:00.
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
      FROM scored WHERE predicted_churn IS NOT NULL GROUP BY 1)
SELECT model_name, 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS count FROM c
UNION ALL SELECT model_name, 0, 1, CAST(fp AS BIGINT) FROM c
UNION ALL SELECT model_name, 1, 0, CAST(fn AS BIGINT) FROM c
UNION ALL SELECT model_name, 1, 1, CAST(tp AS BIGINT) FROM c
