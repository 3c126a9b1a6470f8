-- Stored scores per model and risk segment, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH s AS (SELECT * FROM churn_scores WHERE churn_probability IS NOT NULL),
m AS (SELECT model_name, COUNT(*) FILTER (WHERE churn_probability >= 0.7) AS h,
             COUNT(*) FILTER (WHERE churn_probability >= 0.3 AND churn_probability < 0.7) AS md,
             COUNT(*) FILTER (WHERE churn_probability < 0.3) AS l FROM s GROUP BY 1)
SELECT model_name, 'High Risk' AS segment, CAST(h AS BIGINT) AS customers FROM m
UNION ALL SELECT model_name, 'Medium Risk', CAST(md AS BIGINT) FROM m
UNION ALL SELECT model_name, 'Low Risk', CAST(l AS BIGINT) FROM m
