-- Customers, churners and rate per sign-up month, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH f AS ({plans/churn_feature_extract})
SELECT CAST(date_trunc('month', created_date) AS DATE) AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned,
       CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent
FROM f GROUP BY 1 ORDER BY 1
