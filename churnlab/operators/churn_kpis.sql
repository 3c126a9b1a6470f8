-- Headline numbers over the feature table, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH f AS ({plans/churn_feature_extract})
SELECT CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned,
       CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent,
       CAST(SUM(monthly_charges) AS DECIMAL(20,2)) AS total_monthly_charges,
       CAST(COALESCE(SUM(monthly_charges) FILTER (WHERE churn = 1), 0) AS DECIMAL(20,2)) AS churned_monthly_charges
FROM f
