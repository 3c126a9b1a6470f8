-- Per-customer six-month app engagement, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id,
       MAX(login_date) AS last_login_date,
       CAST(SUM(monthly_sessions) AS DOUBLE) / COUNT(monthly_sessions) AS avg_monthly_sessions,
       CAST(SUM(features_used_count) AS DOUBLE) / COUNT(features_used_count) AS avg_features_used
FROM engagement_analytics
WHERE activity_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY customer_id
