-- Every recent customer with engagement measures and a band, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH b AS (SELECT customer_id FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH),
s AS (SELECT customer_id,
       MAX(login_date) AS last_login_date,
       CAST(SUM(monthly_sessions) AS DOUBLE) / COUNT(monthly_sessions) AS avg_monthly_sessions,
       CAST(SUM(features_used_count) AS DOUBLE) / COUNT(features_used_count) AS avg_features_used
FROM engagement_analytics
WHERE activity_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY customer_id)
SELECT b.customer_id,

    CAST(date_diff('day', s.last_login_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_login,
    COALESCE(s.avg_monthly_sessions, 0) AS avg_monthly_app_sessions,
    COALESCE(s.avg_features_used, 0) AS feature_usage_score,
    CASE WHEN date_diff('day', s.last_login_date, DATE '2025-01-01') > 30 THEN 'Inactive'
         WHEN date_diff('day', s.last_login_date, DATE '2025-01-01') > 7 THEN 'Low Activity' ELSE 'Active' END AS engagement_level
FROM b LEFT JOIN s ON b.customer_id = s.customer_id
