-- Every recent customer with usage measures and a data-usage band, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH b AS (SELECT customer_id FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH),
s AS (SELECT customer_id,
       CAST(SUM(monthly_minutes) AS DOUBLE) / COUNT(monthly_minutes) AS avg_monthly_minutes,
       CAST(SUM(monthly_data_usage_gb) AS DOUBLE) / COUNT(monthly_data_usage_gb) AS avg_monthly_data_gb,
       CAST(SUM(monthly_sms_count) AS DOUBLE) / COUNT(monthly_sms_count) AS avg_monthly_sms,
       CAST(COUNT(DISTINCT service_call_id) AS BIGINT) AS total_service_calls
FROM usage_data
WHERE usage_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
GROUP BY customer_id)
SELECT b.customer_id,

    COALESCE(s.avg_monthly_minutes, 0) AS avg_monthly_minutes,
    COALESCE(s.avg_monthly_data_gb, 0) AS avg_monthly_data_gb,
    COALESCE(s.avg_monthly_sms, 0) AS avg_monthly_sms,
    COALESCE(s.total_service_calls, 0) AS total_service_calls,
    CASE WHEN s.avg_monthly_data_gb > 10 THEN 'Heavy' WHEN s.avg_monthly_data_gb > 2 THEN 'Medium' ELSE 'Light' END AS data_usage_category
FROM b LEFT JOIN s ON b.customer_id = s.customer_id
