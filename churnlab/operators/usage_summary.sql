-- Per-customer twelve-month usage means and distinct care calls, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id,
       CAST(SUM(monthly_minutes) AS DOUBLE) / COUNT(monthly_minutes) AS avg_monthly_minutes,
       CAST(SUM(monthly_data_usage_gb) AS DOUBLE) / COUNT(monthly_data_usage_gb) AS avg_monthly_data_gb,
       CAST(SUM(monthly_sms_count) AS DOUBLE) / COUNT(monthly_sms_count) AS avg_monthly_sms,
       CAST(COUNT(DISTINCT service_call_id) AS BIGINT) AS total_service_calls
FROM usage_data
WHERE usage_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
GROUP BY customer_id
