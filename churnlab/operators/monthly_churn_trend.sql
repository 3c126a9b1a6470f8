-- Customers and churners per month of last update, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT CAST(year(last_update_date) AS INTEGER) AS year, CAST(month(last_update_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS total_customers, CAST(SUM(churn_flag) AS BIGINT) AS churned_customers,
       CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(SUM(churn_flag) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent
FROM customers
WHERE last_update_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 MONTH
GROUP BY 1, 2 ORDER BY 1, 2
