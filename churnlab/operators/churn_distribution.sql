-- Customers per label value, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT churn_flag AS label, CAST(COUNT(*) AS BIGINT) AS customer_count FROM customers WHERE churn_flag IS NOT NULL GROUP BY churn_flag ORDER BY customer_count DESC, label
