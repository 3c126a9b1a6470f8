-- Stored rows per churn input, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'usage_data' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM usage_data
UNION ALL
SELECT 'payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM payments
UNION ALL
SELECT 'support_tickets' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM support_tickets
UNION ALL
SELECT 'customer_interactions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customer_interactions
UNION ALL
SELECT 'engagement_analytics' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM engagement_analytics
